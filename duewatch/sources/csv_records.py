"""Find record boundaries in parallel in large CSV files with multiline fields.

A line that enters or leaves a quoted field *toggles* the quote state (a "turn" in column names). A
line break is inside a field if and only if an odd number of toggles precede it. Whether a line
toggles depends on its start state, because a quote in an unquoted field, as in ``17" wheels``, is a
literal character. A task cannot know its split's start state, so it counts toggles for both states
(Ge et al., 2019), and the totals of the preceding splits determine which one applies. Only lines of
multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_get,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from duewatch.sources.scratch import scratch_table

# A field is either fully quoted, or has no leading quote and no line breaks.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"

# Complete fields, possibly with text after the closing quote, followed by an unclosed quoted field.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'

_QUOTE_START_STATES = ("if_outside", "if_inside")

# Larger records are assumed to contain an unclosed quote and are never reassembled.
MAX_RECORD_BYTES = 2**26


def split_records(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the raw text of each ``record``, excluding headers and empty lines.

    Return None if headers differ between files or a multiline record has malformed quoting.
    """
    lines_df = _read_lines_with_toggle_counts(spark, folder)
    is_single_line = (
        (col("turns_before") % 2 == 0) & (col("turn") == 0) & ~col("is_header")
    )
    # A multiline record starts at toggle 2n + 1 of its file and ends at the next toggle.
    record_id = when(~col("is_header") | (col("turn") == 1), expr("turns_before DIV 2"))
    grouped_lines = lines_df.where(~is_single_line).groupBy(
        "file", record_id.alias("number")
    )
    sizes_df = grouped_lines.agg(F.sum(octet_length("line") + 1).alias("size"))
    if not sizes_df.where(col("size") > MAX_RECORD_BYTES).isEmpty():
        return None
    sorted_lines = sort_array(collect_list(struct("split", "serial", "line")))
    record = array_join(sorted_lines["line"], "\n").alias("record")
    reassembled_df = scratch_table(
        grouped_lines.agg(record, F.max("is_header").alias("head"))
    )
    header = when(col("head"), col("record"))
    is_valid = bool_and(col("record").rlike(_RECORD_PATTERN)) & (
        F.min(header) == F.max(header)
    )
    if not reassembled_df.agg(is_valid).first()[0]:
        return None
    single_line_df = lines_df.where(is_single_line & (col("line") != "")).select("line")
    return reassembled_df.where(~col("head")).select("record").union(single_line_df)


def _read_lines_with_toggle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line with its toggle flag (``turn``) and the count of prior toggles in its file."""
    raw_df = spark.read.text(folder, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        _quote_toggle_mask(col("value")).alias("turns"),
        col("value").alias("line"),
    )
    running_counts = _running_toggle_counts(xxhash64("file", "split"), col("turns"))
    # Materialize the lines because another scan might use different split boundaries.
    lines_df = scratch_table(raw_df.withColumn("seen", running_counts))
    prior_toggles = col("shift") + _select_by_start_state(col("starts_inside"), "seen.")
    # Safe to broadcast: one row per split is less than the split metadata already on the driver.
    return lines_df.join(
        broadcast(scratch_table(_resolve_split_states(lines_df))), ["file", "split"]
    ).withColumns(
        {
            "turns_before": prior_toggles,
            "turn": _quote_toggle_after(prior_toggles),
            "is_header": col("serial").eqNullSafe(col("header")),
        }
    )


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Resolve each split's start state, toggle count offset (``shift``) and header line ID.

    A split either resets the quote state to a fixed value, preserves it or flips it. Each end state
    therefore follows from the most recent reset and the number of flips since.
    """
    counts = {state: col(f"seen.{state}") for state in _QUOTE_START_STATES}
    totals = [
        F.max(count + _quote_toggle_after(count)).alias(state)
        for state, count in counts.items()
    ]
    first_nonempty = F.min(when(col("line") != "", col("serial")))
    if_outside, if_inside = (col(state) % 2 for state in _QUOTE_START_STATES)
    split_window = Window.partitionBy("file").orderBy("split")
    base_state = last(
        when(if_outside == if_inside, if_outside - col("flips")), ignorenulls=True
    )
    start_count = col("starts_inside").cast("long")
    end_count = _select_by_start_state(col("starts_inside"))
    return (
        lines_df.groupBy("file", "split")
        .agg(*totals, first_nonempty.alias("first"))
        .withColumn("flips", count_if(if_outside > if_inside).over(split_window))
        .withColumn(
            "ends_inside",
            (zeroifnull(base_state.over(split_window)) + col("flips")) % 2 == 1,
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(split_window)
        )
        .select(
            "file",
            "split",
            "starts_inside",
            (F.sum(end_count - start_count).over(split_window) - end_count).alias(
                "shift"
            ),
            first("first", ignorenulls=True).over(split_window).alias("header"),
        )
    )


def _quote_toggle_mask(line: Column) -> Column:
    """Return a bitmask: bit 0 if the line toggles when starting outside quotes, bit 1 if inside."""
    opens = line.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
    closes = (~concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)).cast("int")
    return when(line.contains('"'), opens + 2 * closes).otherwise(0)


def _quote_toggle_after(prior_toggles: Column) -> Column:
    return bit_get("turns", (prior_toggles % 2).cast("int"))


def _select_by_start_state(starts_inside: Column, prefix: str = "") -> Column:
    if_outside, if_inside = (col(prefix + state) for state in _QUOTE_START_STATES)
    return when(starts_inside, if_inside).otherwise(if_outside)


def _running_toggle_counts(split_id: Column, toggle_mask: Column) -> Column:
    """Count the toggles before each line of a split, for both start states.

    Counts start at 0 outside quotes and at 1 inside. A UDF accumulates them in read order because
    a window function would shuffle and sort every line.
    """

    def accumulate_toggles(start: int, masks: np.ndarray) -> np.ndarray:
        flips = np.append(0, np.cumsum(masks == 3))
        is_reset = np.append(True, (masks == 1) | (masks == 2))
        base_states = (np.append(start, masks) - flips)[is_reset]
        in_quotes = (base_states[np.cumsum(is_reset) - 1] + flips) % 2
        return start + np.append(0, np.cumsum(np.diff(in_quotes) != 0))

    def count_prior_toggles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        split_totals = defaultdict(lambda: (0, 1))
        for batch in batches:
            split_ids, masks = (column.to_numpy() for column in batch)
            prior_counts = np.empty((len(_QUOTE_START_STATES), len(masks)), np.int64)
            for split_id in np.unique(split_ids):
                in_split = split_ids == split_id
                counts = np.array(
                    [
                        accumulate_toggles(start, masks[in_split])
                        for start in split_totals[split_id]
                    ]
                )
                prior_counts[:, in_split], split_totals[split_id] = (
                    counts[:, :-1],
                    counts[:, -1].tolist(),
                )
            yield pa.StructArray.from_arrays(list(prior_counts), _QUOTE_START_STATES)

    schema = ", ".join(f"{state} long" for state in _QUOTE_START_STATES)
    return arrow_udf(count_prior_toggles, schema).asNondeterministic()(
        split_id, toggle_mask
    )

"""Parse CSV exports whose headers vary between files into typed rows.

Input rows are (``file_id``, ``line_no``, ``line``). Only header lines are grouped by file. Data
lines are parsed in their existing partitions, so one large file is no slower than many small ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duewatch.functions.csv_fields import parse_strict, split_record, unquote
from duewatch.functions.text import snake_case
from duewatch.operators.joins import lookup_join
from duewatch.schemas import (
    ACCOUNTS,
    INVOICES,
    LONG,
    OPTIONAL_COLUMNS,
    SOURCE_HEADERS,
    TAX_ID_COLUMN_MARKER,
    TEXT,
    build_schema,
)

# Possible validation results for a data line, in check evaluation order.
VERDICTS = ("refused", "empty", "malformed", "bad_number", "accepted")


@dataclass(frozen=True)
class ExportLayout:
    """Expected columns for one export type. The first entry in ``fields`` is the tax ID."""

    source: str
    fields: tuple[StructField, ...]

    @property
    def names(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The normalised header names of all columns except the tax ID."""
        return [SOURCE_HEADERS.get(name, name) for name in self.names[1:]]

    @property
    def judged_schema(self) -> StructType:
        """The output schema of ``validate_lines``."""
        location_schema = build_schema(file_id=LONG, line_no=LONG)
        validation_schema = build_schema(
            bad_date=BooleanType(), line=TEXT, verdict=TEXT
        )
        return StructType([*location_schema, *self.fields, *validation_schema])


def _export_fields(schema: StructType) -> tuple[StructField, ...]:
    """Return the required fields, excluding the row ID (first column) and optional free text."""
    return tuple(
        field for field in schema.fields[1:] if field.name not in OPTIONAL_COLUMNS
    )


BILLING_EXPORT = ExportLayout("billing", _export_fields(INVOICES))
ACCOUNT_EXPORT = ExportLayout("accounts", _export_fields(ACCOUNTS))


def check_headers(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return one row per file with its normalised column names, missing columns and status."""
    first_lines_df = lines_df.where(col("line_no") == 0)
    headers_df = (
        lines_df.select("file_id").distinct().join(first_lines_df, "file_id", "left")
    )
    return _validate_headers(headers_df, layout).select(
        lit(layout.source).alias("source"),
        "file_id",
        "names",
        "tax_column",
        "missing",
        "status",
    )


def validate_lines(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return each data line's ``verdict``, with typed columns if accepted or the raw ``line`` if not.

    ``bad_date`` flags accepted lines in which an unparseable timestamp was set to null.
    """
    required_headers = [col("tax_column"), *map(lit, layout.required)]
    column_indices = [
        array_position("names", header).cast("int") - 1 for header in required_headers
    ]
    valid_files_df = (
        _validate_headers(lines_df.where(col("line_no") == 0), layout)
        .where(col("status") == "ok")
        .select(
            "file_id",
            size("names").alias("width"),
            array(*column_indices).alias("places"),
        )
    )
    records_df = lookup_join(
        lines_df.where(col("line_no") > 0), valid_files_df, ["file_id"], "left"
    )
    raw_df = records_df.withColumn("fields", split_record(col("line"))).withColumns(
        {
            _text_column_name(field): get("fields", get("places", index))
            for index, field in enumerate(layout.fields)
        }
    )
    unquoted_df = raw_df.withColumns(
        {name: _content(col(name)) for name in map(_text_column_name, layout.fields)}
    )
    typed_df = unquoted_df.withColumns(
        {
            field.name: parse_strict(col(_text_column_name(field)), field.dataType)
            for field in layout.fields
        }
    )
    validation_status = (
        when(col("width").isNull(), "refused")
        .when(col("line") == "", "empty")
        .when(~size("fields").eqNullSafe(col("width")), "malformed")
        .when(_has_parse_error(layout, NumericType), "bad_number")
        .otherwise("accepted")
    )
    is_accepted = col("verdict") == "accepted"
    return typed_df.withColumn("verdict", validation_status).select(
        "file_id",
        "line_no",
        *[when(is_accepted, col(name)).alias(name) for name in layout.names],
        (is_accepted & _has_parse_error(layout, TimestampNTZType)).alias("bad_date"),
        when(~is_accepted, col("line")).alias("line"),
        "verdict",
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the accepted, typed rows from the output of ``validate_lines``."""
    return validated_df.where(col("verdict") == "accepted").drop(
        "bad_date", "line", "verdict"
    )


def get_rejected_lines(validated_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return rejected lines with their file ID, line number and rejection reason."""
    return validated_df.where(~col("verdict").isin("accepted", "empty")).select(
        lit(layout.source).alias("source"),
        "file_id",
        "line_no",
        col("verdict").alias("reason"),
        "line",
    )


def build_load_report(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return one row per file with its header status and line counts by validation result."""
    counts_df = (
        validate_lines(lines_df, layout)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            *[count_if(col("verdict") == name).alias(f"n_{name}") for name in VERDICTS],
            count_if("bad_date").alias("n_bad_date"),
        )
    )
    statuses_df = check_headers(lines_df, layout).select("source", "file_id", "status")
    return (
        statuses_df.join(counts_df, "file_id", "left")
        .select(*statuses_df.columns, *counts_df.columns[1:])
        .fillna(0)
    )


def _validate_headers(headers_df: DataFrame, layout: ExportLayout) -> DataFrame:
    fields = when(col("line") != "", split_record(col("line")))
    column_names = coalesce(
        transform(fields, lambda field: snake_case(unquote(field))), array()
    )
    tax_column = get(
        F.filter("names", lambda name: name.contains(TAX_ID_COLUMN_MARKER)), 0
    )
    missing_required = array_except(lit(layout.required), "names")
    missing_with_tax_id = when(
        col("tax_column").isNull(), array_append(missing_required, TAX_ID_COLUMN_MARKER)
    )
    status = (
        when(size("names") == 0, "no_header")
        .when(size("missing") > 0, "missing_column")
        .when(size(array_distinct("names")) < size("names"), "duplicate_column")
        .otherwise("ok")
    )
    return (
        headers_df.withColumn("names", column_names)
        .withColumn("tax_column", tax_column)
        .withColumn(
            "missing", sort_array(coalesce(missing_with_tax_id, missing_required))
        )
        .withColumn("status", status)
    )


def _text_column_name(field: StructField) -> str:
    return f"_text_{field.name}"


def _content(field: Column) -> Column:
    return when(~field.isin("", '""'), unquote(field))


def _has_parse_error(layout: ExportLayout, data_type: type[DataType]) -> Column:
    error_conditions = [
        col(_text_column_name(field)).isNotNull() & col(field.name).isNull()
        for field in layout.fields
        if isinstance(field.dataType, data_type)
    ]
    return reduce(or_, error_conditions)

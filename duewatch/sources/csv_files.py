"""Read and write CSV folders losslessly, and read raw CSV exports as numbered lines."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from duewatch.functions.times import timestamp_ntz_lit
from duewatch.sources import files
from duewatch.sources.csv_records import split_records
from duewatch.sources.scratch import scratch_table

log = logging.getLogger(__name__)

ONE_LINE_SETTING = "duewatch.csv.oneLineRecords"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_UNICODE_NONCHARACTER = "\uffff"

# Most tools cannot split a CSV file with multiline fields, so limit the size of each file.
_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession, folder: str, one_line_records: bool | None = None
) -> DataFrame:
    """Read CSV files with a common header as string columns. Malformed records fail the job.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are read in parallel, which requires an
    extra pass to find record boundaries. If no field contains a line break, skip that pass with
    ``one_line_records`` or the session setting ``duewatch.csv.oneLineRecords``.
    """
    if one_line_records is None:
        one_line_records = spark.conf.get(ONE_LINE_SETTING, "false").lower() == "true"
    csv_df = spark.read.options(**_STRICT_READ_OPTIONS).csv(
        folder, multiLine=not one_line_records
    )
    if one_line_records or not _has_large_file(spark, folder):
        return csv_df
    records_df = split_records(spark, folder)
    if records_df is None:
        log.warning(
            "%s has unclosed quotes or differing headers; files are read whole", folder
        )
        return csv_df
    options = {name: str(value) for name, value in _STRICT_READ_OPTIONS.items()}
    parsed_record = from_csv("record", csv_df.schema.toDDL(), options)
    return records_df.select(inline(array(parsed_record)))


def export_csv(df: DataFrame, folder: str, empty_text: str = '""') -> DataFrame:
    """Overwrite ``folder`` with ``df`` as RFC 4180 CSV files, and return the data read back.

    Nulls are written as empty fields and empty strings as ``empty_text``, quoted by default.
    """
    df.write.mode("overwrite").options(
        **_DIALECT,
        emptyValue=empty_text,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(folder)
    return read_exported(df.sparkSession, folder, df.schema)


def read_exported(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the files written by ``export_csv``."""
    # Without a distinct null sentinel, Spark would also read quoted empty strings as null.
    reader = spark.read.options(**_STRICT_READ_OPTIONS, nullValue=_UNICODE_NONCHARACTER)
    return reader.schema(schema).csv(folder)


def snapshot_to_csv(
    source_df: DataFrame, folder: str, extracted_at: datetime
) -> DataFrame:
    """Export a full snapshot with ``data_consulta`` set. Empty strings are read back as null."""
    snapshot_df = source_df.withColumn("data_consulta", timestamp_ntz_lit(extracted_at))
    return export_csv(snapshot_df, folder, empty_text="")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw exports as (``file_id``, ``line_no``, ``line``, ``file_path``) rows.

    The header is line 0. Large files are read in parallel splits: lines are numbered within each
    split, then offset by the line counts of the preceding splits.
    """
    lines_df = scratch_table(
        spark.read.text(folder).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_window = Window.partitionBy("file_path").orderBy("split")
    offsets_df = (
        lines_df.groupBy("file_path", "split")
        .agg(count("*").alias("size"), F.max("serial").alias("last"))
        .withColumn("shift", F.sum("size").over(split_window) - 1 - col("last"))
    )
    return lines_df.join(offsets_df, ["file_path", "split"]).select(
        xxhash64("file_path").alias("file_id"),
        (col("serial") + col("shift")).alias("line_no"),
        "line",
        "file_path",
    )


def _has_large_file(spark: SparkSession, folder: str) -> bool:
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        files.list_data_files(spark, folder).agg(F.max("file_size")).first()[0] or 0
    ) > max_bytes

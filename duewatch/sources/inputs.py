"""Read input tables from a data folder.

Table ``name`` is read from ``name.parquet``, falling back to ``name.csv``. Either may be a file or
a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duewatch.functions.text import snake_case_name
from duewatch.schemas import (
    EXPORT_LINES,
    INPUT_TABLES,
    SOURCE_HEADERS,
    TAX_ID_COLUMN_MARKER,
    conform_to_schema,
)
from duewatch.sources import files
from duewatch.sources.csv_files import read_csv, read_export_lines


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    Extra columns are dropped and missing required columns raise.
    """
    schema = INPUT_TABLES[name]
    return conform_to_schema(
        normalize_headers(read_as_found(spark, data_dir, name), schema), schema, name
    )


def read_as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without schema enforcement. Raw exports are read as numbered lines."""
    path = input_path(spark, data_dir, name)
    if path == parquet_path(data_dir, name):
        return spark.read.parquet(path)
    return (read_export_lines if INPUT_TABLES[name] == EXPORT_LINES else read_csv)(
        spark, path
    )


def normalize_headers(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename headers such as ``CNPJ Frota`` and ``Valor Total R$`` to those of ``schema``."""
    header_to_column = {header: name for name, header in SOURCE_HEADERS.items()}
    names = [
        header_to_column.get(name, name) for name in map(snake_case_name, df.columns)
    ]
    target_tax_id_cols = [name for name in schema.names if TAX_ID_COLUMN_MARKER in name]
    source_tax_id_cols = [name for name in names if TAX_ID_COLUMN_MARKER in name]
    if target_tax_id_cols and source_tax_id_cols and target_tax_id_cols[0] not in names:
        names[names.index(source_tax_id_cols[0])] = target_tax_id_cols[0]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"several headers stand for the same column: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of table ``name``, preferring Parquet over CSV."""
    for path in (parquet_path(data_dir, name), files.join(data_dir, f"{name}.csv")):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} has neither {name}.parquet nor {name}.csv")


def parquet_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for table ``name``."""
    return files.join(data_dir, f"{name}.parquet")

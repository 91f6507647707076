"""Builders for small test input tables. All customers, tax IDs and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.functions.business_days import BusinessCalendar
from duewatch.schemas import INPUT_TABLES
from duewatch.sources.tables import small_table

day = date.fromisoformat

# Carnival, Good Friday, Tiradentes, Labour Day and Corpus Christi of 2023.
HOLIDAYS = [
    day(f"2023-{month_day}")
    for month_day in ("02-20", "02-21", "04-07", "04-21", "05-01", "06-08")
]
CALENDAR = BusinessCalendar(HOLIDAYS)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    parsed_schema = StructType.fromDDL(schema)
    return small_table(
        spark, [dict(zip(parsed_schema.names, row)) for row in rows], parsed_schema
    )


def evaluate_column(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    result: Column = column_fn(col("value"))
    df = make_df(spark, [(value,) for value in values], f"value {data_type}").select(
        result
    )
    return [row[0] for row in df.collect()]


def make_invoice(
    tax_id, issued, due, paid, amount=100, transactions=1, **overrides
) -> dict:
    """Build a raw invoice record, by default billed on credit and extracted on 2023-07-31."""
    row = {
        "invoice_id": 1,
        "cnpj_frota": tax_id,
        "modalidade_da_frota": 1,
        "fim_periodo": issued,
        "vencimento": due,
        "data_pagamento": paid,
        "valor_total": None if amount is None else Decimal(str(amount)),
        "transacoes": transactions,
        "data_consulta": "2023-07-31",
        **overrides,
    }
    for name in ("fim_periodo", "vencimento", "data_pagamento", "data_consulta"):
        row[name] = row[name] and datetime.fromisoformat(str(row[name]))
    return row


def make_edge_case_invoices(seed: int, count: int = 600) -> list[dict]:
    """Generate random edge-case invoices, skewed so that one company has over a third of them."""
    rng = random.Random(seed)
    tax_ids = ["1000100"] * 6 + [
        "00000001000200",
        "2000100",
        "3000100",
        "4000100",
        "x",
        "",
        None,
    ]
    rows = []
    for i in range(count):
        due = day("2022-11-01") + timedelta(rng.randrange(280))
        issued = due - timedelta(rng.choice([0, 1, 5, 10, 10, 30, 200]))
        paid = due + timedelta(
            rng.choice([-300, -15, -1, 0, 0, 1, 3, 7, 8, 9, 40, 150, 29_000])
        )
        tax_id = rng.choice(tax_ids)
        is_open = rng.random() < 0.05 and due > day("2023-05-01")
        rows.append(
            make_invoice(
                tax_id,
                issued if rng.random() > 0.02 else None,
                due if rng.random() > 0.02 else None,
                None if is_open else paid,
                rng.choice([None, 0, 50.25, -50.25, 100, "9999999999999999.99"]),
                rng.choice([None, 0, 1, 7]),
                invoice_id=i // 2,
                modalidade_da_frota=rng.choice([1] * 12 + [2, None]),
            )
        )
    return rows + rows[:20]


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables, with default holidays unless provided, and return the data directory."""
    data_dir.mkdir(exist_ok=True)
    tables.setdefault("holidays", [{"holiday_date": holiday} for holiday in HOLIDAYS])
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def copy_inputs(source_dir: str, target_dir: Path, *table_names: str) -> str:
    """Copy the named input tables and return the target directory."""
    target_dir.mkdir(exist_ok=True)
    for name in table_names:
        (target_dir / f"{name}.parquet").write_bytes(
            Path(source_dir, f"{name}.parquet").read_bytes()
        )
    return str(target_dir)


def shuffled_parts(source_dir: str, table_name: str, n_parts: int) -> list[pa.Table]:
    """Split an input table into random overlapping parts to simulate late and duplicate rows."""
    table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    indices = random.Random(table_name).sample(range(len(table)), len(table))
    return [
        table.take(indices[part::n_parts] + indices[:10]) for part in range(n_parts)
    ]


def append_input_file(data_dir: str, table_name: str, part: pa.Table) -> None:
    """Atomically add a file to an input table by writing a hidden file and renaming it."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(part, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )

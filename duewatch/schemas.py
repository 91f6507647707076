"""Schemas for job input and output tables, with validation and casting helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVOICES = build_schema(
    invoice_id=LONG,
    cnpj_frota=TEXT,
    modalidade_da_frota=INT,
    inicio_periodo=TIMESTAMP,
    fim_periodo=TIMESTAMP,
    vencimento=TIMESTAMP,
    data_pagamento=TIMESTAMP,
    valor_total=MONEY,
    transacoes=LONG,
    observacao=TEXT,
    data_consulta=TIMESTAMP,
)
ACCOUNTS = build_schema(
    account_id=LONG,
    cnpj=TEXT,
    razao_social=TEXT,
    modalidade=INT,
    cargo_dono=TEXT,
    estado=TEXT,
    email_dono=TEXT,
    municipio=TEXT,
    data_inicio_contrato=TIMESTAMP,
    data_consulta=TIMESTAMP,
)
EXPORT_LINES = build_schema(file_id=LONG, line_no=LONG, line=TEXT)
MODEL_SETTINGS = build_schema(
    trees=INT,
    max_depth=INT,
    max_leaves=INT,
    learning_rate=DOUBLE,
    row_fraction=DOUBLE,
    column_fraction=DOUBLE,
    positive_weight=DOUBLE,
)

INPUT_TABLES = {
    "invoices": INVOICES,
    "fleet_accounts": ACCOUNTS,
    "invoice_updates": StructType([StructField("update_id", LONG), *INVOICES]),
    "account_updates": StructType([StructField("update_id", LONG), *ACCOUNTS]),
    "invoice_csv": EXPORT_LINES,
    "account_csv": EXPORT_LINES,
    "holidays": build_schema(holiday_date=DATE),
    "feature_lists": build_schema(feature_set=TEXT, features=ArrayType(TEXT)),
    "scored_rows": build_schema(
        company_id=TEXT,
        due_date=DATE,
        model_name=TEXT,
        feature_set=TEXT,
        split=TEXT,
        label=INT,
        score=DOUBLE,
    ),
    "live_scores": build_schema(
        score_id=LONG, company_id=TEXT, due_date=DATE, score=DOUBLE, scored_at=TIMESTAMP
    ),
    "tuning_trials": build_schema(
        trial_id=LONG,
        model_name=TEXT,
        feature_set=TEXT,
        params=MODEL_SETTINGS,
        train_auc=ArrayType(DOUBLE),
        test_auc=ArrayType(DOUBLE),
    ),
}

LEDGER = build_schema(
    company_id=TEXT,
    due_date=DATE,
    paid_date=DATE,
    maturity_date=DATE,
    issue_date=DATE,
    amount=MONEY,
    txn_count=LONG,
    delay=INT,
    outcome=TEXT,
)
PROFILES = build_schema(
    company_id=TEXT, corporate_email=INT, owner_role=TEXT, state=TEXT, in_capital=INT
)

LEDGER_KEY = ["company_id", "due_date"]
EXPERIMENT_KEY = ["model_name", "feature_set"]

# Source system headers after normalisation: the tax ID is the first column whose name contains
# this marker, and one column has a different name in the source.
TAX_ID_COLUMN_MARKER = "cnpj"
SOURCE_HEADERS = {"valor_total": "valor_total_r$"}

# Free-text pass-through columns; a table is still valid without them.
OPTIONAL_COLUMNS = frozenset({"observacao", "razao_social"})


class MissingColumnError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any ``required_columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Extra columns are dropped and missing required columns raise. Invalid dates and timestamps
    become null, while invalid numbers fail the job because a silent null would change totals.
    """
    require_columns(
        df, (name for name in schema.names if name not in OPTIONAL_COLUMNS), table_name
    )
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    cast_cols = [
        _cast_column(field, source_types.get(field.name)).alias(field.name)
        for field in schema
    ]
    return df.select(*cast_cols)


def _cast_column(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return lit(None).cast(field.dataType)
    value = col(field.name)
    if source_type == field.dataType:
        return value
    cast_value = value.try_cast(field.dataType)
    if field.dataType in (DATE, TIMESTAMP):
        return cast_value
    message = (
        f"{field.name} holds a value that is not a {field.dataType.simpleString()}"
    )
    return when(
        value.isNotNull() & cast_value.isNull(), raise_error(message)
    ).otherwise(cast_value)

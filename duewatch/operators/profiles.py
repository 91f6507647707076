"""Aggregate fleet accounts into one profile per company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, mode

from duewatch.functions import account_traits as traits
from duewatch.functions.tax_ids import company_id
from duewatch.functions.text import fold
from duewatch.operators.ledger import CREDIT_BILLING_MODE
from duewatch.schemas import PROFILES

# Report label used when a trait is null or the company has no profile.
NO_VALUE = "(none)"


def derive_account_traits(accounts: DataFrame) -> DataFrame:
    """Filter to accounts billed on credit and add the company ID and four trait columns."""
    credit_accounts = accounts.where(col("modalidade") == CREDIT_BILLING_MODE)
    return credit_accounts.withColumn("_title", fold(col("cargo_dono"))).select(
        *[name for name in accounts.columns if name != "company_id"],
        company_id(col("cnpj")).alias("company_id"),
        traits.corporate_email(col("email_dono")).alias("corporate_email"),
        traits.owner_role(col("_title")).alias("owner_role"),
        traits.pooled_state(col("estado")).alias("state"),
        traits.in_capital(col("municipio")).alias("in_capital"),
    )


def get_company_accounts(accounts: DataFrame) -> DataFrame:
    """Return the rows of ``derive_account_traits`` with a non-null company ID."""
    return derive_account_traits(accounts).where(col("company_id").isNotNull())


def build_company_profiles(accounts: DataFrame) -> DataFrame:
    """Build one row per company, taking the mode of each trait across its accounts."""
    trait_modes = [
        _most_frequent_value(name).alias(name) for name in PROFILES.names[1:]
    ]
    return get_company_accounts(accounts).groupBy("company_id").agg(*trait_modes)


def build_normalized_profiles(accounts: DataFrame) -> DataFrame:
    """Build profiles that ignore case and accents in city names and email addresses.

    ``changed`` flags companies whose profile differs from the ``build_company_profiles`` result.
    """
    corporate_email = _most_frequent_value(
        traits.corporate_email(fold(col("email_dono")))
    )
    in_capital = _most_frequent_value(traits.in_capital(fold(col("municipio"))))
    is_unchanged = corporate_email.eqNullSafe(
        _most_frequent_value("corporate_email")
    ) & in_capital.eqNullSafe(_most_frequent_value("in_capital"))
    return (
        get_company_accounts(accounts)
        .groupBy("company_id")
        .agg(
            corporate_email.alias("corporate_email"),
            _most_frequent_value("owner_role").alias("owner_role"),
            _most_frequent_value("state").alias("state"),
            in_capital.alias("in_capital"),
            (~is_unchanged).alias("changed"),
        )
    )


def trait_label(name: str) -> Column:
    """Format a trait as a report label, replacing nulls with ``NO_VALUE``."""
    return coalesce(col(name).cast("string"), lit(NO_VALUE))


def _most_frequent_value(trait: Column | str) -> Column:
    """Return the most frequent non-null value, choosing the smallest on ties."""
    return mode(trait, deterministic=True)

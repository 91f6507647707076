"""Smoothed target encoding (Micci-Barreca, 2001) for categorical features of any cardinality.

A category's rate is ``(late + smoothing * prior) / (rows + smoothing)``, where the prior is the
overall late rate. Rare categories shrink towards the prior, and unseen ones fall back to it.
Training rows use out-of-fold rates to prevent target leakage.

Rates are stored in a lookup table, which is broadcast if small and otherwise stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    struct,
    try_divide,
)

from duewatch.operators.joins import is_broadcastable, join_by_size
from duewatch.operators.splits import FOLDS
from duewatch.sources import files
from duewatch.sources.scratch import checkpoint
from duewatch.sources.tables import load_table, save_table

MISSING_TEXT = "0"
SMOOTHING = 1.0

_PRIOR_FILE = "_prior.json"


def fill_missing_text(feature: str) -> Column:
    """Replace nulls in a text feature with ``MISSING_TEXT``."""
    return coalesce(feature, lit(MISSING_TEXT))


def rate_name(feature: str) -> str:
    """Return the name of the target-encoded column for ``feature``."""
    return f"_rate_{feature}"


@dataclass(frozen=True)
class CategoryRates:
    """A lookup table of ``rate`` by ``feature`` and ``value``, with a prior (None for empty input).

    Out-of-fold values (the ``fold_rates`` column and ``fold_priors``) exist only after ``learn``.
    """

    table: DataFrame
    prior: float | None
    fold_priors: Sequence[float | None] = ()

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Sequence[str],
        fold: Column,
        smoothing: float = SMOOTHING,
    ) -> CategoryRates:
        """Fit rates from counts per category and fold in one pass. Categories match exactly."""
        if smoothing <= 0:
            raise ValueError("the smoothing must be above 0")
        fold_filters = [col("fold") == index for index in range(FOLDS)]
        counts_df = checkpoint(
            df.select(
                "label",
                fold.alias("fold"),
                *[fill_missing_text(x).alias(x) for x in features],
            )
            .unpivot(["label", "fold"], list(features), "feature", "value")
            .groupBy("feature", "value")
            .agg(
                array(*map(count_if, fold_filters)).alias("rows"),
                array(*[count_if(x & (col("label") == 1)) for x in fold_filters]).alias(
                    "late"
                ),
            )
        )
        # Each list holds the total count, followed by the out-of-fold count for each fold.
        late_counts, row_counts = (
            _total_and_out_of_fold(col(name)) for name in ("late", "rows")
        )
        priors = counts_df.agg(
            *map(try_divide, map(F.sum, late_counts), map(F.sum, row_counts))
        ).first()
        rate, *fold_rates = (
            (n_late + smoothing * _double_literal(prior)) / (n_rows + smoothing)
            for n_late, n_rows, prior in zip(late_counts, row_counts, priors)
        )
        rate_cols = rate.alias("rate"), array(*fold_rates).alias("fold_rates")
        return cls(
            counts_df.select("feature", "value", *rate_cols), priors[0], priors[1:]
        )

    def apply(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add each feature's rate. Use only for rows that were not used to fit the rates."""
        return self._added(
            df, features, coalesce("_known.rate", _double_literal(self.prior))
        )

    def apply_out_of_fold(
        self, df: DataFrame, features: Sequence[str], fold: Column
    ) -> DataFrame:
        """Add each feature's out-of-fold rate, or null for rows without a fold."""
        rates = coalesce(
            "_known.fold_rates", array(*map(_double_literal, self.fold_priors))
        )
        return self._added(df, features, get(rates, fold))

    def save(self, path: str) -> None:
        """Overwrite ``path`` with the overall rates, then write the prior as the commit marker."""
        save_table(self.table.drop("fold_rates"), path)
        files.write_json(
            self.table.sparkSession,
            files.join(path, _PRIOR_FILE),
            {"prior": self.prior},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryRates:
        """Read the rates written by ``save``."""
        metadata = files.read_json(spark, files.join(path, _PRIOR_FILE))
        if metadata is None:
            raise FileNotFoundError(f"no complete category rates at {path}")
        return cls(load_table(spark, path), metadata["prior"])

    @cached_property
    def _is_small(self) -> bool:
        return is_broadcastable(self.table)

    def _added(self, df: DataFrame, features: Sequence[str], rate: Column) -> DataFrame:
        rate_struct = struct(*self.table.drop("feature", "value").columns).alias(
            "_known"
        )
        for name in features:
            feature_rates_df = self.table.where(col("feature") == name)
            lookup_df = feature_rates_df.select(
                col("value").alias("_value"), rate_struct
            )
            keyed_df = df.withColumn("_value", fill_missing_text(name))
            joined_df = join_by_size(
                keyed_df, lookup_df, ["_value"], "left", self._is_small
            )
            df = joined_df.withColumn(rate_name(name), rate).drop("_value", "_known")
        return df


def _total_and_out_of_fold(fold_counts: Column) -> list[Column]:
    total = sum(fold_counts[fold] for fold in range(FOLDS))
    return [total, *(total - fold_counts[fold] for fold in range(FOLDS))]


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")

"""Train, score and persist gradient-boosted trees as MLlib models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, partial
from itertools import compress
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from duewatch.modelling import binned
from duewatch.modelling.categories import CategoryRates, rate_name
from duewatch.modelling.design import INPUTS_COL, Encoding, is_binary
from duewatch.modelling.ensembles import Ensemble, to_mllib_model
from duewatch.modelling.settings import Settings
from duewatch.operators.splits import FOLDS
from duewatch.schemas import LEDGER_KEY, TEXT, require_columns
from duewatch.sources import files
from duewatch.sources.scratch import checkpoint
from duewatch.sources.tables import COMMIT_MARKER

Item = TypeVar("Item")
Result = TypeVar("Result")

# Each fit is a long sequence of short Spark jobs, so run several concurrently to use the cluster.
CONCURRENT_FITS = 10

# During training, MLlib caches a few objects per row and a bin index per value. Fits may use this
# fraction of executor storage memory; data that spills to disk is reread for every tree level.
_BYTES_PER_ROW = 250
_BYTES_PER_FEATURE_VALUE = 4
_CACHE_FRACTION = 0.6

# Each tree level launches two tasks per partition, all reporting to the driver. Limit that overhead
# with a few reasonably large partitions, adding more only when memory requires it.
_MIN_PARTITION_ROWS = 25_000
_MAX_PARTITION_BYTES = 128 * 2**20
_DEFAULT_PARTITIONS = 6

# Minimum row count for training on binned blocks. Smaller datasets use MLlib's GBTClassifier.
_MIN_BINNED_ROWS = 25_000

_PROBABILITY_COL = "_probability"


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class RiskModel:
    """A fitted tree ensemble with its hyperparameters and feature encoding."""

    settings: Settings
    encoding: Encoding
    grown: GBTClassificationModel | Ensemble

    @cached_property
    def trees(self) -> GBTClassificationModel:
        """The ensemble as an MLlib model, converted lazily as most tuning fits never need it."""
        model = (
            to_mllib_model(self.grown)
            if isinstance(self.grown, Ensemble)
            else self.grown
        )
        return model.setRawPredictionCol("").setProbabilityCol(_PROBABILITY_COL)

    @property
    def pipeline(self) -> PipelineModel:
        """The encoding and tree stages as a Spark ML pipeline model."""
        return PipelineModel([self.encoding, self.trees])

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Raise if a feature column is missing."""
        return self.score_with_inputs(df).drop(INPUTS_COL)

    def score_with_inputs(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and retain the feature vector column."""
        score = vector_to_array(col(_PROBABILITY_COL))[1]
        return (
            self.pipeline.transform(df)
            .withColumn("score", score)
            .drop(_PROBABILITY_COL)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline as a new version under ``path``, writing the commit marker last.

        Until the marker exists, ``load`` returns the previous version, which is never modified.
        """
        version_path = files.next_version_path(spark, path)
        self.pipeline.save(version_path)
        files.write_json(
            spark,
            files.join(version_path, COMMIT_MARKER),
            {"settings": asdict(self.settings)},
        )

    @staticmethod
    def folder(spark: SparkSession, path: str) -> str | None:
        """Return the latest committed version's path for ``PipelineModel.load``, or None."""
        return files.latest_version_path(spark, path, COMMIT_MARKER)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load the latest committed model version under ``path``."""
        version_path = cls.folder(spark, path)
        if version_path is None:
            raise FileNotFoundError(f"no complete model at {path}")
        settings = files.read_json(spark, files.join(version_path, COMMIT_MARKER))[
            "settings"
        ]
        return cls(Settings(**settings), *PipelineModel.load(version_path).stages)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled data prepared for repeated training, with the encoding fitted on it.

    ``rated`` includes the out-of-fold target encodings of the categorical features.
    ``edge_sample`` returns the sample used to compute bin edges, shared by all fits with that seed.
    """

    rated: DataFrame
    encoding: Encoding
    n_positive: int
    n_rows: int
    edge_sample: Callable[[int], pa.Table]

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        keep: Sequence[str] = (),
        detect_binary: bool = True,
    ) -> TrainingSet:
        """Checkpoint the keys, label, ``features`` and ``keep``. Scans ``df`` three times.

        MLlib sampling depends on partitioning and row order, so both are derived only from the data.
        This keeps fits reproducible across clusters and task retries after executor loss.
        """
        if not features:
            raise ValueError("a model needs at least one feature")
        require_columns(df, features, "the training table")
        df, rates = df.selectExpr(*LEDGER_KEY, "label", *keep, *features), None
        text_cols = [
            x.name for x in df.schema if x.name in features and x.dataType == TEXT
        ]
        numeric_cols = sorted(set(features) - set(text_cols)) if detect_binary else []
        count_exprs = count("*"), count_if(col("label") == 1)
        n_rows, n_positive, *binary_flags = df.agg(
            *count_exprs, *map(is_binary, numeric_cols)
        ).first()
        if text_cols:
            fold = pmod(xxhash64(*LEDGER_KEY), lit(FOLDS)).cast("int")
            rates = CategoryRates.learn(df, text_cols, fold)
            df = rates.apply_out_of_fold(df, text_cols, fold)
        n_partitions = max(
            min(_DEFAULT_PARTITIONS, n_rows // _MIN_PARTITION_ROWS),
            estimate_fit_bytes(n_rows, len(features)) // _MAX_PARTITION_BYTES + 1,
        )
        encoded_df = checkpoint(
            df.repartition(n_partitions, *LEDGER_KEY).sortWithinPartitions(*LEDGER_KEY)
        )
        encoding = Encoding(
            features, list(compress(numeric_cols, binary_flags)), text_cols, rates
        )
        edge_sample = _memoize(
            partial(binned.edge_sample, encoded_df, encoding, n_rows)
        )
        return cls(encoded_df, encoding, n_positive, n_rows, edge_sample)

    @property
    def has_both_labels(self) -> bool:
        """Whether the data contains both positive and negative examples."""
        return 0 < self.n_positive < self.n_rows

    @property
    def n_bytes(self) -> int:
        """Estimated peak executor memory for one fit, in bytes."""
        return estimate_fit_bytes(self.n_rows, len(self.encoding.features))

    @property
    def rows(self) -> DataFrame:
        """The training data without the target-encoded columns."""
        return self.rated.drop(*map(rate_name, self.rated.columns))

    def where(self, condition: Column) -> TrainingSet:
        """Filter the training set and refit the encoding on the matching rows."""
        return self.prepare(self.rows.where(condition), self.encoding.features)

    def using(self, features: Sequence[str]) -> TrainingSet:
        """Return a training set restricted to ``features``."""
        return replace(self, encoding=self.encoding.subset(features))

    def fit(self, settings: Settings, seed: int = 0) -> RiskModel:
        """Fit one ensemble on the full training set."""
        if not self.has_both_labels:
            raise SingleClassError("cannot fit a model on rows of a single class")
        train = (
            self._grow_binned
            if self.n_rows >= _MIN_BINNED_ROWS
            else self._grow_with_mllib
        )
        return RiskModel(settings, self.encoding, train(settings, seed))

    def _grow_binned(self, settings: Settings, seed: int) -> Ensemble:
        class_counts = self.n_rows - self.n_positive, self.n_positive
        return binned.fit(
            self.rated,
            self.encoding,
            class_counts,
            self.edge_sample(seed),
            settings,
            seed,
        )

    def _grow_with_mllib(self, settings: Settings, seed: int) -> GBTClassificationModel:
        weight = when(col("label") == 1, float(settings.late_weight)).otherwise(1.0)
        train_df = self.rated.select(
            "label", weight.alias("weight"), self.encoding.vector()
        )
        classifier = GBTClassifier(
            featuresCol=INPUTS_COL,
            weightCol="weight",
            predictionCol="",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_fraction,
            featureSubsetStrategy=str(float(settings.column_fraction)),
            minWeightFractionPerNode=settings.min_leaf_share * settings.row_fraction,
            minInfoGain=settings.min_gain,
            seed=seed,
        )
        return classifier.fit(train_df)


def score_with_models(
    models: Sequence[RiskModel], df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, the ``model`` index and ``score`` per row and model, in a single scan."""
    score_cols = [f"_score_{index}" for index in range(len(models))]
    for model, score_col in zip(models, score_cols):
        df = model.score(df).withColumnRenamed("score", score_col)
    return df.select(*keep, posexplode(array(*score_cols)).alias("model", "score"))


def estimate_fit_bytes(n_rows: int, n_features: int) -> int:
    """Estimate the executor memory, in bytes, that MLlib uses for a fit of this size."""
    return n_rows * (_BYTES_PER_ROW + _BYTES_PER_FEATURE_VALUE * n_features)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    bytes_each: int = 0,
) -> list[Result]:
    """Run ``job`` concurrently for each item, in the caller's job group and scheduler pool.

    If each job caches up to ``bytes_each``, concurrency is capped to fit executor storage memory.
    """
    capacity = (
        int(_CACHE_FRACTION * _cache_bytes(spark) / bytes_each)
        if bytes_each
        else CONCURRENT_FITS
    )
    with ThreadPoolExecutor(max(1, min(capacity, CONCURRENT_FITS))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _memoize(job: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize ``job`` behind a lock, so concurrent callers wait instead of recomputing."""
    cached_job, lock = cache(job), Lock()

    def wrapper(item: Item) -> Result:
        with lock:
            return cached_job(item)

    return wrapper


def _cache_bytes(spark: SparkSession) -> int:
    """Sum executor storage memory. Spark also lists the driver, so exclude the largest entry."""
    statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toVector()
    )
    sizes = sorted(statuses.apply(index)._1() for index in range(statuses.size()))
    return sum(sizes[:-1] or sizes)

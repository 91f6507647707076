"""Encode feature columns as model inputs, consistently across training and scoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, expr, when

from duewatch.functions.numbers import zero_if_negligible
from duewatch.modelling.categories import CategoryRates, rate_name, fill_missing_text
from duewatch.operators.features import FEATURES, TEXT_FEATURES
from duewatch.schemas import LEDGER_KEY, require_columns
from duewatch.sources import files

# Name of the assembled feature vector column.
INPUTS_COL = "_inputs"


def filter_usable_features(names: Iterable[str | None]) -> list[str]:
    """Return known feature names, deduplicated in order. Keys and outcomes are excluded."""
    return [name for name in dict.fromkeys(names) if name in FEATURES]


def build_design_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the keys, split, label and the feature arrays from ``pack_inputs``."""
    return df.select(*LEDGER_KEY, "split", "label", *pack_inputs(features))


def pack_inputs(features: Sequence[str]) -> list[Column]:
    """Pack features into null-free ``numbers`` and ``categories`` arrays for any estimator."""
    numbers = _numeric_array([name for name in features if name not in TEXT_FEATURES])
    categories = array(
        *[fill_missing_text(name) for name in features if name in TEXT_FEATURES]
    )
    return [
        numbers.alias("numbers"),
        categories.cast("array<string>").alias("categories"),
    ]


def is_binary(feature: str) -> Column:
    """Build an aggregate testing whether the distinct values are exactly 0 and 1 (null as 0)."""
    value = zero_if_negligible(expr(f"coalesce(double({feature}), 0D)"))
    return (
        bit_or(when(value == 0, 0b001).when(value == 1, 0b010).otherwise(0b100))
        == 0b011
    )


class Encoding(Transformer, MLReadable, MLWritable):
    """The first pipeline stage, which assembles ``features`` into the feature vector.

    Features in ``binary`` are treated as 0/1 categoricals, and those in ``texts`` are
    target-encoded using ``rates``. Missing numeric values are filled with 0.
    """

    def __init__(
        self,
        features: Sequence[str],
        binary: Sequence[str] = (),
        texts: Sequence[str] = (),
        rates: CategoryRates | None = None,
    ):
        super().__init__()
        self.features = list(features)
        self.binary = [name for name in binary if name in features]
        self.texts = [name for name in texts if name in features]
        self.rates = rates if self.texts else None

    def subset(self, features: Sequence[str]) -> Encoding:
        """Return a copy of this encoding restricted to ``features``."""
        return Encoding(features, self.binary, self.texts, self.rates)

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add the target-encoded columns. Raise if a feature column is missing."""
        require_columns(df, self.features, "the table to score")
        return self.rates.apply(df, self.texts) if self.rates else df

    def values(self) -> Column:
        """Return an array with one double per feature. Requires the target-encoded columns."""
        return _numeric_array(self._sources())

    def columns(self) -> list[Column]:
        """Return ``values`` as separate columns, aliased to the feature names."""
        return [
            expr(_fill_missing_sql(x)).alias(name)
            for x, name in zip(self._sources(), self.features)
        ]

    def vector(self) -> Column:
        """Return ``values`` as an MLlib vector whose metadata marks binary features as nominal."""
        slots = [
            {"idx": index, "name": name} for index, name in enumerate(self.features)
        ]
        attributes = {
            "numeric": [slot for slot in slots if slot["name"] not in self.binary],
            "nominal": [
                {**slot, "num_vals": 2} for slot in slots if slot["name"] in self.binary
            ],
        }
        non_empty_attrs = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        metadata = {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(slots)}}
        return array_to_vector(self.values()).alias(INPUTS_COL, metadata=metadata)

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used to save this pipeline stage."""
        return _EncodingWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used to load this pipeline stage."""
        return _EncodingReader()

    def _sources(self) -> list[str]:
        return [rate_name(x) if x in self.texts else x for x in self.features]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.with_rates(dataset)
            .select("*", self.vector())
            .drop(*map(rate_name, self.texts))
        )


class _EncodingWriter(MLWriter):
    def __init__(self, encoding: Encoding):
        super().__init__()
        self._encoding = encoding

    def saveImpl(self, path: str) -> None:
        encoding = self._encoding
        names = {
            "features": encoding.features,
            "binary": encoding.binary,
            "texts": encoding.texts,
        }
        DefaultParamsWriter.saveMetadata(
            encoding, path, self.sparkSession, {"names": names}
        )
        if encoding.rates:
            encoding.rates.save(files.join(path, "rates"))


class _EncodingReader(MLReader):
    def load(self, path: str) -> Encoding:
        spark = self.sparkSession
        names = DefaultParamsReader.loadMetadata(path, spark)["names"]
        rates = (
            CategoryRates.load(spark, files.join(path, "rates"))
            if names["texts"]
            else None
        )
        return Encoding(**names, rates=rates)


def _numeric_array(names: Sequence[str]) -> Column:
    return expr(
        f"CAST(array({', '.join(map(_fill_missing_sql, names))}) AS array<double>)"
    )


def _fill_missing_sql(name: str) -> str:
    return f"nanvl(coalesce(double({name}), 0D), 0D)"

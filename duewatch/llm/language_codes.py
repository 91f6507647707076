"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary classifier on hashed byte n-grams that
separates the languages with a 1 in that bit from those with a 0. A text is assigned the language
whose codeword has the lowest loss, which tolerates a few wrong bits. Decoding is loss-weighted
(Escalera et al., 2010): each bit is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, map_from_arrays, when

from duewatch.llm import arrays
from duewatch.llm.batches import Tables, map_tables, map_texts, split_tables
from duewatch.llm.frames import sample_to_single_partition, uniform
from duewatch.llm.texts import WordUnits

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_FEATURE_BITS = 11
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# ASCII digits, punctuation and symbols carry little language signal, so they map to spaces.
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)

# The ridge penalty equals the sampling noise of a text with this many n-grams.
_SHORT_TEXT_NGRAMS = 400

# Up to this many languages, the code has one bit for every possible binary split.
_MAX_EXHAUSTIVE = 7

_PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean"
_MODEL_SCHEMA = "languages array<string>, weights array<double>, trust array<double>"


@dataclass(frozen=True)
class LanguageClassifier:
    """A model with +1/-1 codewords, a linear classifier per bit, and decoding weights in ``trust``."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 4000, seed: int = 0
    ) -> LanguageClassifier:
        """Train on ``text`` and ``lang`` from a seeded sample of at most ``max_examples`` rows.

        Sampling is stratified with an equal quota per language. Rows without a language or a letter
        are ignored, as are other columns, and rows are not deduplicated. Raises ValueError if there
        are more than ``max_examples // 20`` languages.
        """
        text = make_valid_utf8(col("text").cast("string"))
        lang = col("lang").cast("string")
        labelled = docs.where(lang.isNotNull() & _has_letter(text)).select(
            uniform(seed, "doc_id").alias("draw"),
            lang.alias("lang"),
            text.alias("text"),
        )
        counts = dict(
            labelled.groupBy("lang").count().limit(max_examples // 20 + 1).collect()
        )
        if len(counts) > max_examples // 20:
            raise ValueError(
                "there are too many languages to learn; raise max_examples"
            )
        untrained = cls(
            [], np.empty((0, 1)), np.zeros((_NUM_FEATURES, 1)), np.empty((0, 1))
        )
        if not counts:
            return untrained
        count_by_lang = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
        scaled_draw = (
            col("draw") * count_by_lang[col("lang")] * len(counts) / max_examples
        )
        sampled = labelled.withColumn("draw", scaled_draw).where(col("draw") < 1)
        features = map_tables(
            sampled, _with_ngram_frequencies, "draw double, lang string, shares binary"
        )
        # Fit on an executor: the sample and its normal equations are far larger than the model.
        model_rows = map_tables(
            sample_to_single_partition(features, max_examples),
            _fit_classifier,
            _MODEL_SCHEMA,
        ).collect()
        if not model_rows:
            return untrained
        ((languages, weights, bit_weights),) = model_rows
        codebook = codewords(len(languages))
        weights = np.reshape(weights, (_NUM_FEATURES, -1))
        bit_weights = np.reshape(bit_weights, codebook.shape)
        return cls(languages, codebook, weights, bit_weights)

    @classmethod
    def _train(
        cls, languages: list[str], labels: np.ndarray, features: np.ndarray
    ) -> LanguageClassifier:
        """Fit each bit's classifier by regularised least squares, weighting languages equally."""
        codebook = codewords(len(languages))
        class_counts = np.bincount(labels)
        sample_weights = (1 / (len(languages) * class_counts[labels])).astype(
            np.float32
        )
        weighted = features * np.sqrt(sample_weights)[:, None]
        ridge_penalty = (
            sample_weights @ features + 0.1 / _NUM_FEATURES
        ) / _SHORT_TEXT_NGRAMS
        targets = features.T @ (sample_weights[:, None] * codebook[labels]).astype(
            np.float32
        )
        weights = np.linalg.solve(
            weighted.T @ weighted + np.diag(ridge_penalty), targets
        )
        n_correct = np.ones(codebook.shape)
        np.add.at(
            n_correct,
            labels,
            features @ weights.astype(np.float32) * codebook[labels] > 0,
        )
        return cls(
            languages,
            codebook,
            weights,
            n_correct / n_correct.sum(axis=1, keepdims=True),
        )

    def identify(self, text: Column, min_score: float = 0.25) -> Column:
        """Predict a struct of ``lang``, a ``score`` from 0 to 1, and an ``ambiguous`` flag.

        The score is 1 - best loss / second-best loss; below ``min_score`` the text is ambiguous.
        A tie scores 0 and resolves to the first language in code point order. The prediction uses
        only the text, without truncation. A text that is null or has no letter is ``und``, scores 0
        and is ambiguous; an untrained model gives that result for every text.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        text = make_valid_utf8(text.cast("string"))
        valid_text = when(_has_letter(text), text)
        return map_texts(
            valid_text,
            lambda texts: broadcast_model.value.judge(texts, min_score),
            _PREDICTION_SCHEMA,
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.25) -> DataFrame:
        """Filter out documents with an undetermined or ambiguous language, keeping all columns."""
        return docs.where(~self.identify(col("text"), min_score)["ambiguous"])

    def losses(self, bits: np.ndarray) -> np.ndarray:
        """Compute the weighted squared hinge loss for each row of predicted bits and language."""
        positive_loss = np.maximum(1 - bits, 0) ** 2
        negative_loss = np.maximum(1 + bits, 0) ** 2
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.trust * is_positive).T
            + negative_loss @ (self.trust * ~is_positive).T
        )

    def judge(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Compute ``identify`` predictions for a batch. Texts without a letter must be null."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        scorable = np.asarray(texts.is_valid()) & bool(self.languages)
        if scorable.any():
            losses = self.losses(
                ngram_frequencies(texts)[scorable] @ self.weights
            ).round(9)
            sorted_losses = np.sort(
                np.pad(losses, ((0, 0), (0, 1)), constant_values=np.inf)
            )
            langs[scorable] = np.array(self.languages, object)[losses.argmin(axis=1)]
            scores[scorable] = 1 - sorted_losses[:, 0] / sorted_losses[:, 1]
        fields = [
            pa.array(langs, pa.string()),
            scores,
            (scores < min_score) | ~scorable,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "ambiguous"])


def codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language; any two differ in at least half of their bits.

    Uses the exhaustive code up to ``_MAX_EXHAUSTIVE`` languages, and Hadamard matrix rows beyond.
    """
    language = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE:
        bits = np.arange(1, max(2 ** (n_languages - 1), 2)) >> language & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 2 ** (n_languages - 1).bit_length()) & language
            )
            & 1
        )
    return 2.0 * bits - 1


def ngram_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the relative frequencies of each text's hashed, lower-cased byte n-grams."""
    data, offsets = arrays.flatten_strings(pc.utf8_lower(texts))
    words = WordUnits.of(arrays.as_binary(_LETTER_OR_SPACE[data], offsets))
    offsets = words.bounds[words.offsets]
    windows = arrays.sliding_uint64(words.data)[:-1].astype(np.uint32)
    for remaining in range(1, max(_NGRAM_SIZES)):
        windows[offsets[1:][np.diff(offsets) >= remaining] - remaining] &= (
            2 ** (8 * remaining) - 1
        )
    row_offsets = arrays.parent_indices(np.diff(offsets)) * _NUM_FEATURES
    counts = 0
    for size in _NGRAM_SIZES:
        hashed = (
            windows & 2 ** (8 * size) - 1
        ) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
        counts += np.bincount(
            row_offsets + hashed, minlength=len(texts) * _NUM_FEATURES
        )
    totals = np.maximum(len(_NGRAM_SIZES) * np.diff(offsets), 1)
    return counts.reshape(len(texts), _NUM_FEATURES) / totals[:, None]


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _with_ngram_frequencies(tables: Tables) -> Tables:
    for batch in split_tables(tables):
        features = ngram_frequencies(arrays.to_contiguous(batch["text"])).astype(
            np.float32
        )
        yield batch.drop_columns("text").append_column(
            "shares", arrays.rows_as_binary(features)
        )


def _fit_classifier(tables: Tables) -> Tables:
    if batches := list(tables):
        sample = pa.concat_tables(batches)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        features = arrays.rows_from_binary(sample["shares"], np.float32, _NUM_FEATURES)
        model = LanguageClassifier._train(languages.tolist(), labels, features)
        weights = model.weights.ravel()
        bit_weights = model.trust.ravel()
        yield pa.table(
            {
                "languages": [model.languages],
                "weights": [weights],
                "trust": [bit_weights],
            }
        )

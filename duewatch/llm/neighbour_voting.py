"""A k-nearest-neighbours document quality classifier.

Texts are compared in a latent semantic space (Deerwester et al., 1990) spanned by the top singular
vectors of the labelled examples' TF-IDF matrix. Terms include both words and *word shapes*, such as
"uppercase, ending in punctuation", because shape signals low-quality text better than vocabulary.
The example vectors are broadcast, and every document is compared with all of them, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col

from duewatch.llm import arrays
from duewatch.llm.batches import Tables, map_tables, map_texts, split_tables
from duewatch.llm.frames import select_id_and_text, collect_sample, uniform
from duewatch.llm.texts import WordUnits

_WORD_TERMS = 1024

# A word shape combines the classes of its first, middle and last byte, its length class, and whether
# its bigram with the previous word repeats in the text. Bytes not listed here form a fifth class.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ]
)
_LENGTH_CLASS_STARTS = (2, 4, 8)
_WORD_SHAPE_DIMS = (5, 5, 5, 4, 2)
_NUM_TERMS = _WORD_TERMS + int(np.prod(_WORD_SHAPE_DIMS))

_POWER_ITERATIONS = 3
_DOCUMENTS_PER_BLOCK = 128

# Similarities within this tolerance are tied, regardless of floating-point rounding in their block.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnScorer:
    """A k-NN model holding labelled unit vectors and the term-weight projection into their space.

    Each neighbour is weighted by its cosine similarity raised to ``sharpness``, so a few close
    examples of a rare kind of text outweigh many distant ones.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float = 8.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        neighbours: int = 15,
        dimensions: int = 48,
        max_examples: int = 6000,
        seed: int = 0,
    ) -> KnnScorer:
        """Fit on a seeded sample of at most ``max_examples`` documents with a 0/1 ``label``.

        Null labels, labels without a matching document and other columns are ignored. Multiple
        labels for a document are averaged, and each duplicate document row is a separate example.
        """
        texts = select_id_and_text(docs)
        valid_labels = labels.select(
            "doc_id", col(label).cast("double").alias("label")
        ).dropna()
        doc_labels = (
            valid_labels.join(texts, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(avg("label"))
        )
        with_draw = doc_labels.toDF("doc_id", "label").withColumn(
            "draw", uniform(seed, "doc_id")
        )
        candidates = with_draw.where(col("draw") * with_draw.count() < 2 * max_examples)
        sampled_labels = broadcast(candidates.orderBy("draw").limit(max_examples))
        schema = "draw double, label double, terms binary"
        features = map_tables(
            texts.join(sampled_labels, "doc_id"), _with_term_weights, schema
        )
        sample = collect_sample(features, max_examples)
        terms = arrays.rows_from_binary(sample["terms"], np.float16, _NUM_TERMS).astype(
            np.float32
        )
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        terms *= idf
        components = _top_singular_vectors(
            arrays.normalize_rows(terms), dimensions, seed
        )
        examples = arrays.normalize_rows((terms @ components).astype(np.float64))
        return cls(
            idf[:, None] * components, examples, sample["label"].to_numpy(), neighbours
        )

    def score(self, text: Column) -> Column:
        """Return the mean label of a text's nearest neighbours, weighted by cosine similarity.

        The score depends only on the full, untruncated text, so identical texts get identical
        scores. Examples tied with the k-th neighbour are included. A text with no similar example,
        such as a null or empty one, gets the examples' mean label, or 0.5 if there are none.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        text = text.cast("string").cast("binary")
        return map_texts(
            text, lambda texts: pa.array(broadcast_model.value.vote(texts)), "double"
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed the texts as unit vectors in the latent space."""
        return arrays.normalize_rows(term_weights(texts) @ self.projection)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts as described in ``score``."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.embed(texts)
        blocks = np.split(
            vectors, range(_DOCUMENTS_PER_BLOCK, len(vectors), _DOCUMENTS_PER_BLOCK)
        )
        return np.concatenate([self._vote_on(block) for block in blocks]).round(9)

    def _vote_on(self, block: np.ndarray) -> np.ndarray:
        cosines = block @ self.examples.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(cosines, kth_index, axis=1)[:, kth_index]
        row, neighbour = np.nonzero(
            cosines >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)[:, None]
        )
        weights = cosines[row, neighbour] ** self.sharpness
        weight_sums = np.bincount(row, weights, len(block))
        weighted_votes = np.bincount(row, weights * self.labels[neighbour], len(block))
        prior = np.full(len(block), self.labels.mean())
        return np.divide(weighted_votes, weight_sums, out=prior, where=weight_sums > 0)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``sqrt(term count / word count)`` for each text and term."""
    words = WordUnits.of(texts)
    hashes = words.each_hash()
    text_index = arrays.parent_indices(words.sizes)
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds) - 1
    prev_hashes = np.where(
        arrays.positions_in_list(words.sizes) > 0, np.roll(hashes, 1), 0
    )
    is_repeated = arrays.is_duplicated(
        arrays.factorize(
            arrays.mix64(prev_hashes + text_index.view(np.uint64)) ^ hashes
        )
    )
    byte_classes = [
        _BYTE_TO_CLASS[words.data[starts + offset]]
        for offset in (0, lengths // 2, lengths - 1)
    ]
    length_class = np.searchsorted(_LENGTH_CLASS_STARTS, lengths, "right")
    word_shapes = np.ravel_multi_index(
        [*byte_classes, length_class, is_repeated], _WORD_SHAPE_DIMS
    )
    terms = np.stack([(hashes % _WORD_TERMS).view(np.int64), _WORD_TERMS + word_shapes])
    counts = np.bincount(
        (text_index * _NUM_TERMS + terms).ravel(), minlength=len(texts) * _NUM_TERMS
    )
    return np.sqrt(
        counts.reshape(len(texts), _NUM_TERMS) / np.maximum(words.sizes, 1)[:, None]
    )


def _with_term_weights(tables: Tables) -> Tables:
    for batch in split_tables(tables):
        terms = term_weights(batch["text"]).astype(np.float16)
        yield batch.drop_columns("text").append_column(
            "terms", arrays.rows_as_binary(terms)
        )


def _top_singular_vectors(
    matrix: np.ndarray, n_components: int, seed: int
) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised SVD (Halko et al., 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ np.linalg.qr(matrix @ basis).Q).Q
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ vt[:n_components][singular_values[:n_components] > 1e-4].T

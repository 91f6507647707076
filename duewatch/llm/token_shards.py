"""Sharded storage for a tokenised corpus that can be queried without decoding.

Documents are sorted by ID and grouped into shards. Each shard is a single-row, Zstandard-compressed
Parquet file containing a wavelet matrix of its token IDs (bit planes and rank counts) and the IDs
and lengths of its documents. A small index table stores each shard's global token offset. All I/O
goes through Spark, so any file system is supported and task retries do not create duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from duewatch.llm import arrays
from duewatch.llm.batches import Tables, map_tables
from duewatch.llm.frames import select_id_and_text, shuffle_partitions
from duewatch.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, make_document_encoder
from duewatch.llm.wavelet_matrix import BitPlane, WaveletMatrix
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import with_running_totals
from duewatch.sources import files

SHARD_TOKENS = 2**22

# Maximum number of positions per rank or select call.
_POSITION_BATCH_SIZE = 2**16

_SHARD_SCHEMA = (
    "n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
)
_TOKEN_POSITION_SCHEMA = "position long, token_id long, doc_id long, offset long"
_FILE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Shard:
    """In-memory view of a shard file. Document i spans tokens ``offsets[i]:offsets[i + 1]``."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def each_of(cls, tables: Tables) -> Iterator[Shard]:
        """Yield the shards in a partition without copying their bit planes."""
        for table in tables:
            columns = table.select(
                ["start", "n_tokens", "doc_ids", "lengths", "planes"]
            ).columns
            for start, n_tokens, doc_ids, lengths, raw_planes in zip(*columns):
                planes = [
                    BitPlane.from_bytes(plane.as_buffer())
                    for plane in raw_planes.values
                ]
                offsets = arrays.sizes_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(n_tokens.as_py(), planes)
                yield cls(start.as_py(), doc_ids.values, offsets, matrix)

    def starts_of(self, phrase: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of start positions where ``phrase`` matches within a single document.

        Finds candidates with ``select`` on the rarest token, then checks the rest with ``access``.
        """
        counts = self.matrix.count(phrase)
        rarest_idx, *other_indices = np.argsort(counts, kind="stable").tolist()
        for ranks in _iter_position_batches(0, counts[rarest_idx]):
            hits = self.matrix.select(int(phrase[rarest_idx]), ranks)
            starts = hits - rarest_idx
            next_doc = np.searchsorted(self.offsets, hits, "right")
            min_start = self.offsets[next_doc - 1]
            max_start = self.offsets[next_doc] - len(phrase)
            starts = starts[(min_start <= starts) & (starts <= max_start)]
            for idx in other_indices:
                starts = starts[self.matrix.access(starts + idx) == phrase[idx]]
            yield starts

    def described(self, positions: np.ndarray, tokens: np.ndarray) -> pa.Table:
        """Build a table of tokens with their corpus positions, document IDs and document offsets."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return pa.table(
            {
                "position": self.start + positions,
                "token_id": tokens,
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.offsets[doc_indices],
            }
        )


class TokenShards:
    """Query interface for the shards stored at ``path`` by ``write``."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.parquet(files.join(path, "shards"))
        self._starts = spark.read.parquet(files.join(path, "starts"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        path: str,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenShards:
        """Tokenise each document in full, append the end ID, and write shards sorted by ID.

        ``path`` must not already be in use. A shard is closed after the document that brings it to
        at least ``shard_tokens`` tokens, so documents are never split. Null or empty text produces
        only the end ID. Null IDs sort first, ties are broken by a hash of the text, and duplicate
        rows are preserved. Other columns are ignored; empty input produces no shards.
        """
        if not 0 < shard_tokens <= 2**30:
            raise ValueError("a shard holds from one to 2**30 tokens")
        spark = docs.sparkSession
        encode = make_document_encoder(spark, vocabulary)

        def build_shards(documents: Tables) -> Tables:
            for doc_ids, lengths, ids in _group_into_shards(
                encode(documents), shard_tokens
            ):
                planes = [plane.to_bytes() for plane in WaveletMatrix.of(ids).planes]
                cols = {
                    "doc_ids": doc_ids,
                    "lengths": lengths,
                    "planes": pa.array(planes),
                }
                row = {
                    name: arrays.as_lists(items, [len(items)])
                    for name, items in cols.items()
                }
                yield pa.table({"n_tokens": [len(ids)], **row})

        shards = map_tables(
            _range_partition_texts(select_id_and_text(docs)),
            build_shards,
            _SHARD_SCHEMA,
        )
        shards_with_id = shards.withColumn("shard", monotonically_increasing_id())
        shards_with_id.write.options(**_FILE_OPTIONS).parquet(
            files.join(path, "shards")
        )

        shard_sizes = spark.read.parquet(files.join(path, "shards")).select(
            "shard", "n_tokens"
        )
        shard_offsets = with_running_totals(
            shard_sizes, [], ["shard"], ["n_tokens"]
        ).selectExpr(
            "shard", "n_tokens_running - n_tokens AS start", "n_tokens_running AS end"
        )
        shard_offsets.write.parquet(files.join(path, "starts"))
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the global token offset. ``ids`` holds little-endian unsigned 32-bit integers.
        """

        def decode_shard(shard: Shard) -> Tables:
            yield pa.table(
                {
                    "doc_id": shard.doc_ids,
                    "start": shard.start + shard.offsets[:-1],
                    "n_tokens": np.diff(shard.offsets),
                    "ids": arrays.as_binary(
                        shard.matrix.decoded().astype(TOKEN_ID_DTYPE), shard.offsets
                    ),
                }
            )

        return self._map(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the tokens at positions ``[start, end)``, reading only the overlapping shards."""

        def read_range(shard: Shard) -> Tables:
            lower, upper = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.size
            )
            for positions in _iter_position_batches(lower, upper):
                yield shard.described(positions, shard.matrix.access(positions))

        overlapping_shards = self._starts.where(
            (col("start") < end) & (col("end") > start)
        )
        min_id, max_id = overlapping_shards.agg(F.min("shard"), F.max("shard")).first()
        return self._map(
            read_range,
            _TOKEN_POSITION_SCHEMA,
            self._shards.where(col("shard").between(min_id, max_id)),
        )

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Return the count ``n`` of each ``token_id``, using two rank queries per plane and shard."""
        tokens = np.unique(np.fromiter(token_ids, np.int64))

        def count_tokens(shard: Shard) -> Tables:
            yield pa.table({"token_id": tokens, "n": shard.matrix.count(tokens)})

        shard_counts = self._map(count_tokens, "token_id long, n long")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_ids: Iterable[int]) -> DataFrame:
        """Return every ``position`` of each ``token_id``, with ``doc_id`` and document ``offset``."""
        tokens = np.unique(np.fromiter(token_ids, np.int64))

        def find_occurrences(shard: Shard) -> Tables:
            for token, count in zip(tokens.tolist(), shard.matrix.count(tokens)):
                for ranks in _iter_position_batches(0, count):
                    positions = shard.matrix.select(token, ranks)
                    yield shard.described(positions, np.full(len(ranks), token))

        return self._map(find_occurrences, _TOKEN_POSITION_SCHEMA)

    def phrases(self, phrases: Sequence[Sequence[int]]) -> DataFrame:
        """Find all matches of the given token ID sequences without decoding any shard.

        Start positions are reported as in ``occurrences``, and ``phrase`` is the zero-based index
        of the matched sequence. Matches may overlap, but never span two documents.
        """
        if not all(map(len, phrases)):
            raise ValueError("a phrase needs at least one token")
        phrase_arrays = [np.array(phrase, np.int64) for phrase in phrases]

        def find_phrases(shard: Shard) -> Tables:
            for phrase_idx, phrase in enumerate(phrase_arrays):
                for starts in shard.starts_of(phrase):
                    matches = shard.described(starts, np.full(len(starts), phrase[0]))
                    yield matches.append_column(
                        "phrase", pa.repeat(phrase_idx, len(starts))
                    )

        return self._map(
            find_phrases, "phrase int, position long, doc_id long, offset long"
        )

    def _map(
        self,
        func: Callable[[Shard], Tables],
        schema: str,
        subset: DataFrame | None = None,
    ) -> DataFrame:
        def process_partition(tables: Tables) -> Tables:
            for shard in Shard.each_of(tables):
                yield from func(shard)

        shards = self._shards if subset is None else subset
        return map_tables(
            lookup_join(shards, self._starts.drop("end"), ["shard"]),
            process_partition,
            schema,
        )


def _range_partition_texts(texts: DataFrame) -> DataFrame:
    """Range-partition and sort texts by ID, using the source partition to spread duplicate rows."""
    keyed_df = texts.withColumns(
        {"hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(
        shuffle_partitions(texts), "doc_id", "hash", "origin"
    )
    return partitioned_df.sortWithinPartitions("doc_id", "hash").select(
        "doc_id", "text"
    )


def _group_into_shards(
    encoded_batches: Iterable[tuple[pa.Table, np.ndarray, np.ndarray]],
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Regroup encoded batches into one (document IDs, lengths, token IDs) tuple per shard."""
    buffer, remaining_capacity = [], shard_tokens

    def flush_buffer() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for batch, ids, lengths in encoded_batches:
        doc_ids, offsets, start = (
            arrays.to_contiguous(batch["doc_id"]),
            arrays.sizes_to_offsets(lengths),
            0,
        )
        while start < len(lengths):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_capacity),
                len(lengths),
            )
            tokens = ids[offsets[start] : offsets[end]]
            tokens = tokens.astype(np.min_scalar_type(tokens.max()))
            buffer.append((doc_ids[start:end], lengths[start:end], tokens))
            start = end
            remaining_capacity = remaining_capacity - len(tokens)
            if remaining_capacity <= 0:
                yield flush_buffer()
                remaining_capacity = shard_tokens
    if buffer:
        yield flush_buffer()


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _POSITION_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _POSITION_BATCH_SIZE, end))

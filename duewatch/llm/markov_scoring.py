"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. Training tokens are
counted into a distributed vocabulary. Every word that occurs at least three times gets its own
model symbol, with no cap on the number of symbols. All other words are emitted as the "rare" symbol
and then drawn in proportion to their smoothed counts, so text probabilities are normalized.

Only a bounded head of the vocabulary is broadcast. Tail words, which cannot be frequent, get their
counts and symbols from a join. Each Baum-Welch pass reads all training texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from duewatch.llm import arrays
from duewatch.llm.batches import MB, Tables, coalesce_tables, map_tables, split_tables
from duewatch.llm.frames import select_id_and_text, hint_shuffle_join
from duewatch.llm.sharded_markov import ShardedMarkov, map_blocks, symbol_dtype
from duewatch.llm.texts import WordUnits
from duewatch.operators.joins import salted_join
from duewatch.operators.ordering import with_position
from duewatch.sources.scratch import scratch_space

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""

# Rarer words carry too little information about the hidden states to get their own symbol.
_MIN_SYMBOL_COUNT = 3

_ENCODED_SCHEMA = (
    "doc_id long, trains boolean, symbols binary, tail array<binary>, n_tokens long, n_head long, "
    "head_logs double, rare_logs double"
)
_SEQUENCE_SCHEMA = (
    "block int, doc_id long, trains boolean, symbols binary, n_tokens long, n_known long, "
    "n_rare long, logs double, rare_logs double"
)


@dataclass(frozen=True)
class HeadVocabulary:
    """The end token and the most frequent words, with totals for the full vocabulary.

    The top ``n_symbols`` words, possibly extending past the head, are symbols; "rare" comes next.
    """

    words: pa.Array
    counts: np.ndarray
    n_symbols: int
    symbol_tokens: int
    total_tokens: int
    total_words: int

    @classmethod
    def of(cls, vocabulary: DataFrame, max_words: int) -> HeadVocabulary:
        """Collect at most ``max_words`` words, along with totals for the full vocabulary."""
        count = col("count")
        is_end = col("word") == _END_TOKEN
        by_log_count = vocabulary.groupBy(floor(8 * log2(count)).alias("size"))
        histogram = by_log_count.agg(F.min(count), F.count("*"), F.sum(count)).collect()
        total_words = 0
        total_tokens = 0
        is_frequent = lit(False)
        for _, min_count, n_words, n_tokens in sorted(histogram, reverse=True):
            total_words = total_words + n_words
            total_tokens = total_tokens + n_tokens
            if total_words <= max_words:
                is_frequent = count >= min_count
        head = (
            vocabulary.where(is_frequent | is_end).withColumn("end", is_end).toArrow()
        )
        head = head.sort_by(
            [("end", "descending"), ("count", "descending"), ("word", "ascending")]
        )
        words = pa.array([_END_TOKEN, *head["word"][1:].to_pylist()], pa.large_binary())
        counts = head["count"].to_numpy() if len(head) else np.zeros(1, np.int64)
        stats = vocabulary.where(_is_word_symbol()).agg(
            F.count("*"), zeroifnull(F.sum(count))
        )
        n_words, n_tokens = stats.first()
        return cls(
            words,
            counts,
            n_words + 1,
            n_tokens + int(counts[0]),
            total_tokens,
            total_words,
        )

    @property
    def mass(self) -> int:
        """The total count after add-one smoothing, including one for the unknown word."""
        return self.total_tokens + self.total_words + 1

    @property
    def rare_mass(self) -> int:
        """The portion of ``mass`` assigned to the "rare" symbol."""
        return max(self.mass - self.symbol_tokens - self.n_symbols, 1)

    def frequencies(self, indexed_vocab: DataFrame) -> DataFrame:
        """Return the smoothed relative frequency of each symbol."""
        words = indexed_vocab.where(_is_word_symbol()).select(
            "symbol", col("count") + 1
        )
        masses = [int(self.counts[0]) + 1, self.rare_mass]
        special_symbols = pa.table({"symbol": [0, self.n_symbols], "mass": masses})
        symbols = indexed_vocab.sparkSession.createDataFrame(special_symbols).union(
            words
        )
        total = self.symbol_tokens + self.n_symbols + self.rare_mass
        return symbols.select("symbol", (col("mass") / total).alias("frequency"))

    def encode(self, documents: Tables) -> Tables:
        """Encode each text as symbol IDs, with its tail words and aggregates of its head words."""
        # Index -1 marks a tail word. Its placeholder symbol is the ID after "rare".
        log_counts = np.append(np.log10(self.counts + 1), 0)
        symbol_map = np.minimum(np.arange(len(self.counts)), self.n_symbols)
        symbol_map = np.append(symbol_map, self.n_symbols + 1).astype(
            symbol_dtype(self.n_symbols + 1)
        )
        for batch in split_tables(documents, 8 * MB):
            words = WordUnits.of(batch["text"], lower=True)
            head_ids = pc.index_in(words.each(), self.words).fill_null(-1).to_numpy()
            tail = words.each().filter(head_ids < 0).cast(pa.binary())
            token_ids = np.insert(head_ids, words.offsets[1:], 0)
            offsets = words.offsets + np.arange(len(words.offsets))
            symbols = symbol_map[token_ids]
            token_log_counts = log_counts[token_ids]
            is_rare = symbols == self.n_symbols
            yield pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "trains": batch["trains"],
                    "symbols": arrays.as_binary(symbols, offsets),
                    "tail": arrays.as_lists(
                        tail, arrays.list_sums(head_ids < 0, words.offsets)
                    ),
                    "n_tokens": np.diff(offsets),
                    "n_head": arrays.list_sums(token_log_counts > 0, offsets),
                    "head_logs": arrays.list_sums(token_log_counts, offsets),
                    "rare_logs": arrays.list_sums(token_log_counts * is_rare, offsets),
                }
            )


def markov_scores(
    docs: DataFrame,
    trains: Column,
    n_states: int = 8,
    passes: int = 5,
    max_symbols: int = 2**20,
    max_head_words: int = 2**18,
    seed: int = 0,
    precision: type[np.floating] = np.float32,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score the full text of every row.

    Returns per row ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus's
    ``train_tokens``, and two log10 probabilities: ``base_score`` under add-one unigrams, and
    ``score`` under the hidden Markov model. At most ``max_head_words`` words, and the emissions of
    at most ``max_symbols`` symbols, are broadcast. The rest stay distributed, so neither limit
    affects scores. Emissions are transferred and applied in ``precision``, and summed in float64.

    Null or empty text yields only the end token. Duplicate rows and rows with a null ID are each
    counted and scored. Without training rows every token is unknown, and scores are still finite.
    Extra columns are ignored; empty input produces empty output.
    """
    if max_symbols < 1:
        raise ValueError("at least the emissions of the end token are broadcast")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, trains.eqNullSafe(True).alias("trains"))
    with scratch_space(spark) as store:
        with scratch_space(spark) as store_temp:
            counts = map_tables(
                texts.where("trains"), _count_tokens, "word binary, count long"
            )
            vocabulary = store_temp(
                counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            head = HeadVocabulary.of(vocabulary, max_head_words)
            indexed_vocab = store_temp(_assign_symbol_ids(vocabulary))
            encoded = _map_with_model(
                head, texts, HeadVocabulary.encode, _ENCODED_SCHEMA
            )
            encoded = store_temp(
                encoded.withColumn("row", monotonically_increasing_id())
            )
            n_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
            sizes = (
                head.n_symbols + 1,
                max_symbols,
                n_tokens,
                spark.sparkContext.defaultParallelism,
            )
            model = ShardedMarkov.sized(n_states, precision, *sizes)
            tail_words = store_temp(_lookup_tail_words(encoded, indexed_vocab))
            sequences = store(
                _merge_tail_words(encoded, tail_words, model), model.buckets
            )
            frequencies = store(head.frequencies(indexed_vocab))

        rare_log_prob = col("rare_logs") - col("n_rare") * math.log10(head.rare_mass)
        return model.train_and_score(sequences, frequencies, passes, seed).select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(head.total_tokens).cast("long").alias("train_tokens"),
            (col("logs") - col("n_tokens") * math.log10(head.mass)).alias("base_score"),
            (col("likelihood") + rare_log_prob).alias("score"),
        )


def _count_tokens(documents: Tables) -> Tables:
    def count_per_batch() -> Tables:
        for batch in split_tables(documents, 8 * MB):
            words, counts = (
                WordUnits.of(batch["text"], lower=True).each().value_counts().flatten()
            )
            yield pa.table({"word": words, "count": counts})
            yield pa.table(
                {"word": pa.array([_END_TOKEN], words.type), "count": [len(batch)]}
            )

    for counts in coalesce_tables(count_per_batch(), 32 * MB):
        totals = counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield totals.rename_columns({"count_sum": "count"})


def _is_word_symbol() -> Column:
    return (col("count") >= _MIN_SYMBOL_COUNT) & (col("word") != _END_TOKEN)


def _assign_symbol_ids(vocabulary: DataFrame) -> DataFrame:
    """Assign each eligible word a one-based ``symbol`` ID, in head vocabulary order."""
    ranked = with_position(
        vocabulary.where(_is_word_symbol()), [], [desc("count"), "word"]
    )
    unranked = vocabulary.where(~_is_word_symbol())
    return ranked.withColumnRenamed("position", "symbol").unionByName(unranked, True)


def _lookup_tail_words(encoded: DataFrame, indexed_vocab: DataFrame) -> DataFrame:
    """Look up each tail word's ``count`` and ``symbol``, keyed by ``row`` and index ``place``."""
    # Salt the join against skew: a word that is rare in training may be frequent in other texts.
    tokens = encoded.select("row", posexplode("tail").alias("place", "word"))
    return salted_join(
        tokens, hint_shuffle_join(indexed_vocab), ["word"], "inner"
    ).drop("word")


def _merge_tail_words(
    encoded: DataFrame, tail_words: DataFrame, model: ShardedMarkov
) -> DataFrame:
    """Partition the encoded texts into blocks and merge in their tail words within each block."""
    rare_id = model.n_symbols - 1

    def merge_block(texts: pa.Table, tail: pa.Table) -> pa.Table:
        symbols, offsets = arrays.from_binary(
            texts["symbols"], symbol_dtype(rare_id + 1)
        )
        tail_pos = np.flatnonzero(symbols > rare_id)
        symbols = np.minimum(symbols, rare_id)
        row_idx = pc.index_in(tail["row"], texts["row"]).to_numpy()
        tail_ids = tail["symbol"].fill_null(rare_id).to_numpy()
        log_counts = np.log10(np.add(tail["count"], 1))
        symbols[
            tail_pos[
                np.searchsorted(tail_pos, offsets)[row_idx] + tail["place"].to_numpy()
            ]
        ] = tail_ids

        def add_tail_totals(
            head_col: str, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return texts[head_col].to_numpy() + np.bincount(
                row_idx, weights, len(texts)
            )

        return pa.table(
            {
                **{
                    name: texts[name]
                    for name in ("block", "doc_id", "trains", "n_tokens")
                },
                "symbols": arrays.as_binary(symbols, offsets),
                "n_known": add_tail_totals("n_head"),
                "n_rare": arrays.list_sums(symbols == rare_id, offsets),
                "logs": add_tail_totals("head_logs", log_counts),
                "rare_logs": add_tail_totals(
                    "rare_logs", log_counts * (tail_ids == rare_id)
                ),
            }
        )

    return map_blocks(
        model.dealt(encoded.drop("tail")),
        model.dealt(tail_words),
        merge_block,
        _SEQUENCE_SCHEMA,
    )


def _map_with_model(
    model: object, df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Broadcast a bounded-size model and run ``map_tables`` with it as ``func``'s first argument."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return map_tables(df, lambda tables: func(broadcast_model.value, tables), schema)

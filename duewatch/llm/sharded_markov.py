"""Baum-Welch and scoring for a hidden Markov model whose emissions need not fit on one machine.

Sequences are hash-partitioned into blocks, which are bucketed and never shuffled again. Symbols are
partitioned into shards. Only the emissions of the lowest symbol IDs are broadcast. Each block
receives the emissions of the other symbols it contains and sends its expected counts back to the
shards, which aggregate them incrementally. Blocks and shards exchange data as *parts*: rows with
an array of symbols and their values, one per symbol and state.

Partitioning only affects where the work runs: results match the in-memory ``HiddenMarkov``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.llm import arrays
from duewatch.llm.batches import (
    MB,
    Tables,
    coalesce_tables,
    map_groups,
    map_tables,
    ship_library,
)
from duewatch.llm.hidden_markov import HiddenMarkov, emission_noise, emission_prior
from duewatch.sources.buckets import BucketSpec
from duewatch.sources.scratch import scratch_space, scratch_table
from duewatch.sources.tables import small_table

BLOCK_TOKENS = 2**22
SHARD_SYMBOLS = 2**16

# Blocks are hashed into buckets. Using several buckets per block means few blocks share a task.
_BUCKETS_PER_BLOCK = 4
_MAX_BUCKETS = 100_000

_PART_SCHEMA = "shard int, symbols binary, values binary"
_WEIGHT_SCHEMA = f"{_PART_SCHEMA}, shared boolean, totals array<double>"


@dataclass(frozen=True)
class ShardedMarkov:
    """Partition layout for a model of ``n_symbols`` symbols; the first ``n_shared`` are broadcast.

    Initial-state and transition counts are encoded as the negative symbol IDs just below 0.
    """

    states: int
    precision: type[np.floating]
    n_symbols: int
    n_shared: int
    blocks: int
    shards: int

    @classmethod
    def sized(
        cls,
        states: int,
        precision: type[np.floating],
        n_symbols: int,
        max_shared: int,
        n_tokens: int,
        cores: int,
    ) -> ShardedMarkov:
        """Derive the block count from tokens and cores, and the shard count from symbols."""
        n_blocks = max(cores, math.ceil(n_tokens / BLOCK_TOKENS))
        n_shards = math.ceil(n_symbols / SHARD_SYMBOLS)
        return cls(
            states, precision, n_symbols, min(n_symbols, max_shared), n_blocks, n_shards
        )

    @property
    def buckets(self) -> BucketSpec:
        """The bucketing spec for storing the sequences returned by ``dealt``."""
        return BucketSpec(min(self.blocks * _BUCKETS_PER_BLOCK, _MAX_BUCKETS), "block")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Assign each sequence a ``block`` by hashing its ``row`` column, then partition by block."""
        block = pmod(xxhash64("row"), lit(self.blocks)).cast("int")
        return self.buckets.dealt(rows.withColumn("block", block))

    def train_and_score(
        self, sequences: DataFrame, frequencies: DataFrame, passes: int, seed: int
    ) -> DataFrame:
        """Train on sequences flagged ``trains``, then compute every sequence's log10 ``likelihood``.

        Sequences must be bucketed according to ``buckets``, with ``symbols`` encoded as
        ``symbol_dtype``; their other columns are passed through. ``frequencies`` must have one row
        per ``symbol``, with its ``frequency``.
        """
        spark = sequences.sparkSession
        training = sequences.where("trains").select("block", "symbols")
        with scratch_space(spark) as materialize, ExitStack() as model_resources:

            def aggregate_weights(parts: DataFrame) -> DataFrame:
                sums = map_tables(
                    parts.repartitionById(self.shards, "shard"),
                    self._sum,
                    _WEIGHT_SCHEMA,
                )
                return model_resources.enter_context(scratch_space(spark))(sums)

            def broadcast_model(
                weights: DataFrame, initial_model: HiddenMarkov | None = None
            ) -> Broadcast:
                model_bc = spark.sparkContext.broadcast(
                    self._head(weights, initial_model)
                )
                model_resources.callback(model_bc.destroy)
                return model_bc

            requests = materialize(self._wanted(training))
            priors = materialize(map_tables(frequencies, self._priors, _PART_SCHEMA))
            weights = aggregate_weights(self._initial(frequencies, seed))
            model_bc = broadcast_model(
                weights, HiddenMarkov.initial(np.ones(1), self.states, seed)
            )
            for _ in range(passes):
                counts = self._with_models(
                    training, requests, model_bc, weights, self._count, _PART_SCHEMA
                )
                # Release this pass's model as soon as the next weights are materialized.
                with model_resources.pop_all():
                    weights = aggregate_weights(counts.union(priors))
                model_bc = broadcast_model(weights)

            sequences = sequences.drop("trains")
            output_template = sequences.drop("block", "symbols").withColumn(
                "likelihood", lit(0.0)
            )
            requests, schema = (
                self._wanted(sequences),
                output_template.schema.toNullable().toDDL(),
            )
            scored = self._with_models(
                sequences, requests, model_bc, weights, _score, schema
            )
            return scratch_table(scored)

    @property
    def _id_type(self) -> type[np.integer]:
        return np.int32 if self.n_symbols < 2**30 else np.int64

    def _initial(self, frequencies: DataFrame, seed: int) -> DataFrame:
        """Initialize the weights. Each symbol chunk reads one RNG stream from its own offset."""
        rng = np.random.default_rng(seed)
        chunk_rngs = []
        chunk_size = SHARD_SYMBOLS
        for _ in range(0, self.n_symbols, chunk_size):
            chunk_rngs.append(deepcopy(rng))
            emission_noise(rng, chunk_size, self.states)

        def sample_weights(chunk: pa.Table) -> Tables:
            chunk = chunk.sort_by("symbol")
            noise = emission_noise(
                deepcopy(chunk_rngs[chunk["run"][0].as_py()]), len(chunk), self.states
            )
            weights = chunk["frequency"].to_numpy()[:, None] * noise
            yield self._parts(chunk["symbol"].to_numpy(), weights)

        chunks = frequencies.withColumn("run", floor(col("symbol") / chunk_size))
        return map_groups(chunks, "run", sample_weights, _PART_SCHEMA)

    def _priors(self, frequencies: Tables) -> Tables:
        for table in coalesce_tables(frequencies, MB):
            prior = emission_prior(table["frequency"].to_numpy(), self.n_symbols)
            yield self._parts(
                table["symbol"].to_numpy(), prior.repeat(self.states, axis=1)
            )

    def _wanted(self, sequences: DataFrame) -> DataFrame:
        """Build lookup requests listing the distinct non-broadcast symbols per block and shard."""

        def build_requests(block: pa.Table, _: pa.Table) -> pa.Table:
            tokens, _ = arrays.from_binary(
                block["symbols"], symbol_dtype(self.n_symbols)
            )
            symbols = pc.unique(pa.array(tokens[tokens >= self.n_shared])).to_numpy()
            parts = self._parts(symbols, np.empty((len(symbols), 0)))
            return parts.append_column(
                "block", pa.repeat(block["block"][0], len(parts))
            )

        schema = "shard int, symbols binary, block int"
        empty_df = small_table(sequences.sparkSession, [], StructType.fromDDL(schema))
        if self.n_shared == self.n_symbols:
            return empty_df
        return map_blocks(
            sequences.select("block", "symbols"), empty_df, build_requests, schema
        )

    def _with_models(
        self,
        sequences: DataFrame,
        wanted: DataFrame,
        model_bc: Broadcast,
        weights: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block with a local model over its dictionary-encoded symbols."""

        def process_block(rows: pa.Table, parts: pa.Table) -> pa.Table:
            tokens, offsets = arrays.from_binary(
                rows["symbols"], symbol_dtype(self.n_symbols)
            )
            encoded, (shared_model, totals) = (
                pa.array(tokens).dictionary_encode(),
                model_bc.value,
            )
            symbols, (fetched_symbols, values) = (
                encoded.dictionary.to_numpy(),
                self._content(parts),
            )
            emissions = shared_model.emissions.take(symbols, axis=0, mode="clip")
            emissions[
                pc.index_in(fetched_symbols.astype(tokens.dtype), encoded.dictionary)
            ] = values
            emissions /= totals
            model = replace(shared_model, emissions=emissions)
            passthrough = rows.drop_columns("symbols")
            return func(
                model, symbols, passthrough, encoded.indices.to_numpy(), offsets
            )

        responses = wanted.selectExpr("block", "symbols", "symbols AS values")
        if self.n_shared < self.n_symbols:
            sharded_weights = weights.where(~col("shared")).select(
                "shard", "symbols", "values"
            )
            lookup_input = wanted.unionByName(sharded_weights, allowMissingColumns=True)
            partitioned = lookup_input.repartitionById(
                self.shards, "shard"
            ).sortWithinPartitions("block")
            responses = map_tables(
                partitioned, self._look_up, "block int, symbols binary, values binary"
            )
        return map_blocks(
            sequences, self.buckets.dealt(responses), process_block, schema
        )

    def _head(
        self, weights: DataFrame, base_model: HiddenMarkov | None
    ) -> tuple[HiddenMarkov, np.ndarray]:
        """Return the model to broadcast and the total emission weight of each state.

        The model has emission weights for the shared symbols only. Initial-state and transition
        probabilities are copied from ``base_model`` if given, or else estimated from ``weights``.
        """
        symbols, values = self._content(weights.where("shared").toArrow())
        rows = np.zeros((1 + self.states + self.n_shared, self.states), self.precision)
        rows[1 + self.states + symbols] = values
        model = HiddenMarkov.from_rows(rows)
        base_model = base_model or replace(
            model, emissions=model.emissions[:1]
        ).reestimated(np.ones(1))
        model.starts[:], model.moves[:] = base_model.starts, base_model.moves
        totals = weights.agg(
            *[F.sum(col("totals")[state]) for state in range(self.states)]
        )
        return model, np.array(totals.first(), self.precision)

    def _look_up(self, shard: Tables) -> Tables:
        """Look up the emission weights requested by each block.

        The shard's weight row has a null ``block``, so it sorts before the requests.
        """
        for table in shard:
            if table["values"][0].is_valid:
                (symbols, values), table = self._content(
                    table.slice(0, 1)
                ), table.slice(1)
            requested_symbols, offsets = arrays.from_binary(
                table["symbols"], self._id_type
            )
            weights = values[np.searchsorted(symbols, requested_symbols)].ravel()
            responses = arrays.as_binary(weights, offsets * self.states)
            yield table.drop_columns("values").append_column("values", responses)

    def _count(
        self, model: HiddenMarkov, symbols: np.ndarray, _: pa.Table, *sequences
    ) -> pa.Table:
        counts = model.expected_counts(*sequences).as_rows()
        return self._parts(np.append(np.arange(-1 - self.states, 0), symbols), counts)

    def _sum(self, parts: Tables) -> Tables:
        """Aggregate a shard's weights into one row for shared symbols and one for the rest."""
        offset = math.ceil((1 + self.states) / self.shards)
        shard = None
        sums = np.zeros((self.states, offset + math.ceil(self.n_symbols / self.shards)))
        for table in parts:
            (symbols, values), shard = self._content(table), table["shard"][0].as_py()
            indices = symbols.astype(np.intp) // self.shards + offset
            for state_sums, state_values in zip(sums, values.T):
                state_sums += np.bincount(indices, state_values, len(state_sums))
        if shard is None:
            return
        indices = np.flatnonzero(sums.any(axis=0))
        symbols = (indices - offset) * self.shards + shard
        sums = sums.T[indices]
        for is_shared in (True, False):
            mask = (symbols < self.n_shared) == is_shared
            row = self._parts(symbols[mask], sums[mask])
            if len(row):
                totals = sums[mask & (symbols >= 0)].sum(axis=0)
                yield row.append_column("shared", [[is_shared]]).append_column(
                    "totals", [[totals]]
                )

    def _parts(self, symbols: np.ndarray, values: np.ndarray) -> pa.Table:
        """Serialize ``symbols`` and their ``values`` into one row per non-empty shard."""
        symbols = symbols.astype(self._id_type)
        values = values.astype(self.precision, order="C")
        shard_ids = (symbols % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        bounds = arrays.run_bounds(shard_ids[order])
        values = values.take(order, axis=0)
        return pa.table(
            {
                "shard": shard_ids[order[bounds[:-1]]],
                "symbols": arrays.as_binary(symbols[order], bounds),
                "values": arrays.as_binary(values.ravel(), bounds * values.shape[1]),
            }
        )

    def _content(self, parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize ``parts`` into symbols and a value matrix with one row per symbol."""
        symbols, _ = arrays.from_binary(parts["symbols"], self._id_type)
        values, _ = arrays.from_binary(parts["values"], self.precision)
        return symbols, values.reshape(-1, self.states)


def symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the smallest dtype that fits 0 through ``n_symbols``; the last value is a spare ID."""
    return np.min_scalar_type(n_symbols)


def map_blocks(
    rows: DataFrame,
    other_rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func`` to each pair of groups."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left, right).select(arrow_schema.names).cast(arrow_schema)

    return (
        rows.groupBy("block")
        .cogroup(other_rows.groupBy("block"))
        .applyInArrow(apply_and_cast, schema)
    )


def _score(model: HiddenMarkov, _: np.ndarray, rows: pa.Table, *sequences) -> pa.Table:
    return rows.append_column(
        "likelihood", pa.array(model.log10_likelihoods(*sequences))
    )

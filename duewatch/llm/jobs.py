"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from duewatch.llm.embedding_duplicates import embedding_groups
from duewatch.llm.hard_negatives import hard_negatives
from duewatch.llm.inputs import read_documents, read_table
from duewatch.llm.language_codes import LanguageClassifier
from duewatch.llm.manifest import Manifest
from duewatch.llm.markov_scoring import markov_scores
from duewatch.llm.mixing import Level, Mixture, sample_mixture
from duewatch.llm.near_duplicates import ShingleSimilarity, near_duplicate_groups
from duewatch.llm.neighbour_voting import KnnScorer
from duewatch.llm.packing import pack_pieces
from duewatch.llm.quality_rules import judge_by_rules
from duewatch.llm.suffix_levels import find_repeated_bytes
from duewatch.llm.suffix_trees import find_repeated_passages
from duewatch.llm.token_shards import TokenShards
from duewatch.llm.tokens import Vocabulary, tokenize_into_chunks
from duewatch.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3
ANCHOR_SPACING = 50

# Documents have no domain column, so it is mapped from source. Other sources share a null domain.
SOURCES_BY_DOMAIN = {
    "web": range(0, 8),
    "news": range(8, 14),
    "forums": range(14, 18),
    "books": range(18, 20),
}
SOURCE_TREE = (
    Level(
        "source",
        {"web": 0.4, "news": 0.25, "forums": 0.1, "books": 0.25},
        default=0.1,
        groups={
            f"src{n}": domain for domain, ids in SOURCES_BY_DOMAIN.items() for n in ids
        },
    ),
    Level("lang", {"en": 3.0}),
    Level("source"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold of ``n_folds``, based only on its ID hash."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def is_anchor() -> Column:
    """Return whether an embedding is an anchor for hard negative mining."""
    return col("vec_id") % ANCHOR_SPACING == 0


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(vocab_dir, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by a k-NN vote over labelled documents, with a 20% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    score = KnnScorer.fit(docs, train_labels).score(col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized document chunks into sequences, with a checksum of each chunk's token IDs."""
    docs = read_documents(spark, data_dir)
    chunks = tokenize_into_chunks(docs, word_vocabulary(tokenizer_dir), SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many tokens as the corpus contains at the target weights, in up to three epochs."""
    mixture = Mixture(SOURCE_TREE, max_epochs=3)
    sampled = sample_mixture(
        read_documents(spark, data_dir), mixture, to_the_token=True
    )
    level_cols = [
        col("leaf")[n].alias(name)
        for n, name in enumerate(["domain", "lang", "source"])
    ]
    return sampled.select(
        "doc_id", *level_cols, "epoch", "n_tokens", "leaf_budget", "is_cut"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules that reject at most 5% of each language's good documents."""
    evaluated = judge_by_rules(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings connected by a cosine similarity of at least 0.93."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, with 20% held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    prediction = LanguageClassifier.fit(docs.where(~held_out)).identify(col("text"))
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return classified.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def cut_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    return find_repeated_bytes(read_documents(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in earlier documents."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return find_repeated_passages(read_documents(spark, data_dir), length=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), ShingleSimilarity(words=2, percent=80)
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov language model, holding out one of seven folds."""
    held_out = in_fold(2, 7)
    scores = markov_scores(read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def prove_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree over the corpus and return each document's inclusion proof."""
    return Manifest.of(read_documents(spark, data_dir)).proofs()


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives for every 50th embedding, and three hard negatives per positive."""
    return hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())


def export_token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token IDs as searchable shards and return a summary of each stored document."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = word_vocabulary(tokenizer_dir)
    stored = TokenShards.write(
        docs, vocabulary, out_dir or scratch_folder(spark)
    ).documents()
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")

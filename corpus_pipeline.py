"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the ``documents`` schema. A ``doc_id`` is assumed to identify a single text, so rows
with the same ID are treated identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from duewatch.llm import jobs
from duewatch.llm.frames import repartition_if_small
from duewatch.llm.inputs import read_table
from duewatch.llm.language_codes import LanguageClassifier
from duewatch.llm.mixing import Mixture, mix_documents
from duewatch.llm.near_duplicates import ShingleSimilarity, drop_near_duplicates
from duewatch.llm.packing import pack_pieces
from duewatch.llm.suffix_levels import remove_repeated_bytes
from duewatch.llm.tokens import tokenize_into_chunks
from duewatch.sources.scratch import scratch_table

# Limit to one epoch, because upsampling documents would reintroduce duplicates.
MIXTURE = Mixture(jobs.SOURCE_TREE, share=0.8, max_epochs=1)


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or whose language is ambiguous.

    Null texts, empty texts and ties between languages are dropped. Texts are classified without
    truncation, even if ``lang`` is missing. Duplicate rows get the same result, extra columns are
    preserved, and empty input returns an empty DataFrame.
    """
    docs = repartition_if_small(docs)
    return LanguageClassifier.fit(docs).keep_identified(docs)


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingle similarity is at least 80%.

    Each group keeps its smallest ID, including any duplicate rows with that ID. Texts are compared
    without truncation. Rows with a null or empty text, or a null ID, are always kept. Extra columns
    are preserved, and empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), ShingleSimilarity(words=5, percent=80)
    )


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in a document with a smaller ID.

    Duplicate rows share an ID, so they do not affect each other. Texts are searched without
    truncation, and a document is dropped if all of its text is removed. Rows with a null or empty
    text, or a null ID, pass through unchanged. Extra columns are preserved, and empty input returns
    an empty DataFrame.
    """
    return remove_repeated_bytes(repartition_if_small(docs), length=50)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the tokens to match the target domain and language weights.

    Documents are never split, and duplicate rows are kept or dropped together. A null or empty text
    counts as one token, a null source or language forms its own stratum, and ties in the seeded
    order go to the smaller ID. Extra columns are preserved, and empty input returns an empty
    DataFrame.
    """
    return mix_documents(repartition_if_small(docs), MIXTURE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, checksum and packed position.

    A null or empty text yields only the end token, and a very long text spans several sequences.
    Every duplicate row is packed, and chunks of equal length are interchangeable. Extra columns are
    dropped, and empty input returns an empty DataFrame.
    """
    chunks = tokenize_into_chunks(
        repartition_if_small(docs), jobs.word_vocabulary(), jobs.SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_first_of_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs

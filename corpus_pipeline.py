"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, whatever their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spendscape.llm.bpe import encode_texts
from spendscape.llm.decontamination import drop_contaminated
from spendscape.llm.frames import materialize_result, unique_column_name
from spendscape.llm.language_id import fit_languages, filter_by_language
from spendscape.llm.near_duplicates import drop_near_duplicates
from spendscape.llm.secret_scan import redact_secrets
from spendscape.llm.vocabulary import read_ranks
from spendscape.sources.catalog import Catalog
from spendscape.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the labelled languages.

    Rows with a null ``lang`` are excluded from training but are still filtered by their text.
    """
    return filter_by_language(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked at 80% similarity over five-word shingles. Rows with no id or no words
    are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    The whole document is dropped because a leaked question often appears next to its answer. Null
    and empty texts are kept.
    """
    return drop_contaminated(docs, Catalog(spark, sf_dir).table("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_col = unique_column_name(docs, "before")
    redacted = redact_secrets(docs.withColumn(original_col, col("text")), read_ranks())
    if "n_chars" in docs.columns:
        new_length = when(col("text") != col(original_col), length("text"))
        redacted = redacted.withColumn("n_chars", new_length.otherwise(col("n_chars")))
    return redacted.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null or empty text has no tokens.

    The ids are verified with a round-trip decode before ``text`` is dropped.
    """
    return encode_texts(docs, read_ranks(), verify=True).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    never recomputes an earlier stage. Only the final output is retained after the call.
    """

    def apply_stages() -> DataFrame:
        docs = Catalog(spark, sf_dir).table("documents")
        for index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, materialize(docs) if index else docs, sf_dir)
        return docs

    return materialize_result(apply_stages)

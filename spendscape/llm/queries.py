"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Long results are reported
as digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from spendscape.llm.bpe import decode_token_ids, encode_texts, pack_token_ids
from spendscape.llm.chunk_dedup import remove_repeated_passages
from spendscape.llm.decontamination import find_contamination
from spendscape.llm.html_extraction import (
    load_example_pages,
    extract_main_text,
    fit_block_tree,
)
from spendscape.llm.language_id import fit_languages, identify_languages
from spendscape.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from spendscape.llm.quality import fit_quality_model, score_quality
from spendscape.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from spendscape.llm.sharding import assign_shards, shard_for_key
from spendscape.llm.toxicity import fit_toxicity_model, score_toxicity
from spendscape.llm.vocabulary import read_ranks
from spendscape.sources.catalog import Catalog

SHARDS = 40

# Per-record storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern matches, and all spans.

    The span of an assignment runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_secrets(
        _read_documents(spark, data_dir), read_ranks(), with_names=True
    ).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _array_size(filter_by_kind(RANDOM_KIND)).alias("n_random"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    ranks = read_ranks()
    token_ids = col("token_ids")
    return encode_texts(_read_documents(spark, data_dir), ranks).select(
        "doc_id",
        "n_tokens",
        sha2(pack_token_ids(token_ids), 256).alias("ids_sha256"),
        sha2(decode_token_ids(spark, ranks, token_ids), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity over three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicates(_read_documents(spark, data_dir), config)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 equal-weight shards, and its shard with 41."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(col("doc_id"), [1.0] * (SHARDS + 1))
    return assign_shards(records_df, [1.0] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    benchmark_df = Catalog(spark, data_dir).table("benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter results and probability of high quality."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, Catalog(spark, data_dir).table("labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and count duplicated and removed characters."""

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col, lit(0), lambda acc, s: acc + s["end"] - s["start"]
        ).cast("bigint")

    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        (size("shared_spans") > 0).alias("has_repeat"),
        sum_span_lengths("shared_spans").alias("repeated_chars"),
        sum_span_lengths("removed_spans").alias("removed_chars"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, Catalog(spark, data_dir).table("labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = Catalog(spark, data_dir).table("pages")
    extracted_df = extract_main_text(
        pages_df, fit_block_tree(load_example_pages(spark))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("documents")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")

"""End-to-end and per-stage edge case tests for the corpus pipeline. The secret is fake."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendscape.functions.frames import create_local_df
from spendscape.sources.scratch import get_scratch_root
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    DOCUMENT_SCHEMA,
    collect_by_id,
    edge_case_rows,
    with_passthrough_columns,
)
from tests.llm.test_decontamination import make_reference_scanner
from tests.llm.test_near_duplicates import brute_force
from tests.llm.test_secret_scan import find_secrets_by_regex

ALL_IDS = [row[0] for row in edge_case_rows()] + [70, 71]


@pytest.fixture(scope="module")
def items(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    return [(row["item_id"], row["text"]) for row in rows]


@pytest.fixture(scope="module")
def docs(spark, items):
    extra_rows = [
        (70, f"Q: {items[0][1]}", "other", "web", 1),
        (71, "passwd=hunter2", "code", "web", 14),
    ]
    return with_passthrough_columns(
        create_local_df(spark, edge_case_rows() + extra_rows, DOCUMENT_SCHEMA).coalesce(
            2
        )
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [0, 1, 2, 4, None]),
        ("near_dedup", [7, 50]),
        ("decontamination", [70]),
        ("secret_scan", []),
        ("bpe_encoding", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, docs, no_docs, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    if name == "language_id":
        docs = docs.withColumn("lang", docs.doc_id.cast("string"))
    result = stage(spark, docs, corpus_dir)
    rows = result.toArrow().to_pylist()
    assert sorted(map(str, [row["doc_id"] for row in rows] + dropped)) == sorted(
        map(str, ALL_IDS)
    )
    assert all(row[column] == column for row in rows for column in PASSTHROUGH_COLUMNS)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert stage(spark, no_docs, corpus_dir).collect() == []


def test_recomputes_n_chars_only_for_redacted_texts(spark, corpus_dir, docs):
    rows = collect_by_id(corpus_pipeline.redact(spark, docs, corpus_dir))
    assert (rows[71]["text"], rows[71]["n_chars"]) == ("passwd=[SECRET]", 15)
    assert (rows[70]["n_chars"], rows[0]["text"], rows[0]["n_chars"]) == (1, None, 0)


def test_end_to_end_run_matches_brute_force(
    spark, corpus_dir, corpus, items, tokenizer
):
    paths_before = set(Path(get_scratch_root(spark)).iterdir())
    result = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert len(set(Path(get_scratch_root(spark)).iterdir()) - paths_before) == 1

    texts = {doc_id: row["text"] for doc_id, row in corpus.items()}
    scan = make_reference_scanner(items)
    deduplicated_ids = [
        doc_id for doc_id, *_, kept in brute_force(texts, 5, 80).values() if kept
    ]
    assert result.keys() == {
        doc_id for doc_id in deduplicated_ids if not scan(texts[doc_id])[1]
    }
    assert len(result) < len(deduplicated_ids) < len(texts) and any(
        find_secrets_by_regex(texts[i]) for i in result
    )
    for doc_id, row in result.items():
        text = tokenizer.decode(row["token_ids"])
        assert not find_secrets_by_regex(text) and (text == texts[doc_id]) == (
            not find_secrets_by_regex(texts[doc_id])
        )

"""Tests for quality metrics against a reference, and for the classifier on held-out texts.

The low-quality texts are intentionally corrupted.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from spendscape.functions.frames import create_local_df
from spendscape.llm import queries
from spendscape.llm.linear import N_FEATURES, sample_labelled_docs
from spendscape.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    make_text,
    make_texts_df,
    with_passthrough_columns,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(N_FEATURES), 0.0)


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int").coalesce(1)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs = with_passthrough_columns(odd_docs, "KEPT", "n_words")
    for row in collect_and_check_passthrough(score_quality(docs, ZERO_WEIGHT_MODEL)):
        assert row.items() >= reference_metrics(row["text"]).items()
        assert row["kept"] == (not row["base_failed"])
    assert score_quality(no_docs, ZERO_WEIGHT_MODEL).collect() == []


def test_metrics_match_reference_and_thresholds_are_inclusive(spark):
    rng = random.Random(6)
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    texts = [" ".join(words) for words in texts]
    texts += ["".join(rng.choices("aaé#<\xa0   \n\n\r", k=60)) for _ in range(300)]
    rows = collect_by_id(score_quality(make_texts_df(spark, texts), ZERO_WEIGHT_MODEL))
    assert all(
        rows[n].items() >= reference_metrics(text).items()
        for n, text in enumerate(texts)
    )
    assert [rows[n]["kept"] for n in range(4)] == [True, False, True, False]


def test_held_out_probabilities_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(7)
    texts = [
        make_text(n, 60).replace(" ", " " if n % 2 else "$$ ") for n in range(2_400)
    ]
    labels = [(n, int(rng.random() < (0.85 if n % 2 else 0.2))) for n in range(2_000)]
    docs = make_texts_df(spark, texts)
    model = fit_quality_model(docs, make_labels_df(spark, labels))
    rows = collect_by_id(score_quality(docs.filter("doc_id >= 2000"), model))
    for parity, rate in ((1, 0.85), (0, 0.2)):
        probabilities = [
            row["probability"] for n, row in rows.items() if n % 2 == parity
        ]
        assert np.mean(probabilities) == approx(rate, abs=0.07)
    assert np.mean([row["kept"] == bool(n % 2) for n, row in rows.items()]) > 0.97


@pytest.mark.parametrize(
    "labels, chance", [([], 0.5), ([(6, 1), (7, 1), (3, None)], 0.75)]
)
def test_single_class_or_empty_labels_yield_constant_model(
    spark, odd_docs, labels, chance
):
    model = fit_quality_model(odd_docs, make_labels_df(spark, labels))
    assert not model.weights.any() and 1 / (1 + np.exp(-model.intercept)) == approx(
        chance
    )


def test_fits_with_only_two_labelled_documents(spark, odd_docs):
    model = fit_quality_model(odd_docs, make_labels_df(spark, [(6, 1), (0, 0)]))
    rows = collect_by_id(score_quality(odd_docs, model))
    assert rows[0]["probability"] < 0.5 < rows[6]["probability"]


def test_sample_is_bounded_and_deduplicated_by_id(spark, odd_docs):
    labels = make_labels_df(
        spark, [(50, 0), (50, 1), (0, 0), (3, 7), (4, None), (None, 1)]
    )
    sample = collect_sorted_rows(
        sample_labelled_docs(odd_docs, labels, "quality", 9, "doc_id", "text")
    )
    assert sample == [(0, ""), (1, make_text(3, 70))]
    assert (
        sample_labelled_docs(odd_docs, labels, "quality", 1, "doc_id", "text").count()
        == 1
    )


def test_query_matches_reference_metrics_and_labels(
    spark, corpus_dir, corpus, corpus_labels
):
    result = collect_by_id(queries.quality_verdicts(spark, corpus_dir))
    assert result.keys() == corpus.keys()
    assert all(
        row.items() >= reference_metrics(corpus[i]["text"]).items()
        for i, row in result.items()
    )
    labelled_rows = [
        (result[label["doc_id"]], label["quality"]) for label in corpus_labels
    ]
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labelled_rows
                if not row["base_failed"]
            ]
        )
        > 0.98
    )

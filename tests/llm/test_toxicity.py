"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, inline
from pytest import approx

from spendscape.functions.frames import create_local_df
from spendscape.llm import queries
from spendscape.llm.toxicity import (
    ToxicityModel,
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    make_text,
    make_texts_df,
    with_passthrough_columns,
)

GROUPS = [("martians", "venusians", "jovians")]
INSULTS = ["idiots", "worthless", "disgusting", "stupid", "pathetic", "morons"]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int").coalesce(1)


def scores(spark, model, texts):
    rows = collect_by_id(score_toxicity(make_texts_df(spark, texts, 1), model))
    return np.array([rows[n]["score"] for n in range(len(texts))])


@pytest.fixture(scope="module")
def models(spark):
    """Fit baseline and fairness-regularised models on data where all abuse targets one group."""
    toxic = [
        f"Martians are {word}. {make_text(100 + n, 5)}"
        for n, word in enumerate(INSULTS * 25)
    ]
    other_groups = enumerate(GROUPS[0][1:] * 150)
    non_toxic = [
        f"{group} are here. {make_text(300 + n, 5)}" for n, group in other_groups
    ]
    docs = make_texts_df(spark, toxic + non_toxic)
    labels = make_labels_df(spark, enumerate([1] * len(toxic) + [0] * len(non_toxic)))
    baseline_model = fit_toxicity_model(docs, labels, fairness=0)
    return baseline_model, fit_toxicity_model(docs, labels, identity_terms=GROUPS)


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(spark, models):
    neutral = [
        f"{group} are {activity}"
        for activity in ("baking", "singing")
        for group in GROUPS[0]
    ]
    abusive = [f"{group} are {word}" for group, word in product(GROUPS[0], INSULTS)]
    baseline_scores, fair_scores = (
        scores(spark, model, neutral + abusive) for model in models
    )
    assert baseline_scores[0] > 0.5 and np.ptp(baseline_scores[:6]) > 0.5
    assert fair_scores[:6].max() < 0.5 and np.ptp(fair_scores[:6]) < 0.05
    assert fair_scores[6:].min() > 0.5


def test_counterfactuals_swap_only_whole_terms_and_deduplicate_sentences(spark):
    text = "Cats purr. No pets! Cats purr. Bobcats roam\nDogs chase cats"
    docs = make_texts_df(spark, [text, None])
    pairs = docs.select(
        inline(generate_counterfactuals(col("text"), [("cats", "dogs")]))
    ).collect()
    assert [tuple(pair) for pair in pairs] == [
        ("cats purr", "dogs purr"),
        ("dogs chase cats", "cats chase dogs"),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, models):
    model = models[1]
    rows = collect_and_check_passthrough(
        score_toxicity(with_passthrough_columns(odd_docs, "SCORE", "predicted"), model)
    )
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in rows)
    assert (
        rows[0]["score"]
        == rows[1]["score"]
        == approx(1 / (1 + np.exp(-model.intercept)))
    )
    assert score_toxicity(no_docs, model).collect() == []


def test_score_at_threshold_is_classified_as_toxic(spark):
    zero_weight_model = ToxicityModel(np.array([1]), np.zeros(1), 0.0)
    assert score_toxicity(make_texts_df(spark, ["x"]), zero_weight_model).first()[
        -2:
    ] == (0.5, 1)


@pytest.mark.parametrize(
    "labels, score",
    [([], 0), ([(6, 0), (7, None)], 0), ([(6, 1)], 1), ([(0, 1), (1, 0)], 0.5)],
)
def test_uninformative_labels_yield_constant_score(spark, odd_docs, labels, score):
    model = fit_toxicity_model(odd_docs, make_labels_df(spark, labels))
    assert list(scores(spark, model, ["", make_text(1, 80)])) == approx([score, score])


def test_query_is_accurate_on_held_out_documents(
    spark, corpus_dir, corpus, corpus_labels
):
    result = collect_by_id(queries.toxicity_scores(spark, corpus_dir))
    assert result.keys() == corpus.keys()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in result.items()
    )
    held_out = [label for label in corpus_labels if result[label["doc_id"]]["held_out"]]
    for toxic, min_recall in ((0, 0.97), (1, 0.6)):
        predictions = [
            result[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == toxic
        ]
        assert np.mean(np.equal(predictions, toxic)) >= min_recall

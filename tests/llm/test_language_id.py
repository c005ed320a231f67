"""Tests for language identification with hyperdimensional trigram profiles."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from spendscape.errors import InputError
from spendscape.functions.frames import create_local_df
from spendscape.llm import language_id, queries
from spendscape.llm.language_id import (
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_by_language,
    trigram_bits,
)
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    make_text,
    make_texts_df,
    with_passthrough_columns,
)

LABELLED = [
    (make_text(n, 60, lang), lang) for n in range(20) for lang in ("north", "south")
]


def trigrams(text):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
    normalized = re.sub(" +", " ", f" {letters} ")
    return Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))


def trigram_profile(counts):
    """Return the L2-normalized weighted sum of the trigram hypervectors."""
    packed = np.array([ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in counts])
    total = np.rint(4 * np.sqrt(list(counts.values()))) @ (
        1 - 2.0 * trigram_bits(packed, 2048)
    )
    return total / np.linalg.norm(total)


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (make_text(0, 50, "east"), None),
        (None, "silent"),
        ("123", "digits"),
    ]
    return fit_languages(make_labelled_df(spark, LABELLED + invalid_rows))


def test_trigram_encoding_is_order_sensitive():
    vectors = np.array(
        [
            trigram_profile({gram: 1})
            for gram in ("abc", "cba", "bac", "abd", "aaa", "bbb")
        ]
    )
    assert vectors @ vectors.T == approx(np.eye(6), abs=0.08)


def test_prototypes_aggregate_all_labelled_documents(model):
    assert model.languages == ("north", "south")
    for lang, prototype in zip(model.languages, model.prototypes):
        texts = [text for text, label in LABELLED if label == lang]
        doc_freqs = Counter(gram for text in texts for gram in trigrams(text))
        assert prototype == approx(trigram_profile(doc_freqs))


def test_predicts_nearest_prototype_for_edge_case_rows(odd_docs, no_docs, model):
    docs = with_passthrough_columns(odd_docs, "Score", "lang_pred")
    for row in collect_and_check_passthrough(identify_languages(docs, model)):
        expected = "und", 0
        if counts := trigrams(row["text"]):
            cosines = model.prototypes @ trigram_profile(counts)
            expected = model.languages[cosines.argmax()], approx(
                max(cosines.max(), 0), abs=1e-8
            )
        assert (row["lang_pred"], row["score"]) == expected
    assert identify_languages(no_docs, model).collect() == []


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, model):
    texts = [
        make_text(90, 40),
        make_text(91, 40, "south"),
        "Sk.",
        make_text(92, 200, "east"),
        "12 + 3",
        None,
    ]
    docs = make_texts_df(spark, texts)
    assert sorted(collect_by_id(filter_by_language(docs, model))) == [0, 1, 2]
    assert sorted(collect_by_id(filter_by_language(docs, model, ["south"]))) == [1]


def test_tie_resolves_to_first_language(spark, model):
    tied_model = LanguageModel(("a", "b"), model.prototypes[[0, 0]])
    assert (
        identify_languages(make_texts_df(spark, [make_text(1, 9)]), tied_model)
        .first()
        .lang_pred
        == "a"
    )


def test_empty_model_predicts_undetermined_language(spark, no_docs):
    model = fit_languages(no_docs)
    docs = make_texts_df(spark, ["words", "42"])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert list(collect_by_id(filter_by_language(docs, model))) == [0]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(InputError, match="more than 1 different"):
        fit_languages(make_labelled_df(spark, LABELLED))


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    result = collect_by_id(queries.document_languages(spark, corpus_dir))
    held_out = [i for i in corpus if zlib.crc32(str(i).encode()) % 4 == 2]
    assert result.keys() == corpus.keys()
    assert sorted(i for i, row in result.items() if row["held_out"]) == sorted(held_out)
    assert (
        np.mean([result[i]["lang_pred"] == corpus[i]["lang"] for i in held_out]) >= 0.98
    )

"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions the group it targets, so a naive classifier learns that any mention of
a group is toxic. To reduce this bias, every labelled sentence with an identity term is paired with
a copy about another group, and the model is penalised for scoring the two differently.

For a linear model the logit difference is ``z = w . (x - x')``. Including ``x - x'`` once with
each label adds ``2 log(2 cosh(z / 2))``, a smooth approximation of ``|z|``, to the loss. The
penalised model can therefore be fitted as an ordinary weighted logistic regression.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    ln,
)

from spendscape.llm.arrays import (
    LOWERCASE_PUNCTUATION_TO_SPACE,
    lengths_to_bounds,
    hash_ranges,
    to_list_array,
    mix64,
    bounds_to_row_indices,
    split_words,
)
from spendscape.llm.frames import block_udf, sanitize_text
from spendscape.llm.linear import (
    SparseRows,
    build_feature_vectors,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from spendscape.session import cached

# Lowercase identity terms. Terms within the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("african", "arab", "asian", "black", "european", "hispanic", "latino", "white"),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

# Byte prefixes approximate a word's stem, so that unseen inflections and compounds also match.
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# The intercept is the last feature and cancels out in a counterfactual pair. Its large value
# makes the effect of regularization on it negligible.
_BIAS = 10.0

# Pseudocount of documents used to smooth a feature's toxic rate towards the overall rate.
_PRIOR_DOCUMENTS = 20
# Features that raise the log odds by less than this are excluded from training.
_MIN_EVIDENCE = 0.5
# The model is broadcast, so it is limited to this many of the most predictive features.
_MAX_FEATURES = 100_000
# Downweight features in texts above roughly this word count, where spurious matches are likelier.
_TYPICAL_WORD_COUNT = 200

_PAIRS_TYPE = pa.list_(pa.struct({"sentence": pa.string(), "swapped": pa.string()}))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model with 64-bit word and stem hashes, their weights and an intercept.

    With a small hash space, a long non-toxic text would have hash collisions with abusive words.
    """

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a classifier on at most ``max_rows`` labelled documents, where label 1 is toxic.

    ``fairness`` is the weight of a counterfactual pair relative to a labelled row, and 0 disables
    the penalty. If all labels are toxic, every text scores 1. If none are, every text scores 0.
    """
    with cached(
        sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    ) as sample_df:
        n_rows, n_toxic = sample_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if n_toxic in (0, n_rows):
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), np.inf if n_toxic else -np.inf
            )
        texts_df = sample_df.selectExpr(
            "text", "string(NULL) AS swapped", "label", "1D AS weight"
        )
        if fairness:
            pairs_df = sample_df.select(
                inline(generate_counterfactuals(col("text"), identity_terms))
            )
            both_labels = explode(lit([0.0, 1.0]))
            texts_df = texts_df.union(
                pairs_df.select("*", both_labels, lit(float(fairness)))
            )
        features, scales = _select_toxic_features(sample_df)
        featurize = partial(_build_contrast_features, features, scales)
        vectors = build_feature_vectors(
            featurize, len(features) + 1, "text", "swapped", "label"
        )
        train_df = texts_df.select(vectors.alias("features"), "weight")
        coefficients, _ = fit_logistic(
            train_df.withColumn("label", lit(1.0)),
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            elasticNetParam=0.5,
            regParam=1.5 / texts_df.agg(F.sum("weight")).first()[0],
            maxIter=50,
        )
    return ToxicityModel(
        features, coefficients[:-1] * scales, float(coefficients[-1] * _BIAS)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold``.

    Existing columns with these names are overwritten. Null or empty text is scored using only the
    intercept. Each row is scored independently and in full, regardless of length, duplicates or
    other columns. Empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def score_block(texts: pa.Array) -> pa.Array:
        features, weights, intercept = model_bc.value
        return pa.array(
            sigmoid(_compute_term_frequencies(features, texts).dot(weights) + intercept)
        )

    scored_df = docs.withColumn(
        "score", block_udf(score_block, "double")(sanitize_text(text_col))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    text: Column, identity_terms: Sequence[Sequence[str]]
) -> Column:
    """Return an array of ``(sentence, swapped)`` for the distinct sentences with an identity term.

    Each term is replaced with a random other term from its group. The choice is seeded with the
    sentence, so results are deterministic.
    """
    replacements = {
        term: [other for other in group if other != term] or [term]
        for group in identity_terms
        for term in group
    }

    def swap_terms(sentence: str) -> str:
        choose = random.Random(sentence).choice
        return re.sub(
            r"\w+",
            lambda match: choose(replacements.get(match[0], [match[0]])),
            sentence,
        )

    def build_pairs(texts: pa.Array) -> pa.Array:
        terms_pattern = "|".join(map(re.escape, replacements))
        has_term = pc.match_substring_regex(
            texts, rf"(^|\PL)({terms_pattern})($|\PL)", ignore_case=True
        )
        rows = []
        for document in pc.if_else(has_term, texts, "").fill_null("").to_pylist():
            sentences = dict.fromkeys(re.findall(r"\w[^.!?\n]*", document.lower()))
            pairs = ((sentence, swap_terms(sentence)) for sentence in sentences)
            rows.append([pair for pair in pairs if pair[0] != pair[1]])
        return pa.array(rows, _PAIRS_TYPE)

    return block_udf(build_pairs, "array<struct<sentence: string, swapped: string>>")(
        text
    )


def _hash_words_and_stems(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's word and stem hashes, and its word count."""
    words = split_words(pc.utf8_lower(texts), LOWERCASE_PUNCTUATION_TO_SPACE)
    is_valid = (words.ends - words.starts)[:, None] >= (0, *_STEM_LENGTHS)
    hashes = np.empty(is_valid.shape, np.uint64)
    hashes[:, 0] = words.hashes()
    for i, length in enumerate(_STEM_LENGTHS, start=1):
        starts = words.starts[is_valid[:, i]]
        hashes[is_valid[:, i], i] = mix64(
            hash_ranges(words.data, starts, starts + length)
        )
    bounds = lengths_to_bounds(is_valid.sum(axis=1))[words.bounds]
    return to_list_array(bounds, hashes[is_valid].view(np.int64)), np.diff(words.bounds)


def _compute_term_frequencies(features: np.ndarray, texts: pa.Array) -> SparseRows:
    """Return each text's sublinear, length-normalized term frequencies for ``features``."""
    (hashes, n_words), n_cols = _hash_words_and_stems(texts), len(features) + 1
    feature_indices = (
        pc.index_in(hashes.values, pa.array(features)).fill_null(-1).to_numpy()
    )
    flat_indices = (
        bounds_to_row_indices(hashes.offsets.to_numpy()) * n_cols + feature_indices
    )[feature_indices >= 0]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, feature_indices = np.divmod(flat_indices, n_cols)
    length_norm = (1 + n_words / _TYPICAL_WORD_COUNT) ** -0.25
    return SparseRows(
        len(texts), rows, feature_indices, np.sqrt(counts) * length_norm[rows]
    )


def _select_toxic_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxic texts and their squared log odds ratios.

    Scaling by these values (following Wang and Manning, 2012) weakens regularization on the few
    abusive words and strengthens it on the many incidental words in a long toxic text. Non-toxic
    words get no weight, so padding abusive text with them cannot cancel out the toxic signal.
    """
    hashes = block_udf(lambda texts: _hash_words_and_stems(texts)[0], "array<bigint>")(
        "text"
    )
    doc_freq_df = (
        sample_df.select(
            "label", explode_outer(array_distinct(hashes)).alias("feature")
        )
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    with cached(doc_freq_df):
        base_rate = doc_freq_df.selectExpr(
            "(sum(toxic) + 1) / (sum(toxic + clean) + 2)"
        ).first()[0]
        scaled_toxic = col("toxic") / base_rate
        scaled_clean = col("clean") / (1 - base_rate)
        log_odds_ratio = ln(
            (scaled_toxic + _PRIOR_DOCUMENTS) / (scaled_clean + _PRIOR_DOCUMENTS)
        )
        top_features = (
            doc_freq_df.select("feature", log_odds_ratio.alias("evidence"))
            .filter(f"feature IS NOT NULL AND evidence > {_MIN_EVIDENCE}")
            .orderBy(desc("evidence"), "feature")
            .limit(_MAX_FEATURES)
            .toArrow()
        )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy() ** 2


def _build_contrast_features(
    features: np.ndarray,
    scales: np.ndarray,
    texts: pa.Array,
    swapped: pa.Array,
    labels: pa.Array,
) -> SparseRows:
    """Return each text's scaled features minus those of its counterfactual.

    Rows without a counterfactual get the intercept feature instead. Label 0 is encoded by negating
    the row, which leaves the loss unchanged. This also makes the intercept feature vary, which is
    required because MLlib assigns zero weight to constant features.
    """
    n_cols = len(features) + 1
    unpaired_rows = np.flatnonzero(swapped.is_null())
    flat_indices = [unpaired_rows * n_cols + len(features)]
    values = [np.full(len(unpaired_rows), _BIAS)]
    for sign, block in ((1, texts), (-1, swapped.fill_null(""))):
        term_freqs = _compute_term_frequencies(features, block)
        flat_indices.append(term_freqs.rows * n_cols + term_freqs.features)
        values.append(sign * term_freqs.values * scales[term_freqs.features])
    flat_indices, inverse = np.unique(np.hstack(flat_indices), return_inverse=True)
    sums = (
        np.bincount(inverse, np.hstack(values))
        * (2 * labels.to_numpy() - 1)[flat_indices // n_cols]
    )
    return SparseRows(
        len(texts), *np.divmod(flat_indices[sums != 0], n_cols), sums[sums != 0]
    )

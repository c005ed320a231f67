"""Quality filtering with heuristic rules and a calibrated classifier over hashed n-grams."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from spendscape.llm.arrays import (
    WHITESPACE_TO_SPACE,
    SPACE,
    Words,
    to_code_points,
    hash_windows,
    is_continuation,
    mix64,
    bounds_to_row_indices,
    row_sums,
    split_words,
    to_struct_array,
)
from spendscape.llm.frames import block_udf, sanitize_text, expand_struct
from spendscape.llm.linear import (
    N_FEATURES,
    SparseRows,
    count_hashes,
    build_feature_vectors,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from spendscape.session import cached

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_CALIBRATION_FOLDS = 5


class Thresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression parameters that give the calibrated probability of label 1."""

    weights: np.ndarray
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a classifier on at most ``max_rows`` documents labelled 1 (high quality) or 0 (low).

    About 80% of the rows train a logistic regression and the rest calibrate it (Platt, 1999).
    Duplicate texts go to the same split. If either split is missing a class, the model is trained
    on all rows and left uncalibrated. With a single class or no labels, it predicts the smoothed
    positive rate for every text.
    """
    sample_df = sample_labelled_docs(
        docs, labels, label_col, max_rows, id_col, text_col
    )
    split_df = sample_df.withColumn(
        "calibrates", xxhash64("text") % _CALIBRATION_FOLDS == 0
    )
    with cached(split_df):
        class_counts = split_df.groupBy("calibrates", "label").count().collect()
        n_neg, n_pos = (
            sum(row["count"] for row in class_counts if row.label == label)
            for label in (0, 1)
        )
        if not (n_neg and n_pos):
            return QualityModel(
                np.zeros(N_FEATURES), float(np.log((n_pos + 1) / (n_neg + 1)))
            )
        if len(class_counts) < 4:
            return _fit(split_df, n_neg + n_pos)
        model = _fit(split_df.filter("NOT calibrates"), n_neg + n_pos)
        return _calibrate(model, split_df.filter("calibrates"))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality columns to ``docs``, overwriting existing columns with the same names.

    - ``n_words`` and ``word_chars``: the number of words and of code points in those words;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in word trigrams that occur more than once;
    - ``probability``: the probability of high quality according to ``model``;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``kept``: whether the text meets all thresholds, which are inclusive.

    Words are split on ASCII whitespace. Null text is treated as empty and therefore fails. Each
    row is scored independently and in full, regardless of length, duplicates or other columns.
    Empty input produces empty output.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def score_block(weights: np.ndarray, texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITESPACE_TO_SPACE)
        hashes = words.hashes()
        margins = _ngram_features(texts, words.bounds, hashes).dot(weights) + intercept
        return to_struct_array(
            **_compute_text_metrics(texts, words, hashes), probability=sigmoid(margins)
        )

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, probability double"
    )
    score_udf = block_udf(
        score_block, schema, lambda: weights_bc.value, block_size=1 << 18
    )
    fails_rules = (col("n_words") < thresholds.min_words) | (
        col("n_repeat_words") * 100 > col("n_words") * thresholds.max_repeat_percent
    )
    passes_filter = ~fails_rules & (col("probability") >= thresholds.min_probability)
    scored_df = expand_struct(docs, score_udf(sanitize_text(text_col)))
    return scored_df.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def _fit(sample_df: DataFrame, n_rows: int) -> QualityModel:
    vectors = build_feature_vectors(_extract_features, N_FEATURES, "text")
    train_df = sample_df.select(vectors.alias("features"), "label")
    options = {
        "regParam": 1 / n_rows,
        "standardization": False,
        "maxIter": 30,
        "tol": 1e-4,
    }
    return QualityModel(*fit_logistic(train_df, **options))


def _calibrate(model: QualityModel, holdout_df: DataFrame) -> QualityModel:
    """Apply Platt scaling, fitting the slope and intercept to smoothed labels by Newton's method."""
    weights_bc = holdout_df.sparkSession.sparkContext.broadcast(model.weights)
    margin_udf = block_udf(
        lambda texts: pa.array(_extract_features(texts).dot(weights_bc.value)), "double"
    )
    margins, labels = np.array(
        holdout_df.select(margin_udf("text"), "label").collect()
    ).T
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs, params = np.stack([margins, np.ones_like(margins)]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, candidate @ inputs) - targets * (candidate @ inputs)
        )

    for _ in range(50):
        probs = sigmoid(params @ inputs)
        hessian = inputs * (probs * (1 - probs)) @ inputs.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (targets - probs))
        params = min((params + step / 2**halvings for halvings in range(20)), key=loss)
    return QualityModel(model.weights * params[0], float(params[1]))


def _extract_features(texts: pa.Array) -> SparseRows:
    words = split_words(texts, WHITESPACE_TO_SPACE)
    return _ngram_features(texts, words.bounds, words.hashes())


def _ngram_features(
    texts: pa.Array, bounds: np.ndarray, hashes: np.ndarray
) -> SparseRows:
    """Return square-rooted relative frequencies of words, word bigrams and character trigrams."""
    ngram_groups = [(bounds_to_row_indices(bounds), hashes)]
    for values, value_bounds, n in ((hashes, bounds, 2), (*to_code_points(texts), 3)):
        window_hashes, is_complete = hash_windows(values, value_bounds, n)
        ngram_groups.append(
            (
                bounds_to_row_indices(value_bounds)[is_complete],
                window_hashes[is_complete],
            )
        )
    counts = count_hashes(len(texts), ngram_groups)
    totals = np.bincount(counts.rows, counts.values)
    return counts._replace(values=np.sqrt(counts.values / totals[counts.rows]))


def _compute_text_metrics(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    is_word_char = (words.data != SPACE) & ~is_continuation(words.data)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.add.reduceat(is_word_char, words.offsets[:-1], dtype=np.int64),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_words(hashes, words.bounds),
    }


def _count_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    window_hashes, is_complete = hash_windows(hashes, bounds, _REPEAT_WINDOW)
    ngram_ids = (
        pa.array((window_hashes ^ mix64(bounds_to_row_indices(bounds)))[is_complete])
        .dictionary_encode()
        .indices
    )
    repeat_starts = np.flatnonzero(is_complete)[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(is_repeated, bounds)

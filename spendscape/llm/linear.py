"""Logistic regression on hashed features: executors build sparse vectors and MLlib fits the model."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from spendscape.errors import InputError
from spendscape.llm.arrays import to_list_array, to_struct_array
from spendscape.llm.frames import (
    MAX_BROADCAST_ROWS,
    block_udf,
    quoted_col,
    sanitize_text,
)
from spendscape.session import cached

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

_ROWS_PER_TASK = 4_000


class SparseRows(NamedTuple):
    """A block's sparse feature matrix in coordinate (COO) format, sorted by row, then feature."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.features], self.n_rows)


def count_hashes(
    n_rows: int, row_hashes: list[tuple[np.ndarray, np.ndarray]]
) -> SparseRows:
    """Count hashed features per row, given (row indices, 64-bit hashes) array pairs."""
    keys = [
        rows.astype(np.uint32) << FEATURE_BITS
        | (hashes >> 64 - FEATURE_BITS).astype(np.uint32)
        for rows, hashes in row_hashes
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    keys = keys.astype(np.int64)
    return SparseRows(n_rows, keys >> FEATURE_BITS, keys & N_FEATURES - 1, counts)


def build_feature_vectors(
    featurize: Callable[..., SparseRows], n_features: int, *input_cols: str
) -> Column:
    """Apply ``featurize`` to ``input_cols`` and return a column of MLlib sparse vectors."""

    def vectorize_block(*columns: pa.Array) -> pa.Array:
        matrix = featurize(*columns)
        offsets = np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1))
        return to_struct_array(
            type=np.zeros(matrix.n_rows, np.int8),
            size=np.full(matrix.n_rows, n_features, np.int32),
            indices=to_list_array(offsets, matrix.features.astype(np.int32)),
            values=to_list_array(offsets, matrix.values.astype(np.float64)),
        )

    return block_udf(vectorize_block, VectorUDT())(*input_cols)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``text`` and ``label``.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and text.
    The sampled ids are broadcast so that only their texts are shuffled. The partition count is
    kept low to limit task overhead in each training iteration.
    """
    if not 0 < max_rows <= MAX_BROADCAST_ROWS:
        raise InputError(f"max_rows must be between 1 and {MAX_BROADCAST_ROWS}")
    numeric_labels = labels.select(
        quoted_col(id_col).alias("id"),
        quoted_col(label_col).try_cast("double").alias("label"),
    )
    valid_labels = numeric_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(
        quoted_col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labelled_docs = texts.join(broadcast(sampled_labels), "id")
    sample = (
        labelled_docs.groupBy("id", "label").agg(F.max("text").alias("text")).drop("id")
    )
    return sample.repartition(math.ceil(max_rows / _ROWS_PER_TASK))


def fit_logistic(
    train_df: DataFrame, **options: float | bool | str
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on ``features`` and ``label``, returning its weights and intercept.

    ``options`` are passed to MLlib's ``LogisticRegression``.
    """
    with cached(train_df):
        model = LogisticRegression(family="binomial", **options).fit(train_df)
    return model.coefficients.toArray(), model.intercept


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)

"""Evaluation metrics as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

SCORE_DECIMALS = 3


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace values below ``tolerance`` with exactly 0 to suppress floating-point noise."""
    return when(value < tolerance, 0.0).otherwise(value)


def to_binary_class(segment: Column, negative_segment: Column | int = 0) -> Column:
    """Map ``negative_segment`` to 0 and everything else, including null, to 1."""
    return when(segment == negative_segment, 0).otherwise(1)


def confusion_counts(
    label: Column, prediction: Column, weight: Column | int = 1
) -> list[Column]:
    """Build ``tp``, ``tn``, ``fp`` and ``fn`` aggregates from two 0/1 columns (1 is positive)."""
    cells = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
    counts = []
    for name, (true_class, predicted_class) in cells.items():
        in_cell = (label == true_class) & (prediction == predicted_class)
        counts.append(coalesce(F.sum(when(in_cell, weight)), lit(0)).alias(name))
    return counts


def binary_scores() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from columns ``tp``, ``tn``, ``fp`` and ``fn``.

    Scores are rounded half up to three decimals. A zero denominator yields null.
    """
    tp, tn, fp, fn = map(col, ("tp", "tn", "fp", "fn"))
    scores = {
        "accuracy": try_divide(tp + tn, tp + tn + fp + fn),
        "precision_score": try_divide(tp, tp + fp),
        "recall_score": try_divide(tp, tp + fn),
        # Harmonic mean of precision and recall, as a single division to keep rounding ties exact.
        "f1_score": when(tp > 0, try_divide(2 * tp, 2 * tp + fp + fn)),
    }
    return {name: F.round(score, SCORE_DECIMALS) for name, score in scores.items()}

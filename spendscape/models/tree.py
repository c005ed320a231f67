"""Decision trees stored as plain Python values and evaluated as a single Spark expression."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


class Split(NamedTuple):
    """An internal node with a split condition and two subtrees. Leaves are plain integers."""

    feature: str
    threshold: float
    at_or_below: "Split | int"
    above: "Split | int"


Tree = Split | int


def parse_mllib_tree(
    model: DecisionTreeClassificationModel, features: Sequence[str]
) -> Tree:
    """Parse an MLlib tree over continuous ``features``; PySpark exposes its nodes only as text."""
    lines = iter(model.toDebugString.splitlines()[1:])

    def parse_node() -> Tree:
        line = next(lines)
        split_match = re.search(r"feature (\d+) <= (\S+)\)", line)
        if not split_match:
            return int(float(line.rpartition(" ")[2]))
        left = parse_node()
        _else_line = next(lines)
        right = parse_node()
        return Split(features[int(split_match[1])], float(split_match[2]), left, right)

    return parse_node()


def predict_leaf(tree: Tree, get_column: Callable[[str], Column] = col) -> Column:
    """Build a column expression that evaluates to each row's leaf value."""
    if not isinstance(tree, Split):
        return lit(tree)
    left = predict_leaf(tree.at_or_below, get_column)
    right = predict_leaf(tree.above, get_column)
    return when(get_column(tree.feature) <= tree.threshold, left).otherwise(right)


def leaf_paths(tree: Tree) -> list[list[tuple[str, float, bool]]]:
    """Return root-to-leaf paths, left to right, as lists of ``(feature, threshold, is_above)``."""
    if not isinstance(tree, Split):
        return [[]]
    return [
        [(tree.feature, tree.threshold, is_above), *subpath]
        for is_above, subtree in ((False, tree.at_or_below), (True, tree.above))
        for subpath in leaf_paths(subtree)
    ]


def with_leaves(tree: Tree, leaves: Iterator[int]) -> Tree:
    """Return a copy of ``tree`` with its leaf values replaced by ``leaves``, left to right."""
    if not isinstance(tree, Split):
        return next(leaves)
    left = with_leaves(tree.at_or_below, leaves)
    right = with_leaves(tree.above, leaves)
    return Split(tree.feature, tree.threshold, left, right)

"""Explain segments with decision tree threshold rules on the raw features."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from spendscape.functions.frames import create_local_df
from spendscape.models.tree import (
    Tree,
    predict_leaf,
    leaf_paths,
    parse_mllib_tree,
    with_leaves,
)
from spendscape.schema import FEATURES
from spendscape.sources.workspace import Workspace

_SCHEMA = (
    "path string, tested_features array<string>, thresholds array<double>, segment int, "
    "holders bigint, agreeing bigint, rows_used bigint, rule string"
)


def explain_segments(
    df: DataFrame,
    workspace: Workspace,
    features: Sequence[str] = FEATURES,
    max_depth: int = 4,
    max_bins: int = 512,
) -> DataFrame:
    """Fit a decision tree that predicts ``segment`` and write its leaves to ``segment_rules``.

    The tree is trained on all rows, using Gini impurity over quantile bins of each feature. A
    leaf's ``path`` has one letter per split: L for at or below the threshold and H for above.
    ``rule`` expresses the path as a SQL predicate. ``holders`` is the leaf's row count and
    ``agreeing`` is the count in its majority ``segment``; ties go to the lowest segment ID.
    """
    if df.isEmpty():
        return workspace.publish(
            "segment_rules", create_local_df(workspace.spark, [], _SCHEMA)
        )
    tree = _fit_tree(df, features, max_depth, max_bins)
    counts_by_leaf: dict[int, Counter] = defaultdict(Counter)
    counts_df = df.groupBy(
        predict_leaf(with_leaves(tree, count())).alias("leaf"), "segment"
    ).count()
    for leaf, segment, holder_count in sorted(counts_df.collect()):
        counts_by_leaf[leaf][segment] = holder_count

    paths = leaf_paths(tree)
    rows_used = sum(c.total() for c in counts_by_leaf.values())
    rows = []
    for leaf, counts in counts_by_leaf.items():
        splits, ((segment, n_majority),) = paths[leaf], counts.most_common(1)
        path = "".join("H" if is_above else "L" for _, _, is_above in splits)
        names = [split[0] for split in splits]
        thresholds = [split[1] for split in splits]
        conditions = (
            f"{name} {'>' if above else '<='} {value}" for name, value, above in splits
        )
        rule = " AND ".join(conditions) or "true"
        rows.append(
            (
                path,
                names,
                thresholds,
                segment,
                counts.total(),
                n_majority,
                rows_used,
                rule,
            )
        )
    rules_df = create_local_df(workspace.spark, rows, _SCHEMA).coalesce(1)
    return workspace.publish("segment_rules", rules_df)


def _fit_tree(
    df: DataFrame, features: Sequence[str], max_depth: int, max_bins: int
) -> Tree:
    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in features))
    )
    train_df = df.select(
        feature_vector.alias("features"), col("segment").alias("label")
    )
    clf = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=0
    )
    return parse_mllib_tree(clf.fit(train_df), features)

"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

1. Sketch every text in one scan. Documents with identical shingle sets map to their smallest id.
2. Split the sketches into bands. Documents that match on a band share a bucket.
3. Pick each bucket's most central member as its pivot. Verify each document against the few
   pivots with which it shares the most bands.
4. A bucket is resolved once all its members are in one connected component. In the other buckets,
   any two members may still match. Find those pairs exactly by joining on the members' rarest
   shingles (the prefix and positional filters of Xiao et al., 2008).

Buckets are never collected, truncated or expanded into all pairs, so a shared passage or a
duplicate cluster can span a third of the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from spendscape.errors import InputError
from spendscape.llm.arrays import to_list_array, to_struct_array
from spendscape.llm.components import connected_components
from spendscape.llm.frames import (
    block_udf,
    broadcast_if_small,
    quoted_col,
    materialize_lookup,
    materialize_result,
    sanitize_text,
    unique_column_name,
    expand_struct,
)
from spendscape.llm.sketches import (
    compute_band_keys,
    compute_set_digests,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from spendscape.sources.scratch import materialize

# Maximum number of pivots to verify each document against before falling back to step 4.
_NUM_PIVOT_CANDIDATES = 4
# Documents sharing a shingle are compared in rounds (``wave``) that grow in size by this factor.
_WAVE_GROWTH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, and A-Z are lowercased.
        percent: Minimum Jaccard similarity of a near-duplicate pair, as a percentage.
        band_rows: Sketch coordinates per band.
        miss_rate: False negative rate, the probability that a pair exactly at ``percent`` shares
            no band.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        counts_are_positive = min(self.shingle_words, self.band_rows) >= 1
        if not (
            counts_are_positive and 0 < self.percent < 100 and 0 < self.miss_rate < 1
        ):
            raise InputError(f"a value is out of range in {self}")
        if self.bands * self.band_rows > 4096:
            raise InputError(
                f"{self.percent}% needs {self.bands} bands; use fewer band_rows"
            )

    @property
    def bands(self) -> int:
        """Minimum number of bands needed to meet ``miss_rate``."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    def is_met(self, overlap: Column, size: str, other_size: str) -> Column:
        """Check the Jaccard threshold from two set sizes and their overlap, in integer arithmetic."""
        return overlap * (100 + self.percent) >= self.percent * (
            col(size) + col(other_size)
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest integer id in a connected component of near-duplicates, and
    the document with that id is kept. A text shorter than a shingle counts as one shingle. A text
    that is null or has no words has no shingles and matches nothing. Rows with the same id count
    as one document, which can match through any of its texts. A row with a null id matches
    nothing, has no component and is kept. Other columns are ignored, texts are never truncated,
    and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        quoted_col(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    return materialize_result(lambda: _label_components(texts, config))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` using ``find_near_duplicates``, preserving all columns.

    If several rows share an id, the row whose text sorts last is kept.
    """
    labels = find_near_duplicates(docs, config, id_col, text_col).filter(
        "doc_id IS NOT NULL"
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    id_counts = labels.groupBy(col("doc_id").alias(key_col), "kept").count()
    duplicates = materialize_lookup(id_counts.filter("NOT kept OR count > 1"))
    join_condition = quoted_col(id_col) == col(key_col)
    unique_docs = docs.join(duplicates.select(key_col), join_condition, "left_anti")
    repeated_ids = duplicates.filter("kept").select(key_col)
    if repeated_ids.isEmpty():
        return unique_docs
    window = Window.partitionBy(quoted_col(id_col)).orderBy(quoted_col(text_col).desc())
    ranked_docs = docs.join(repeated_ids, join_condition, "left_semi").withColumn(
        rank_col, row_number().over(window)
    )
    return unique_docs.union(ranked_docs.filter(col(rank_col) == 1).drop(rank_col))


def _label_components(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(expand_struct(texts, _compute_sketch(config)).drop("text"))
    canonicalized = _with_canonical_ids(sketches)
    doc_buckets = materialize(
        _find_shared_buckets(canonicalized.filter("doc_id = original AND size > 0"))
    )
    pivot_pairs = materialize(_build_pivot_pairs(doc_buckets))
    candidate_ids = broadcast_if_small(doc_buckets.select("doc_id"))
    candidates = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    shingle_sets = materialize(
        expand_struct(candidates, _compute_shingle_set(config)).drop("text")
    )

    exact_match_edges = canonicalized.filter("doc_id != original").select(
        "doc_id", "original"
    )
    pivot_window = Window.partitionBy("doc_id").orderBy(desc("bands"), "other")
    ranked_pairs = pivot_pairs.withColumn("place", row_number().over(pivot_window))
    top_pairs = ranked_pairs.filter(col("place") <= _NUM_PIVOT_CANDIDATES)
    edges = _verified(top_pairs, shingle_sets, config).union(exact_match_edges)
    components = materialize_lookup(connected_components(edges))
    unresolved_ids = materialize_lookup(
        _find_unresolved_members(pivot_pairs, components)
    )
    components = _merge_remaining_components(
        shingle_sets.join(unresolved_ids, "doc_id", "left_semi"), components, config
    )
    return _with_component(sketches, components, "doc_id", "component_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def _compute_sketch(config: SimilarityConfig) -> Column:
    shingle_words = config.shingle_words
    n_bands = config.bands
    band_rows = config.band_rows

    def sketch_block(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        band_keys = compute_band_keys(
            compute_similarity_sketches(shingles, offsets, n_bands * band_rows), n_bands
        )
        buckets = to_list_array(np.arange(len(offsets)) * n_bands, band_keys.ravel())
        return to_struct_array(
            size=np.diff(offsets),
            digest=compute_set_digests(shingles, offsets),
            buckets=buckets,
        )

    schema = "size bigint, digest binary, buckets array<bigint>"
    return block_udf(sketch_block, schema, block_rows=256)("text")


def _compute_shingle_set(config: SimilarityConfig) -> Column:
    shingle_words = config.shingle_words

    def shingle_block(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        shingle_sets = to_list_array(offsets, shingles.view(np.int64))
        return to_struct_array(
            size=np.diff(offsets),
            digest=compute_set_digests(shingles, offsets),
            shingles=shingle_sets,
        )

    return block_udf(
        shingle_block, "size bigint, digest binary, shingles array<bigint>"
    )("text")


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id among documents with the same non-empty shingle set."""
    digest_groups = sketches.filter("size > 0").groupBy("digest")
    id_ranges = digest_groups.agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    canonical_ids = materialize_lookup(id_ranges.filter("original < last").drop("last"))
    joined = sketches.join(canonical_ids, "digest", "left")
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _find_shared_buckets(canonical_sketches: DataFrame) -> DataFrame:
    """Return each document's shared ``buckets`` and the sum of their sizes (``company``).

    Documents that share no bucket are omitted.
    """
    members = canonical_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize_lookup(
        members.groupBy("bucket").count().filter("count > 1")
    )
    return (
        members.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(collect_set("bucket").alias("buckets"), F.sum("count").alias("company"))
    )


def _build_pivot_pairs(doc_buckets: DataFrame) -> DataFrame:
    """Pair each document with its buckets' pivots (``other``) and count the ``bands`` per pair.

    The pivot is the member with the largest total bucket size (``company``), because it is the
    closest to the source text of its duplicate cluster.
    """
    members = doc_buckets.select(
        "doc_id", "company", explode("buckets").alias("bucket")
    )
    pivot_id = F.max(struct("company", "doc_id"))["doc_id"]
    pivots = materialize_lookup(members.groupBy("bucket").agg(pivot_id.alias("other")))
    pairs = members.join(pivots, "bucket").filter("doc_id != other")
    return pairs.groupBy("doc_id", "other").agg(count("*").alias("bands"))


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = shingle_sets.selectExpr(
        "doc_id AS other", "size AS other_size", "shingles AS other_shingles"
    )
    joined = pairs.join(shingle_sets, "doc_id").join(other_sets, "other")
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("bigint")
    return joined.filter(config.is_met(overlap, "size", "other_size")).select(
        "doc_id", "other"
    )


def _with_component(
    df: DataFrame, components: DataFrame, id_col: str, name: str
) -> DataFrame:
    joined = df.join(components.toDF(id_col, name), id_col, "left")
    return joined.withColumn(name, coalesce(name, id_col))


def _find_unresolved_members(
    pivot_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the pivot id and all member ids for each pivot with a member in another component."""
    labelled_pairs = _with_component(
        _with_component(pivot_pairs, components, "doc_id", "own"),
        components,
        "other",
        "hub",
    )
    unresolved_pivots = materialize_lookup(
        labelled_pairs.filter("own != hub").select("other").distinct()
    )
    unresolved_pairs = pivot_pairs.join(unresolved_pivots, "other", "left_semi")
    return unresolved_pairs.selectExpr(
        "explode(array(doc_id, other)) AS doc_id"
    ).distinct()


def _merge_remaining_components(
    shingle_sets: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge all components connected by a near-duplicate pair in ``shingle_sets``.

    Most unmatched members of a large cluster merge into it through the first few candidates,
    which avoids comparing them with the rest of the cluster in later rounds.
    """
    postings = materialize(_select_prefix_shingles(shingle_sets, config))
    last_round = postings.agg(coalesce(F.max("wave"), lit(-1))).first()[0]
    for round_index in range(last_round + 1):
        labelled_postings = _with_component(postings, components, "doc_id", "component")
        pairs = materialize(
            _find_cross_component_pairs(labelled_postings, round_index, config)
        )
        if not pairs.isEmpty():
            edges = _verified(pairs, shingle_sets, config)
            components = materialize_lookup(
                connected_components(edges.union(components))
            )
    return components


def _select_prefix_shingles(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Apply the prefix filter, keeping shingles that could be the rarest one shared with a match.

    ``reach`` is the shingle's rank within its set by descending frequency, an upper bound on the
    overlap. ``wave`` is the comparison round, and is null unless that bound allows the set to be
    the smaller one in a matching pair.
    """
    postings = shingle_sets.select(
        "doc_id", "digest", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize_lookup(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "digest").orderBy(
        desc("count"), "shingle"
    )
    max_overlap = row_number().over(frequency_window).cast("bigint")
    hashed_position = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40) * col("count")
    round_index = floor(log(float(_WAVE_GROWTH), hashed_position + 1))
    return (
        postings.join(shared_shingles, "shingle")
        .withColumn("reach", max_overlap)
        .filter(col("reach") * 100 >= col("size") * config.percent)
        .withColumn(
            "wave", when(config.is_met(col("reach"), "size", "size"), round_index)
        )
        .drop("digest", "count")
    )


def _find_cross_component_pairs(
    postings: DataFrame, round_index: int, config: SimilarityConfig
) -> DataFrame:
    """Pair each set with this round's candidates in other components, using the positional filter.

    Postings are first joined to one summary row per shingle and component. This avoids generating
    pairs within a component, or with a component that cannot meet the similarity threshold.
    """
    candidates = postings.filter(col("wave") == round_index).selectExpr(
        "shingle",
        "component AS target",
        "doc_id AS other",
        "size AS other_size",
        "reach AS limit",
    )
    target_components = candidates.groupBy("shingle", "target").agg(
        F.min("other_size").alias("smallest")
    )
    return (
        postings.join(target_components, "shingle")
        .filter("component != target AND smallest <= size")
        .filter(config.is_met(col("reach"), "size", "smallest"))
        .join(candidates, ["shingle", "target"])
        .filter("other_size <= size")
        .filter(config.is_met(least("reach", "limit"), "size", "other_size"))
        .selectExpr(
            "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
        )
        .distinct()
    )

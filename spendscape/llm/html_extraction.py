"""Extract the main text of web pages using shallow text features (Kohlschuetter et al., 2010).

Article text appears in consecutive long blocks with few links, while menus and teasers are short
and link-heavy. A decision tree learns the thresholds from the word count and link density of each
block and its two neighbours, plus flags derived from the markup.
"""

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, col, inline, split

from spendscape.functions.frames import create_local_df
from spendscape.llm.frames import block_udf, sanitize_text
from spendscape.llm.html_blocks import extract_text_blocks
from spendscape.models.tree import Tree, predict_leaf, parse_mllib_tree
from spendscape.session import cached

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_heading",
    "in_furniture",
    "in_article",
    "beside_article",
)

_MAIN_TEXT_LABEL = 1
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
)


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the small bundled dataset of hand-labelled pages as ``html`` and ``main_text`` columns."""
    lines = (
        Path(__file__).with_name("labelled_pages.txt").read_text("utf-8").splitlines()
    )
    data_lines = (line for line in lines if not line.startswith("#"))
    pages = [list(page) for has_text, page in groupby(data_lines, bool) if has_text]
    rows = []
    for page in pages:
        main_lines = (
            block.text
            for line in page
            if line[0] == "+"
            for block in extract_text_blocks(line[2:])
        )
        rows.append(("\n".join(line[2:] for line in page), "\n".join(main_lines)))
    return create_local_df(spark, rows, "html string, main_text string").coalesce(1)


def fit_block_tree(labelled_pages: DataFrame, max_depth: int = 7) -> Tree:
    """Fit a decision tree that predicts which blocks of ``html`` appear as lines in ``main_text``.

    If there are no blocks to train on, the returned tree keeps every block.
    """
    blocks = labelled_pages.select(
        split(sanitize_text("main_text"), "\n").alias("lines"),
        inline(extract_page_blocks("html")),
    )
    train_df = blocks.select(
        array_contains("lines", col("text")).cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    with cached(train_df):
        if train_df.isEmpty():
            return _MAIN_TEXT_LABEL
        model = DecisionTreeClassifier(
            maxDepth=max_depth, impurity="entropy", seed=0
        ).fit(train_df)
    return parse_mllib_tree(model, FEATURES)


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column containing the blocks that ``tree`` classifies as main text.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in page order. A page that is null, empty or has no main text produces an empty
    string. Each page is parsed independently and in full, even if it is very long, malformed or
    duplicated. Empty input returns an empty DataFrame.
    """

    def is_main_text(block: Column) -> Column:
        return (
            predict_leaf(tree, lambda name: block["features"][FEATURES.index(name)])
            == _MAIN_TEXT_LABEL
        )

    main_blocks = F.filter(extract_page_blocks(html_col), is_main_text)
    return pages.withColumn("text", array_join(main_blocks["text"], "\n"))


def extract_page_blocks(html_col: str = "html") -> Column:
    """Parse an HTML column into an array of blocks, each with its ``text`` and ``FEATURES`` values."""
    featurize_udf = block_udf(
        lambda pages: pa.array(
            [list(_featurize_blocks(page)) for page in pages.to_pylist()], _BLOCKS_TYPE
        ),
        "array<struct<text: string, features: array<double>>>",
    )
    return featurize_udf(sanitize_text(html_col))


def _featurize_blocks(page: str) -> Iterator[tuple[str, list[float]]]:
    blocks = extract_text_blocks(page)
    has_article = any(
        b.context.in_article and not b.context.in_furniture for b in blocks
    )
    stats = [(0, 0), *((b.text.count(" ") + 1, b.link_density) for b in blocks), (0, 0)]
    for (text, _, context), prev_stats, curr_stats, next_stats in zip(
        blocks, stats, stats[1:], stats[2:]
    ):
        flags = context.in_heading, context.in_furniture, context.in_article
        outside_article = has_article and not context.in_article
        yield text, [
            float(value)
            for value in (
                *curr_stats,
                *prev_stats,
                *next_stats,
                *flags,
                outside_article,
            )
        ]

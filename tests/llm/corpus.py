"""Synthetic data and helpers for the corpus tests."""

import hashlib
import random
import string

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendscape.functions.frames import create_local_df
from spendscape.llm.vocabulary import SPLIT_PATTERN

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Columns that every operator must preserve, named to collide with the operators' temporary columns.
PASSTHROUGH_COLUMNS = (
    "a.b before bucket cell chunks count digest fields id Key language offset other overlap place "
    "size version"
).split()

SYLLABLES = {
    "north": "sk ar ve ld ko rn th ul ga mm is hv".split(),
    "south": "pa lo ci ña do re mi ta qué za bu ya".split(),
    "east": "ка ро ми ту жа ле вы но щи да".split(),
}

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_words(seed: int, num_words: int, lang: str = "north") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate a text of ``num_words`` synthetic words."""
    return " ".join(make_words(seed, num_words, lang))


def edge_case_rows() -> list[tuple]:
    """Return document rows with nulls, duplicates, unusual characters and extreme lengths."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c ",
        "x",
        "1234 ... !!",
        "It's ÉTÉ İK 日本語 😀 \x00 é end  \n",
        make_text(1, 80),
        make_text(1, 80),
        make_text(2, 40_000, "south"),
        "a" * 30_001,
        "go on\n" * 3_000,
    ]
    rows = [(n, text, "north", "web", len(text or "")) for n, text in enumerate(texts)]
    duplicate_row = (50, make_text(3, 70), "north", "web", 1)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, make_text(4, 60), "north", "web", 1),
        (-7, make_text(5, 60), None, None, None),
        (None, None, None, None, None),
    ]


def make_texts_df(
    spark: SparkSession, texts: list[str | None], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(partitions)


def with_passthrough_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``PASSTHROUGH_COLUMNS`` and ``extra_cols``, each with its own name as a literal value."""
    return df.withColumns(
        {name: lit(name) for name in (*PASSTHROUGH_COLUMNS, *extra_cols)}
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect ``df``, asserting that all edge-case rows and passthrough columns are preserved."""
    rows = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row[0]) for row in edge_case_rows()
    )
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tiktoken encoding for the given vocabulary."""
    return tiktoken.Encoding(
        "any", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER_ASCII)


def sha256(data: str | bytes) -> str:
    """Return the SHA-256 hex digest of ``data``."""
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()

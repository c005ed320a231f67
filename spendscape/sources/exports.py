"""Readers for CSV exports of the holder table.

An export is a single file with a header line. A large export may instead be a partition directory
named ``file_name=<export>``, as written by ``partitionBy``, where every part file has a header.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader

from spendscape.functions import sql
from spendscape.functions.csv_fields import (
    is_in_range,
    is_plain_numeric,
    read_double,
    read_whole,
    split_fields,
)
from spendscape.functions.frames import with_expensive_sql_columns, with_sql_columns
from spendscape.schema import COUNT_FEATURES, FEATURES, HOLDER_COLUMNS, KEY
from spendscape.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
)

# SQL expression for each holder column's raw text in ``fields``, an array in holder schema order.
FIELD_EXPRS = {name: f"get(fields, {i})" for i, name in enumerate(HOLDER_COLUMNS)}

_HOLDER_NAMES = sql.array(map(sql.text, HOLDER_COLUMNS))
_HEADER_NAMES = f"transform({split_fields('line_text')}, name -> lower(trim(name)))"


def read_export(spark: SparkSession, path: str, by_name: bool = False) -> DataFrame:
    """Read the exports under ``path`` into ``file_name`` and the holder columns.

    Data lines are skipped only if they are empty or all spaces. Extra fields are ignored, and an
    empty, missing or unparseable field becomes null without affecting the rest of the row.

    By default, the job fails if a header does not match the holder schema. With ``by_name``,
    columns are resolved from each file's header instead: matching is case-insensitive, unknown
    columns are ignored, missing ones are null, and ``id_position`` is the ID's 1-based position.
    """
    if by_name:
        return parse_by_header(read_nonblank_lines(spark.read, path))
    return load_typed(spark.read, path)


def parse_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse ``read_nonblank_lines`` output by header name. The input must contain whole files."""
    aligned_df = align_fields_by_header(
        lines_df.filter("NOT is_header"), lines_df.filter("is_header"), "file"
    )
    return with_holder_columns(aligned_df).select(
        "file_name", "id_position", *HOLDER_COLUMNS
    )


def load_typed(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read exports like ``read_export``, using a preconfigured batch or streaming reader."""
    header_error = "raise_error('the header does not conform to the holder table in ' || file_name)"
    is_data = f"if(is_header, if({_HEADER_NAMES} = {_HOLDER_NAMES}, false, {header_error}), true)"
    lines_df = read_nonblank_lines(reader, path).filter(is_data)
    fields_df = lines_df.selectExpr(
        "file_name", f"{split_fields('line_text')} AS fields"
    )
    return with_holder_columns(fields_df).select("file_name", *HOLDER_COLUMNS)


def align_fields_by_header(
    lines_df: DataFrame, headers_df: DataFrame, join_key: str
) -> DataFrame:
    """Split ``line_text`` into ``fields`` in holder schema order, joining headers on ``join_key``.

    Also adds ``id_position``, the position of the ID column, and ``misshapen``, which flags lines
    whose field count differs from the header's. Duplicate column names resolve to the first match.
    """
    positions_expr = f"transform({_HOLDER_NAMES}, name -> int(nullif(array_position(names, name), 0)))"
    names_df = with_sql_columns(headers_df, {"names": _HEADER_NAMES})
    layouts_df = materialize_lookup(
        names_df.selectExpr(
            join_key, f"{positions_expr} AS places", "size(names) AS width"
        )
    )
    joined_df = lines_df.join(broadcast_if_small(layouts_df), join_key)
    aligned_exprs = {
        "fields": sql.array(
            f"get(given, places[{i}] - 1)" for i in range(len(HOLDER_COLUMNS))
        ),
        "id_position": "places[0]",
        "misshapen": "size(given) != width",
    }
    fields_df = with_sql_columns(joined_df, {"given": split_fields("line_text")})
    return with_sql_columns(fields_df, aligned_exprs).drop("given", "places", "width")


def with_holder_columns(df: DataFrame) -> DataFrame:
    """Add the typed holder columns parsed from ``fields``. Unparseable values become null."""
    features_csv = f"array_join(slice(fields, 2, {len(FEATURES)}), ',')"
    flagged_df = with_sql_columns(df, {"_plain": is_plain_numeric(features_csv)})
    typed_exprs = {KEY: f"nullif({FIELD_EXPRS[KEY]}, '')"} | {
        name: (read_whole if name in COUNT_FEATURES else read_double)(
            FIELD_EXPRS[name], "_plain"
        )
        for name in FEATURES
    }
    finite_exprs = {name: f"if({is_in_range(name)}, {name}, NULL)" for name in FEATURES}
    return with_sql_columns(
        with_expensive_sql_columns(flagged_df, typed_exprs), finite_exprs
    ).drop("_plain")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header, lowercasing column names. Schema inference adds an extra pass."""
    df = spark.read.csv(path, header=True, inferSchema=True, escape='"')
    return df.toDF(*(name.lower() for name in df.columns))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path`` as ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel splits. Lines are counted per split, and a running total
    over a file's splits converts positions within a split to line numbers.
    """
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS path",
            f"{_percent_decode_sql('_metadata.file_name')} AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    offsets_df = materialize_lookup(
        lines_df.groupBy("path", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select("path", "split", (cumulative_lines - col("last")).alias("shift"))
    )
    return lines_df.join(broadcast_if_small(offsets_df), ["path", "split"]).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def read_nonblank_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read non-blank lines as ``file_name``, ``file``, ``line_text`` and ``is_header``.

    ``file`` is a hash of the path. No Spark expression can identify a file's first line in a
    stream, so headers are detected from file boundaries within each partition.
    """

    def mark_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = 0
        for batch in batches:
            first_split_hashes = batch["file"].to_numpy() * (
                batch["split"].to_numpy() == 0
            )
            is_header = (np.diff(first_split_hashes, prepend=previous_hash) != 0) & (
                first_split_hashes != 0
            )
            previous_hash = first_split_hashes[-1]
            yield batch.drop_columns("split").append_column(
                "is_header", pa.array(is_header)
            )

    lines_df = reader.text(path, recursiveFileLookup=True).selectExpr(
        f"{_export_name_sql()} AS file_name",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )
    schema = "file_name string, file bigint, line_text string, is_header boolean"
    return lines_df.filter("trim(line_text) != ''").mapInArrow(mark_headers, schema)


def _export_name_sql() -> str:
    """Return a SQL expression for the name of a row's source export."""
    path = "_metadata.file_path"
    partition_value = (
        f"substring_index(substring_index({path}, '/file_name=', -1), '/', 1)"
    )
    # Decode partition values twice: they are escaped in the directory name and again in the URI.
    partition_name = _percent_decode_sql(_percent_decode_sql(partition_value))
    file_name = _percent_decode_sql("_metadata.file_name")
    return f"if(contains({path}, '/file_name='), {partition_name}, {file_name})"


def _percent_decode_sql(expr: str) -> str:
    """Return a SQL expression that decodes ``%XX`` escapes and preserves plus signs."""
    return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"

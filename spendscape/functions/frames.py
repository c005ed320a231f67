"""Small DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.types import StructType

from spendscape.errors import MissingColumnsError
from spendscape.functions import sql

_NUM_SALT_BUCKETS = 512


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame for model parameters or report rows.

    Its size is known to the optimizer, and reading it does not trigger a Spark job.
    """
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(c) for c in columns], struct.names), struct
    )


def double_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares ``names`` as doubles."""
    return ", ".join(f"{name} double" for name in names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all the named columns."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"the input lacks these columns: {', '.join(missing)}"
        )


def with_sql_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Append columns from SQL expressions, dropping existing columns with the same names."""
    return df.selectExpr(
        *_passthrough_columns(df, expressions), *_alias_expressions(expressions)
    )


def with_expensive_sql_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Like ``with_sql_columns``, but evaluate each expensive expression only once per row.

    Predicate pushdown through a projection inlines a column's full expression at every reference.
    The outputs of a single-row generator are never inlined. The expressions are evaluated before
    the generator, whose own expressions are interpreted once they exceed the method size limit.
    """
    computed_df = with_sql_columns(df, expressions)
    generator = f"inline(array(struct({', '.join(map(sql.quote, expressions))})))"
    return computed_df.selectExpr(
        *_passthrough_columns(computed_df, expressions), generator
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``slot`` (column index) and ``value`` (double).

    Grouping by integer slot is cheaper than by name; ``slot_to_column_name`` restores the names.
    """
    values = sql.array(f"double({sql.quote(name)})" for name in columns)
    return df.selectExpr(
        *map(sql.quote, id_cols), f"posexplode({values}) AS (slot, value)"
    )


def slot_to_column_name(columns: Sequence[str]) -> Column:
    """Map the ``slot`` index from ``unpivot_columns`` back to its column name."""
    return F.expr(sql.item_at("slot", map(sql.text, columns)))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Null sorts lowest, NaN highest."""
    return _limit_per_group(df, keys, [desc(name) for name in order_by], 1).drop(
        "_place"
    )


def partition_salt() -> Column:
    """Return a salt bucket derived from the partition id, constant within a task.

    Pre-aggregating a very large group by salt distributes the work and bounds the final task's
    input, regardless of the number of input partitions.
    """
    return spark_partition_id() % _NUM_SALT_BUCKETS


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``place``.

    Uses salting, as it is intended for a small number of very large groups.
    """
    salted_df = df.withColumn("_slice", partition_salt())
    candidates = _limit_per_group(salted_df, [*keys, "_slice"], order_by, n).drop(
        "_slice", "_place"
    )
    return _limit_per_group(candidates, keys, order_by, n).withColumnRenamed(
        "_place", "place"
    )


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with the row number in ``_place``.

    Spark applies the window group limit on both sides of the shuffle, so each map task emits at
    most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n)


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expr} AS {sql.quote(name)}" for name, expr in expressions.items()]


def _passthrough_columns(df: DataFrame, replacements: dict[str, str]) -> list[str]:
    columns = [sql.quote(name) for name in df.columns if name not in replacements]
    return ["*"] if len(columns) == len(df.columns) else columns

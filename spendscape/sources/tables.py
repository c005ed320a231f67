"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, rank
from pyspark.sql.types import StructType

from spendscape.functions.frames import get_latest_rows, create_local_df
from spendscape.functions.sql import quote
from spendscape.session import WIDE_ROW_OPTIONS, default_options
from spendscape.sources.documents import DocumentLog, hadoop_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    with default_options(df.sparkSession, WIDE_ROW_OPTIONS):
        df.write.partitionBy(*partition_by).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with the schema it was written with, preserving column order."""
    return spark.read.schema(schema).parquet(path).selectExpr(*map(quote, schema.names))


class Table:
    """A Parquet table with a commit log that tracks its current data directories.

    Each write goes to a new subdirectory and becomes visible only once committed to the log.
    Older data is retained for in-flight readers; see ``superseded_folders``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._log = DocumentLog(spark, f"{folder}/_versions")
        # Maps each directory written by this instance to the last version that references it.
        self._last_named: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._log.newest_version() > 0

    def data_folders(self) -> list[str]:
        """Return the current version's Parquet directories. ``replace`` leaves exactly one."""
        return [f"{self.folder}/{layer['name']}" for layer in self._current()["layers"]]

    def superseded_folders(self) -> list[str]:
        """Return directories used only by older versions, for the caller's retention policy."""
        versions = self._log.read_all()
        referenced_dirs = {
            f"{self.folder}/{layer['name']}" for v in versions for layer in v["layers"]
        }
        superseded_dirs = (
            sorted(referenced_dirs.difference(self.data_folders())) if versions else []
        )
        fs, _ = hadoop_path(self.spark, self.folder)
        return [
            path
            for path in superseded_dirs
            if fs.exists(hadoop_path(self.spark, path)[1])
        ]

    def discard_superseded(self, keep_versions: int = 1) -> None:
        """Delete directories written by this instance that no retained version references.

        DataFrames read from an expired version will fail afterwards. Directories written by
        earlier runs are never deleted.
        """
        min_retained_version = self._log.newest_version() - max(keep_versions, 1) + 1
        active_dirs = self.data_folders() if self._last_named else []
        for name, version in list(self._last_named.items()):
            if (
                version < min_retained_version
                and f"{self.folder}/{name}" not in active_dirs
            ):
                fs, path = hadoop_path(self.spark, f"{self.folder}/{name}")
                fs.delete(path, True)
                del self._last_named[name]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes.

        ``keys_df`` contains some or all of the key columns and filters each layer before merging.
        """
        version = self._current()
        schema = StructType.fromJson(version["schema"])
        layer_dfs = [self._read_layer(layer, schema) for layer in version["layers"]]
        if keys_df is not None:
            matched_dfs = (
                df.join(keys_df, keys_df.columns, "left_semi") for df in layer_dfs
            )
            layer_dfs = [df.selectExpr(*map(quote, schema.names)) for df in matched_dfs]
        if not layer_dfs:
            return create_local_df(self.spark, [], schema.toDDL())
        return (
            layer_dfs[0]
            if len(layer_dfs) == 1
            else _merged(layer_dfs, version["key"], version["order"])
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._log.append({"schema": schema.jsonValue(), "layers": []})

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df.schema, [self._write(df, partition_by)])

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping the latest row per key according to ``order_cols``.

        Upserts are idempotent and can be applied in any order.
        """
        self._add_layer(df, key_cols, order_cols)

    def replace_keys(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with a matching key."""
        self._add_layer(df, key_cols, [])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` unless ``batch_id`` or a later batch has already been committed."""
        if not self.exists() or self._current().get("batch", -1) < batch_id:
            self._add_layer(df, [], [], batch=batch_id)

    def _add_layer(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        **progress: int,
    ) -> None:
        """Write ``df`` as a new layer, compacting existing layers as needed.

        A layer is compacted only once the newer layers' combined size reaches its own. Small writes
        therefore avoid rewriting most of the table, and the layer count stays logarithmic.
        """
        layers = self._current()["layers"] if self.exists() else []
        sizes = [layer.get("bytes", 0) for layer in layers]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        compaction_start = next(compactable_indices, len(layers))
        dfs_to_compact = [
            self._read_layer(layer, df.schema) for layer in layers[compaction_start:]
        ]
        new_layer = self._write(_merged([*dfs_to_compact, df], key_cols, order_cols))
        merge_rule = {"key": list(key_cols), "order": list(order_cols)}
        self._commit(
            df.schema, [*layers[:compaction_start], new_layer], **merge_rule, **progress
        )

    def _commit(
        self, schema: StructType, layers: list[dict], **metadata: list[str] | int
    ) -> None:
        """Commit ``layers`` as the current version. The last layer is the newly written one."""
        self._log.append({"schema": schema.jsonValue(), "layers": layers, **metadata})
        owned_names = [
            layer["name"] for layer in layers if layer["name"] in self._last_named
        ]
        self._last_named |= dict.fromkeys(
            [*owned_names, layers[-1]["name"]], self._log.newest_version()
        )

    def _current(self) -> dict:
        version = self._log.latest()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return version

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> dict:
        name = f"data-{uuid.uuid4().hex}"
        write_parquet(df, f"{self.folder}/{name}", partition_by)
        fs, path = hadoop_path(self.spark, f"{self.folder}/{name}")
        return {"name": name, "bytes": fs.getContentSummary(path).getLength()}

    def _read_layer(self, layer: dict, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{layer['name']}", schema)


def _merged(
    layers: Sequence[DataFrame], key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Merge ``layers``, keeping the latest row per key according to ``order_cols``.

    Without ``order_cols``, keep all of a key's rows from the newest layer that contains it.
    Without ``key_cols`` either, return the union of all layers.
    """
    if order_cols:
        return get_latest_rows(
            reduce(DataFrame.unionByName, layers), key_cols, order_cols
        )
    if len(layers) == 1 or not key_cols:
        return reduce(DataFrame.unionByName, layers)
    layers_with_age = (
        df.withColumn("_age", lit(age)) for age, df in enumerate(reversed(layers))
    )
    recency_rank = rank().over(Window.partitionBy(*key_cols).orderBy("_age"))
    ranked_df = reduce(DataFrame.unionByName, layers_with_age).withColumn(
        "_place", recency_rank
    )
    return ranked_df.filter("_place = 1").drop("_age", "_place")

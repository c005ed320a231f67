"""The output directory for a job's tables, models and reports."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spendscape.sources.documents import DocumentLog
from spendscape.sources.scratch import new_scratch_path
from spendscape.sources.tables import Table

logger = logging.getLogger("spendscape")


@dataclass(frozen=True)
class Workspace:
    """A job's output directory. Reuse it to resume the job or update its output."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """Create a workspace in the shared scratch directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        return "/".join([self.folder.rstrip("/"), *parts])

    def table(self, name: str) -> Table:
        """Return the workspace table with the given name."""
        return Table(self.spark, self.path("tables", name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the committed snapshot."""
        table = self.table(name)
        table.replace(df, partition_by)
        logger.info("published %s in %s", name, *table.data_folders())
        return table.read()

    def models(self, name: str) -> DocumentLog:
        """Return the version log for the model with the given name."""
        return DocumentLog(self.spark, self.path("models", name))

    def report(self, name: str, payload: Any) -> None:
        """Log a small JSON-serializable report and save it in the workspace."""
        logger.info("%s: %s", name, json.dumps(payload, default=str))
        DocumentLog(self.spark, self.path("reports", name)).append(payload)

    def reported(self, name: str) -> Any:
        """Return the latest report saved under ``name``, or ``None`` if there is none."""
        return DocumentLog(self.spark, self.path("reports", name)).latest()

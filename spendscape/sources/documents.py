"""Versioned JSON storage for saved models, checkpoints, reports and table versions."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

_DOCUMENT_NAME = re.compile(r"(\d+)\.json")


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


class DocumentLog:
    """An append-only, single-writer log of small JSON documents.

    Each document is written to a hidden temporary file and then renamed, so readers never see a
    partial write. Existing documents are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files, self._root = hadoop_path(spark, folder)
        self._newest_seen = 0

    def newest_version(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Once a version is found, it is cached and the directory listing is skipped, so a stream
        that saves after every batch does not slow down as its log grows.
        """
        version = self._newest_seen or max(self._versions(), default=0)
        while self._files.exists(self._path(version + 1)):
            version += 1
        self._newest_seen = version
        return version

    def read(self, version: int) -> Any:
        """Read the document with the given version."""
        stream = self._files.open(self._path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_all(self) -> list:
        """Read all documents, oldest first."""
        return [self.read(version) for version in self._versions()]

    def latest(self) -> Any:
        """Return the latest document, or ``None`` if the log is empty."""
        version = self.newest_version()
        return self.read(version) if version else None

    def append(self, document: Any) -> None:
        """Write a document as the next version. Non-JSON types, such as dates, become strings."""
        content = json.dumps(document, default=str).encode()
        target = self._path(self.newest_version() + 1)
        temp_path = self._root.suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise OSError(
                f"could not commit {target.toString()}; is another run writing there?"
            )

    def _versions(self) -> list[int]:
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(
            int(match[1]) for match in map(_DOCUMENT_NAME.fullmatch, names) if match
        )

    def _path(self, version: int) -> Any:
        return self._root.suffix(f"/{version:08d}.json")

"""Read and write the tables and JSON documents in a job's output folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staycourse.cluster import map_concurrently, get_shared_dir


@dataclass(frozen=True)
class OutputFolder:
    """Named Parquet tables and JSON documents under a root path on any Hadoop file system."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> OutputFolder:
        """Use ``output_dir``, or default to a unique path in the cluster's shared directory."""
        if output_dir is None:
            output_dir = (
                f"{get_shared_dir(spark)}/staycourse/{job_name}-{uuid.uuid4().hex[:12]}"
            )
        return cls(spark, str(output_dir).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toString()

    def child(self, name: str) -> OutputFolder:
        """Return the named subfolder."""
        return OutputFolder(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table in overwrite mode and read it back."""
        df.write.parquet(self.path(name), "overwrite", list(partition_by) or None)
        written_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return written_df.select(*df.columns) if partition_by else written_df

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        written = map_concurrently(
            self.spark, lambda item: self.write_table(*item), tables.items()
        )
        return dict(zip(tables, written))

    def has_table(self, name: str) -> bool:
        """Return whether a table is committed, as shown by its ``_SUCCESS`` marker."""
        return self.exists(f"{name}/_SUCCESS")

    def read_table(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing or partially written."""
        if not self.has_table(name):
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def finished_tables(self) -> list[str]:
        """Return the names of all committed tables directly under this folder."""
        file_system, marker_glob = self._locate("*/_SUCCESS")
        markers = file_system.globStatus(marker_glob) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def write_json(self, name: str, document: object) -> None:
        """Write a JSON file. NaN is rejected because it is not valid JSON."""
        text = json.dumps(document, indent=2, allow_nan=False) + "\n"
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a single small file."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, name: str):
        """Read a JSON file."""
        if not self.exists(name):
            raise FileNotFoundError(f"no document at {self.path(name)}")
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def claim(self, name: str) -> Callable[[], None] | None:
        """Create a folder and return a cleanup callback, which is the only way to delete it.

        Return None if the path already exists or cannot be created.
        """
        file_system, path = self._locate(name)
        if file_system.exists(path) or not file_system.mkdirs(path):
            return None

        def delete_folder() -> None:
            # Delete the marker first, so a partially deleted table never appears committed.
            file_system.delete(path.suffix("/_SUCCESS"), False)
            file_system.delete(path, True)

        return delete_folder

    def size(self) -> int:
        """Return the total size in bytes of all files under the root path."""
        file_system, path = self._locate("")
        return file_system.getContentSummary(path).getLength()

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def flatten_json(document: object, *path: object) -> Iterator[tuple[str, object]]:
    """Yield ``(path, value)`` for each leaf, joining keys and 1-based list indices with dots."""
    if isinstance(document, dict | list):
        entries = (
            document.items()
            if isinstance(document, dict)
            else enumerate(document, start=1)
        )
        for key, value in entries:
            yield from flatten_json(value, *path, key)
    else:
        yield ".".join(map(str, path)), document

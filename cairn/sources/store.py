"""The store as a sequence of versions: what a job writes becomes visible in one step, for all its tables at once.

A version is a small file that lists the folders of every table. Rows are first written to folders of their own,
which nobody reads. Then the next version's file is put in place by a rename that fails if somebody else was
first. A job that stops before that has changed nothing, and one that runs again starts from the latest version.
Appending rows adds a folder and leaves the others as they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cairn.sources.tables import SCHEMAS, table_path


class VersionConflict(RuntimeError):
    """Another job has published a version since this one read the store. Run the job again."""


class Store:
    """Tables below one folder. The file system needs an atomic rename, as HDFS and local disks have."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.version, self.folders = self._latest()

    def _hadoop(self, name: str):
        """A path below the store and its file system."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        folder, fs = self._hadoop("versions")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        latest = max((int(n) for n in names if n.isdigit()), default=0)
        if not latest:
            return 0, {}
        return latest, json.loads(self.spark.read.text(f"{self.path}/versions/{latest:010d}", wholetext=True).first()[0])

    def __contains__(self, table: str) -> bool:
        return table in self.folders

    def read(self, table: str) -> DataFrame:
        """The rows of a table in the version that this object has read or published last."""
        reader = self.spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else self.spark.read
        return reader.parquet(*(f if "/" in f else f"{self.path}/data/{f}" for f in self.folders[table]))

    def adopt(self, base: str, tables: list[str]) -> None:
        """Begin with the Parquet tables of a folder, which stay where they are, unless the store has them already."""
        found = {t: [table_path(base, t)] for t in tables if t not in self.folders}
        if found:
            self._publish(self.folders | found)

    def stage(self, rows: DataFrame) -> str:
        """Write rows where no reader looks yet; returns the name to publish them by."""
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/data/{name}")
        return name

    def commit(self, appended: dict[str, DataFrame] | None = None, replaced: dict[str, DataFrame] | None = None) -> int:
        """Publish one version with rows added to some tables and others replaced; returns its number."""
        added = {table: [*self.folders.get(table, []), self.stage(rows)] for table, rows in (appended or {}).items()}
        new = {table: [self.stage(rows)] for table, rows in (replaced or {}).items()}
        return self._publish(self.folders | added | new)

    def _publish(self, folders: dict[str, list[str]]) -> int:
        target, fs = self._hadoop(f"versions/{self.version + 1:010d}")
        draft, _ = self._hadoop(f"versions/draft-{uuid.uuid4().hex}")
        with_content = fs.create(draft, False)
        with_content.write(bytearray(json.dumps(folders).encode()))
        with_content.close()
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        kinds = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        keep_existing = gateway.new_array(kinds, 1)
        keep_existing[0] = kinds.NONE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            draft.toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            context.rename(draft, target, keep_existing)
        except Exception as error:
            if not fs.exists(target):
                raise
            fs.delete(draft, False)
            raise VersionConflict(f"version {self.version + 1} exists") from error
        self.version, self.folders = self.version + 1, folders
        return self.version

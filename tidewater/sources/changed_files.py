"""A stream of files as they are written or replaced: Spark data source ``changed_files``.

Spark's own file stream takes every path once. This one goes by the time of the last
write, so a replaced file comes again, whole, and unchanged files are not read. Its offset
is the (modification time, path) up to which files were taken. It lists and reads any
store that pyarrow reaches.
"""

from __future__ import annotations

import sys

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 64


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class _Reader(DataSourceStreamReader):
    def __init__(self, root: str, suffix: str):
        self.root, self.suffix = root, suffix

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def _written(self, after: tuple[int, str]) -> list[tuple[int, str]]:
        """Files written after an offset, in order."""
        store, base = self._store()
        found = store.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        files = ((f.mtime_ns, f.path[len(base.rstrip("/")) + 1 :]) for f in found if f.is_file and f.path.endswith(self.suffix))
        return sorted(file for file in files if file > after)

    def initialOffset(self) -> dict:
        return {"modified": -1, "path": ""}

    def latestOffset(self) -> dict:
        modified, path = max(self._written((-1, "")), default=(-1, ""))
        return {"modified": modified, "path": path}

    def partitions(self, start: dict, end: dict) -> list[_Files]:
        upto = end["modified"], end["path"]
        paths = [path for modified, path in self._written((start["modified"], start["path"])) if (modified, path) <= upto]
        return [_Files(paths[i : i + FILES_PER_TASK]) for i in range(0, len(paths), FILES_PER_TASK)]

    def read(self, partition: _Files):
        store, base = self._store()
        for path in partition.paths:
            with store.open_input_stream(f"{base.rstrip('/')}/{path}") as file:
                yield path, file.read().decode("utf-8")


class ChangedFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "changed_files"

    def schema(self) -> str:
        return "path STRING, body STRING"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"], self.options.get("suffix", ""))


def changed_files(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """``path, body`` of the files under the URI ``root`` as they are written; paths are relative to it."""
    spark.dataSource.register(ChangedFilesDataSource)
    return spark.readStream.format("changed_files").option("suffix", suffix).load(root if ":" in root else f"file://{root}")

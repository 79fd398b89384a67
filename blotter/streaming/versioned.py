"""A folder of numbered table versions with commit markers.

A micro-batch writes its complete output as version ``n`` and then a commit
marker for ``n``.  Readers only see committed versions, so a batch that
failed half-way is invisible, and a batch replayed after a restart finds its
marker and is skipped: each version is committed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.workspace import list_dir, path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data(self, version: int) -> str:
        return f"{self.root}/data/{version:012d}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}"

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self._marker(version)}/_SUCCESS")

    def committed_versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, f"{self.root}/commits"):
            if name.isdigit() and path_exists(self.spark, f"{self.root}/commits/{name}/_SUCCESS"):
                out.append(int(name))
        return sorted(out)

    def latest_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and commit it; returns the stored table."""
        df.write.mode("overwrite").parquet(self._data(version))
        self.spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode(
            "overwrite").json(self._marker(version))
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self._data(version))

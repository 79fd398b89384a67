"""Batch merge of the export and its revision feed into the stored current-incident table.

The stored table is the streaming job's layout (a compacted base plus a log
of applied batches, deletes kept as tombstones), so a run writes only the rows
it applies, not the whole table.  Every run looks at the whole export and the
whole feed, however late a row arrives, and applies those that win over what
the table holds for their record.  All other rows would change nothing, so
nothing has to be remembered about earlier runs, and a run that stopped is
simply repeated.  The first run stores the winners of export and feed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import versions
from blotter.streaming.revisions import RevisionMerge
from blotter.streaming.versioned import VersionedTable
from blotter.workspace import stored


class MergedTable:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = RevisionMerge(spark, f"{self.root}/table", compact_every)
        self.conflicts = VersionedTable(spark, f"{self.root}/conflicts")

    def run(self, base: DataFrame, revisions: DataFrame) -> int:
        """Apply the rows of ``base`` (export rows) and ``revisions`` that change the table.

        Returns the committed version now current.  Every run first reports
        the revisions that share id and record time but differ in content, as
        a new version of ``conflicts``.
        """
        reported = self.conflicts.latest_version()
        self.conflicts.write(versions.revision_conflicts(revisions), 0 if reported is None else reported + 1)
        revised = versions.revision_candidates(revisions).groupBy("id").agg(F.max("_c").alias("_c"))
        offered = versions.merge_candidates(versions.base_state(base), revised)
        latest = self.merge.counts.latest_version()
        if latest is None:
            self.merge.start(offered)
            return 0
        held = self.merge.state(latest).select("id", F.col("_c").alias("_held"))
        fresh = stored(offered.join(held, "id", "left").where(F.col("_held").isNull() | (F.col("_c") > F.col("_held"))).drop("_held"),
                       "fresh-versions")
        if fresh.isEmpty():
            return latest
        self.merge.apply(fresh, latest + 1)
        return latest + 1

    def current(self) -> DataFrame:
        return self.merge.current_table().select(*versions.MERGED_COLUMNS)

    def type_counts(self) -> DataFrame:
        return self.merge.current_counts()

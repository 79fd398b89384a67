"""Streaming jobs over the revision feed.

The feed is read as a file stream in arrival order.  Every job keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any
point without losing or repeating a message:

* landing: replays are dropped by a streaming de-duplication on
  ``revision_id`` and the rest is appended through the exactly-once file
  sink;
* upsert: each micro-batch merges its revisions into the stored table (a new
  committed version per batch, tombstones kept so late revisions cannot
  resurrect a deleted record) and updates the per-category record counts
  from the ids it changed only;
* hourly counts: two stateful aggregations keep exact distinct counts of
  revisions and of records per hour of record-change time;
* scoring: each newly reported incident gets its chance of being domestic from
  a stored model, once, through the exactly-once file sink;
* watermarked counts: event-time windows close once the watermark passes,
  and messages later than the allowed delay are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.instants import hour_start, instant_wall_clock, wall_clock_instant
from blotter.operators import versions
from blotter.plans import evidence
from blotter.streaming.versioned import VersionedTable

HOUR = "1 hour"

# Ids are compared by blocks of so many; ids that fall into more than MOST_BLOCKS of them are taken to lie anywhere.
BLOCK_IDS, MOST_BLOCKS, MOST_SPANS = 50_000, 1_000, 32


def revision_stream(spark: SparkSession, feed_dir: str, schema: StructType,
                    files_per_batch: int = 1) -> DataFrame:
    """The revision feed folder as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed_dir))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_revisions(stream: DataFrame, landed_dir: str, checkpoint_dir: str) -> None:
    """Append each distinct revision message once to ``landed_dir``; runs until the feed is drained."""
    query = (stream.dropDuplicates(["revision_id"]).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start(landed_dir))
    _run(query)


def landed_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed table; the file sink's log exposes committed files only."""
    return spark.read.parquet(landed_dir)


def score_new_incidents(stream: DataFrame, model: DataFrame, scored_dir: str, checkpoint_dir: str) -> None:
    """Append the chance of being domestic of every newly reported incident to ``scored_dir``; runs until the feed is drained.

    ``model`` is a stored evidence table.  Every distinct ``INSERT`` message is
    scored once, however late it arrives and whatever its fields hold.
    """
    new = stream.where(F.col("op") == "INSERT").dropDuplicates(["revision_id"])
    scored = evidence.add_probability(new, model, ["revision_id", "id"]).withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int"))
    query = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start(scored_dir))
    _run(query)


def _type_counts(live: DataFrame) -> DataFrame:
    return live.groupBy("primary_type").agg(F.count(F.lit(1)).alias("n_records"))


def _near_ids(ids: DataFrame) -> Column:
    """A condition on ``id`` that holds for all ``ids`` and few others: at most ``MOST_SPANS`` ranges.

    A scan of files sorted by ``id`` skips what lies outside them.
    """
    blocks = ids.where("id IS NOT NULL").groupBy(F.expr(f"id div {BLOCK_IDS}")).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    found = sorted((r.low, r.high) for r in blocks.limit(MOST_BLOCKS + 1).collect())
    if len(found) > MOST_BLOCKS:
        return F.lit(True)
    # Cut at the widest gaps; narrow ones would save no page, yet every row read is compared with every range.
    gaps = {i: found[i][0] - found[i - 1][1] for i in range(1, len(found))}
    cuts = sorted(sorted((i for i, gap in gaps.items() if gap > BLOCK_IDS), key=gaps.get, reverse=True)[:MOST_SPANS - 1])
    near = F.lit(False)
    for start, end in zip([0, *cuts], [*cuts, len(found)] if found else []):
        near = near | F.col("id").between(found[start][0], found[end - 1][1])
    return near


class RevisionMerge:
    """``foreachBatch`` handler that merges each micro-batch into a stored table.

    The table is kept as a compacted base plus a log of applied batches, as
    in a log-structured merge: a batch writes only its own revisions to the
    log and recomputes winners only for the ids it touches (to update the
    per-category counts).  The base is sorted by id, and a batch reads only the
    pages near its own ids: records are mostly revised soon after they are
    reported, so these are few.
    Every ``compact_every`` batches the log is folded into a new base.  A
    batch is committed by its counts version; replays of a committed batch
    are skipped and parts written by an uncommitted one are overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.base = VersionedTable(spark, f"{root}/base")
        self.log = VersionedTable(spark, f"{root}/log")
        self.counts = VersionedTable(spark, f"{root}/type_counts")
        self.compact_every = compact_every

    def initialise(self, base: DataFrame) -> None:
        """Store the starting table, one winner per id, as version 0 unless a run already did."""
        if self.counts.is_committed(0):
            return
        self.start(versions.base_state(base).groupBy("id").agg(F.max("_c").alias("_c")))

    def start(self, winners: DataFrame) -> None:
        """Store ``winners``, one row per id in the state layout, as version 0."""
        state = self.base.write(winners.sortWithinPartitions("id"), 0)
        self.counts.write(_type_counts(versions.live_categories(state)), 0)

    def state(self, upto: int, ids: DataFrame | None = None,
              part: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Merged state after batch ``upto``, optionally only for ``ids`` or of a leading ``part`` of each version."""
        base_version = max(v for v in self.base.committed_versions() if v <= upto)
        state = part(self.base.read(base_version))
        logs = [part(self.log.read(v)) for v in self.log.committed_versions() if base_version < v <= upto]
        if ids is not None:
            state = state.where(_near_ids(ids)).join(ids, "id", "left_semi")
            logs = [log.join(ids, "id", "left_semi") for log in logs]
        if not logs:
            return state  # a base holds one winner per id
        for log in logs:
            state = state.unionByName(log)
        return state.groupBy("id").agg(F.max("_c").alias("_c"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(versions.revision_candidates(batch), batch_id + 1)

    def apply(self, candidates: DataFrame, version: int) -> None:
        """Merge rows in the state layout as ``version``; nothing happens if it is committed."""
        if self.counts.is_committed(version):
            return
        previous = max(v for v in self.counts.committed_versions() if v < version)
        candidates = self.log.write(candidates, version)
        touched = candidates.select("id").distinct()
        before = self.state(previous, touched, versions.up_to_category)
        after = versions.merge_candidates(before, versions.up_to_category(candidates))
        delta = (versions.live_categories(before).select("primary_type", F.lit(-1).alias("d"))
                 .unionByName(versions.live_categories(after).select("primary_type", F.lit(1).alias("d")))
                 .groupBy("primary_type").agg(F.sum("d").alias("d")))
        old_counts = self.counts.read(previous)
        joined = old_counts.join(delta, old_counts["primary_type"].eqNullSafe(delta["primary_type"]), "full")
        new_counts = joined.select(
            F.coalesce(old_counts["primary_type"], delta["primary_type"]).alias("primary_type"),
            (F.coalesce(old_counts["n_records"], F.lit(0)) + F.coalesce(delta["d"], F.lit(0)))
            .cast("bigint").alias("n_records"))
        self.counts.write(new_counts.where(F.col("n_records") > 0), version)
        if version % self.compact_every == 0:
            self.base.write(self.state(version).sortWithinPartitions("id"), version)

    def current_table(self) -> DataFrame:
        return versions.live_rows(self.state(self.counts.latest_version()))

    def current_counts(self) -> DataFrame:
        return self.counts.read()


def upsert_stream(stream: DataFrame, merge: RevisionMerge, checkpoint_dir: str) -> None:
    """Apply the feed to the stored table batch by batch; runs until the feed is drained."""
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _run(query)


class _CompleteResult:
    """``foreachBatch`` handler storing a complete-mode result as a committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.is_committed(batch_id):
            self.table.write(batch, batch_id)


def hourly_revision_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Exact revisions, records and deletes per hour of ``updated_on``, late messages included."""
    spark = stream.sparkSession
    hour = hour_start(F.col("updated_on")).alias("window_start")
    revisions = (stream.dropDuplicates(["revision_id"]).groupBy(hour)
                 .agg(F.count(F.lit(1)).alias("n_revisions"),
                      F.count_if(F.col("op") == "DELETE").alias("n_deletes")))
    records = (stream.select(hour, "id").dropDuplicates(["window_start", "id"])
               .groupBy("window_start").agg(F.count(F.lit(1)).alias("n_records")))
    for name, agg in (("revisions", revisions), ("records", records)):
        query = (agg.writeStream.outputMode("complete")
                 .foreachBatch(_CompleteResult(spark, f"{out_dir}/{name}"))
                 .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                 .trigger(availableNow=True).start())
        _run(query)


def read_hourly_revision_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    revisions = VersionedTable(spark, f"{out_dir}/revisions").read()
    records = VersionedTable(spark, f"{out_dir}/records").read()
    return revisions.join(records, "window_start", "full").select(
        "window_start", F.coalesce("n_revisions", F.lit(0)).alias("n_revisions"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"), F.coalesce("n_deletes", F.lit(0)).alias("n_deletes"))


def watermarked_hourly_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                              delay: str = "1 day") -> None:
    """Hourly revision counts emitted once the event-time watermark closes each hour.

    Messages whose ``updated_on`` is older than the watermark (latest seen
    time minus ``delay``) are dropped; replays within the delay count once.
    """
    timed = stream.withColumn("_event", wall_clock_instant(F.col("updated_on")))
    windows = (timed.withWatermark("_event", delay).dropDuplicatesWithinWatermark(["revision_id"])
               .groupBy(F.window("_event", HOUR))
               .agg(F.count(F.lit(1)).alias("n_revisions"),
                    F.count_if(F.col("op") == "DELETE").alias("n_deletes")))
    out = windows.select(instant_wall_clock(F.col("window.start")).alias("window_start"),
                         instant_wall_clock(F.col("window.end")).alias("window_end"),
                         "n_revisions", "n_deletes")
    query = (out.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(out_dir))
    _run(query)

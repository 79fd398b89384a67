import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.operators import versions
from blotter.plans import evidence
from blotter.streaming import revisions as rs

from .test_versions import REV_SCHEMA

# Made-up revision messages for the tests, in arrival order.
T = dt.datetime(2020, 1, 1)


def h(hours):
    return T + dt.timedelta(hours=hours)


def _rows():
    rows = [
        (1, 1, "UPDATE", h(1), h(0.5), "A"),
        (2, 2, "INSERT", h(2), h(1.5), "B"),
        (1, 1, "UPDATE", h(1), h(0.5), "A"),        # replay
        (3, 1, "UPDATE", h(3), h(2.5), "C"),
        (4, 2, "DELETE", h(4), h(3.2), None),
        (5, 1, "UPDATE", h(9), h(0.2), "LATE"),     # late and older than revision 3
        (6, 3, "INSERT", h(10), h(9.5), "C"),
        (7, 4, "UPDATE", h(11), h(9.7), "D"),
    ]
    return [(r[0], r[1], r[2], r[3], r[4], None, None, r[5], None, None, None, None, None, None, None, None, None)
            for r in rows]


def _stage(spark, folder, rows, start, stop):
    for i in range(start, stop):
        spark.createDataFrame([rows[i]], REV_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"f{i:03d}"))


def _feed(spark, tmp):
    return os.path.join(tmp, "feed"), spark.createDataFrame(_rows(), REV_SCHEMA).schema


def _glob(feed):
    return feed + "/*"


def test_landing_survives_restart(spark, scratch):
    feed, schema = _feed(spark, scratch)
    rows = _rows()
    _stage(spark, feed, rows, 0, 4)
    landed, ck = os.path.join(scratch, "landed"), os.path.join(scratch, "ck")
    rs.land_revisions(rs.revision_stream(spark, _glob(feed), schema), landed, ck)
    _stage(spark, feed, rows, 4, len(rows))
    rs.land_revisions(rs.revision_stream(spark, _glob(feed), schema), landed, ck)
    rs.land_revisions(rs.revision_stream(spark, _glob(feed), schema), landed, ck)
    got = sorted(r.revision_id for r in rs.landed_revisions(spark, landed).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7]


def test_upsert_stream_equals_batch_merge(spark, scratch):
    feed, schema = _feed(spark, scratch)
    rows = _rows()
    base = spark.createDataFrame([r for r in rows[:1]], REV_SCHEMA).select(
        "id", *versions.RECORD_FIELDS, F.lit(h(0)).cast("timestamp_ntz").alias("updated_on"))
    base = base.withColumn("primary_type", F.lit("BASE"))
    merge = rs.RevisionMerge(spark, os.path.join(scratch, "table"), compact_every=2)
    merge.initialise(base)
    ck = os.path.join(scratch, "ck")
    _stage(spark, feed, rows, 0, 3)
    rs.upsert_stream(rs.revision_stream(spark, _glob(feed), schema), merge, ck)
    _stage(spark, feed, rows, 3, len(rows))
    merge2 = rs.RevisionMerge(spark, os.path.join(scratch, "table"), compact_every=2)
    merge2.initialise(base)
    rs.upsert_stream(rs.revision_stream(spark, _glob(feed), schema), merge2, ck)
    expected = versions.upsert_revisions(base, spark.createDataFrame(rows, REV_SCHEMA))
    assert sorted(merge2.current_table().collect()) == sorted(expected.collect())
    counts = {r.primary_type: r.n_records for r in merge2.current_counts().collect()}
    assert counts == {"C": 2, "D": 1}


def test_hourly_counts_count_replays_once(spark, scratch):
    feed, schema = _feed(spark, scratch)
    rows = _rows()
    _stage(spark, feed, rows, 0, len(rows))
    out, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    rs.hourly_revision_counts(rs.revision_stream(spark, _glob(feed), schema, 2), out, ck)
    got = {r.window_start.hour: (r.n_revisions, r.n_records, r.n_deletes)
           for r in rs.read_hourly_revision_counts(spark, out).collect()}
    assert got == {0: (2, 1, 0), 1: (1, 1, 0), 2: (1, 1, 0), 3: (1, 1, 1), 9: (2, 2, 0)}


def test_watermark_drops_very_late_messages(spark, scratch):
    feed, schema = _feed(spark, scratch)
    rows = _rows()
    _stage(spark, feed, rows, 0, len(rows))
    out, ck = os.path.join(scratch, "wm"), os.path.join(scratch, "ck")
    rs.watermarked_hourly_counts(rs.revision_stream(spark, _glob(feed), schema), out, ck, delay="2 hours")
    got = {r.window_start.hour: r.n_revisions for r in spark.read.parquet(out).collect()}
    assert got.get(0) == 1 and 9 not in got


def test_replayed_and_half_written_batches(spark, scratch):
    rows = _rows()
    revs = spark.createDataFrame(rows, REV_SCHEMA)
    base = revs.where("revision_id = 1").select("id", *versions.RECORD_FIELDS, "updated_on")
    merge = rs.RevisionMerge(spark, os.path.join(scratch, "table"))
    merge.initialise(base)
    first, second = revs.where("revision_id <= 3"), revs.where("revision_id > 3")
    merge(first, 0)
    merge(first, 0)  # a replay of a committed batch is skipped
    # a batch that wrote its log but stopped before committing: the rerun overwrites it
    merge.log.write(versions.revision_candidates(first), 2)
    merge(second, 1)
    expected = versions.upsert_revisions(base, revs)
    assert sorted(merge.current_table().collect()) == sorted(expected.collect())
    counts = {r.primary_type: r.n_records for r in merge.current_counts().collect()}
    assert counts == {r.primary_type: r.n for r in expected.groupBy("primary_type").agg(F.count("*").alias("n")).collect()}


def test_a_batch_reads_the_base_near_its_ids_only(spark, scratch):
    b = rs.BLOCK_IDS
    for ids, far in (([5, 6, 7 * b], 3 * b), ([-b, 0, None, 2**63 - 1, -2**63], 9 * b), ([9 * b * i for i in range(100)], 2000 * b),
                     ([b * i for i in range(rs.MOST_BLOCKS + 5)], None), ([], 1)):
        near = rs._near_ids(spark.createDataFrame([(i,) for i in ids], "id bigint"))
        given = spark.createDataFrame([(i,) for i in [*ids, far] if i is not None], "id bigint")
        assert sorted(r.id for r in given.where(near).collect()) == sorted(i for i in ids if i is not None)
    rows = _rows()
    revs = spark.createDataFrame(rows, REV_SCHEMA)
    merge = rs.RevisionMerge(spark, os.path.join(scratch, "table"), compact_every=1)
    merge.initialise(revs.select("id", *versions.RECORD_FIELDS, "updated_on"))
    merge(revs, 0)
    for version in merge.base.committed_versions():
        stored = merge.base.read(version).select("id", F.input_file_name().alias("file")).collect()
        for file in {r.file for r in stored}:
            ids = [r.id for r in stored if r.file == file]
            assert ids == sorted(ids)
    plan = merge.state(1, revs.select("id").distinct())._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id," in plan


def _reports(spark, rows):
    """Made-up incident reports for the tests: (primary_type, date_text, location_description, district, domestic)."""
    return spark.createDataFrame(rows, "primary_type string, date_text string, location_description string, district int, domestic boolean")


def test_every_new_incident_is_scored_once_over_a_restart(spark, scratch):
    learned = [("BATTERY", "01/01/2020 09:00:00 PM", "HOME", 1, i % 10 < 8) for i in range(200)]
    learned += [("THEFT", "01/01/2020 01:00:00 PM", "STREET", 1, i % 10 < 1) for i in range(200)] + [("THEFT", None, None, None, None)]
    evidence.store_model(_reports(spark, learned), f"{scratch}/model")

    def insert(number, op="INSERT", date="01/01/2020 09:00:00 PM", kind="BATTERY", place="HOME", domestic=None, arrived=1):
        return number, 100 + number, op, h(arrived), h(0), None, date, kind, place, None, domestic, None, 1, None, None, None, None

    rows = [insert(1, domestic=True), insert(2, domestic=False), insert(1, domestic=True), insert(3, "UPDATE"), insert(4, date="13/13/2020", kind="UNSEEN"),
            insert(1, domestic=True), insert(5, date=None, kind=None, place=None), insert(6, kind="THEFT", place="STREET", date="01/01/2020 01:00:00 PM")]
    feed, schema = _feed(spark, scratch)
    for start, stop in ((0, 4), (4, len(rows))):
        _stage(spark, feed, rows, start, stop)
        rs.score_new_incidents(rs.revision_stream(spark, _glob(feed), schema), evidence.load_model(spark, f"{scratch}/model"),
                               f"{scratch}/scored", f"{scratch}/ck-scored")
    got = {r.revision_id: r for r in spark.read.parquet(f"{scratch}/scored").collect()}
    assert sorted(got) == [1, 2, 4, 5, 6] and spark.read.parquet(f"{scratch}/scored").count() == 5
    assert got[1].probability == got[2].probability == pytest.approx(0.8, abs=0.05) and got[1].predicted == 1 and got[1].id == 101
    assert got[6].probability == pytest.approx(0.1, abs=0.05) and all(0 < r.probability < 1 for r in got.values())


def test_a_model_of_one_class_or_none(spark):
    rows = _reports(spark, [("A", None, None, None, True)] * 3)
    assert evidence.add_probability(rows, evidence.fit_evidence(rows), ["domestic"]).first().probability > 0.5
    with pytest.raises(ValueError):
        evidence.fit_evidence(rows.limit(0))

import datetime as dt
import os

import pytest

from blotter.operators import versions
from blotter.plans import merge, reports

from .oracle import assert_same

CASES = [
    ("latest_incident_versions", versions.LATEST_INCIDENT_VERSIONS_SQL),
    ("upsert_revisions", versions.UPSERT_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


REV_SCHEMA = ("revision_id bigint, id bigint, op string, received_at timestamp_ntz, updated_on timestamp_ntz, "
              "case_number string, date_text string, primary_type string, location_description string, "
              "arrest boolean, domestic boolean, beat int, district int, year int, latitude double, "
              "longitude double, location string")


def _rev(spark, rows):
    """Made-up revision messages for the tests: (revision_id, id, op, received_at, updated_on, primary_type)."""
    full = [(r[0], r[1], r[2], r[3], r[4], None, None, r[5], None, None, None, None, None, None, None, None, None)
            for r in rows]
    return spark.createDataFrame(full, REV_SCHEMA)


def t(d):
    return dt.datetime(2020, 1, d)


def test_late_older_revision_changes_nothing_and_deletes_stay(spark):
    base = _rev(spark, [(0, 1, None, t(1), t(1), "A"), (0, 2, None, t(1), t(1), "B")]).drop(
        "revision_id", "op", "received_at")
    revs = _rev(spark, [
        (10, 1, "UPDATE", t(5), t(3), "C"),
        (11, 1, "UPDATE", t(6), t(2), "D"),   # arrives late, older than revision 10
        (12, 2, "DELETE", t(4), t(4), None),
        (13, 2, "UPDATE", t(7), t(3), "E"),   # older than the delete
        (13, 2, "UPDATE", t(7), t(3), "E"),   # replay
        (14, 3, "INSERT", t(2), t(2), "F"),
        (15, 3, "UPDATE", t(3), t(2), "G"),   # same time as 14, greater revision id wins
    ])
    got = {r.id: (r.primary_type, r.is_revised) for r in versions.upsert_revisions(base, revs).collect()}
    assert got == {1: ("C", True), 3: ("G", True)}
    conflicts = versions.revision_conflicts(revs).collect()
    assert [(r.id, r.revision_ids) for r in conflicts] == [(3, [14, 15])]


def test_merge_is_order_free(spark):
    base = _rev(spark, [(0, 1, None, t(1), t(1), "A")]).drop("revision_id", "op", "received_at")
    revs = _rev(spark, [(10, 1, "UPDATE", t(5), t(3), "C"), (11, 1, "DELETE", t(6), t(2), None),
                        (12, 4, "INSERT", t(2), t(2), "X")])
    state0 = versions.base_state(base)
    one = versions.live_rows(versions.merge_state(state0, revs)).collect()
    a, b = revs.where("revision_id = 11"), revs.where("revision_id <> 11")
    two = versions.live_rows(versions.merge_state(versions.merge_state(state0, a), b)).collect()
    assert sorted(one) == sorted(two)


def test_latest_version_ties_settled_by_source_file(spark):
    df = spark.createDataFrame([(1, t(1), "part-1.csv", "x"), (1, t(1), "part-2.csv", "y"), (1, t(1), "part-2.csv", "y")],
                               "id bigint, updated_on timestamp_ntz, source_file string, v string")
    rows = versions.latest_versions(df).collect()
    assert len(rows) == 1 and rows[0].v == "y"


def test_one_pass_merge_equals_two_steps(spark, sf_small):
    raw = reports.incident_reports(spark, sf_small)
    revs = reports.incident_revisions(spark, sf_small)
    two = versions.upsert_revisions(versions.latest_versions(raw), revs)
    one = versions.upsert_export(raw, revs)
    assert sorted(one.collect()) == sorted(two.collect())


def test_revision_conflicts_match_reference_sql(spark, sf_mid):
    assert_same(reports.revision_conflicts(spark, sf_mid), versions.REVISION_CONFLICTS_SQL, sf_mid)


@pytest.mark.parametrize("name,sql", [("incident_history", versions.INCIDENT_HISTORY_SQL), ("month_end_totals", versions.MONTH_END_TOTALS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, sf_mid, folder, name, sql):
    base = os.path.join(os.path.dirname(sf_mid), folder)
    if os.path.exists(base):
        assert_same(getattr(reports, name)(spark, base), sql, base)


def test_live_last_versions_are_the_merged_table(spark, sf_small):
    history = reports.incident_history(spark, sf_small).where("valid_to IS NULL AND NOT is_deleted")
    columns = ["id", "primary_type", "location_description", "arrest", "domestic"]
    merged = reports.upsert_revisions(spark, sf_small)
    assert sorted(history.select("valid_from", *columns).collect()) == sorted(merged.select("updated_on", *columns).collect())


def _export(spark, rows):
    """Made-up export rows for the tests: (id, updated_on, source_file, primary_type)."""
    full = [(r[0], r[1], r[2], None, None, r[3], *[None] * 9) for r in rows]
    return spark.createDataFrame(full, "id bigint, updated_on timestamp_ntz, source_file string, case_number string, date_text string, "
                                 "primary_type string, location_description string, arrest boolean, domestic boolean, beat int, "
                                 "district int, year int, latitude double, longitude double, location string")


def test_second_night_with_tied_export_rows_equals_a_merge_from_scratch(spark, scratch):
    revs = _rev(spark, [(10, 2, "UPDATE", t(9), t(5), "R"), (11, 2, "DELETE", t(9), t(7), None)])
    first = _export(spark, [(1, t(3), "part-1", "Z"), (2, t(5), "part-9", "E"), (3, t(1), "part-1", None)])
    second = first.union(_export(spark, [(1, t(3), "part-2", "A"), (3, t(1), "part-1", "B"), (2, t(7), "part-9", "F")]))
    nights, scratch_table = merge.MergedTable(spark, f"{scratch}/nights"), merge.MergedTable(spark, f"{scratch}/once")
    nights.run(versions.latest_versions(first), revs.limit(0))
    version = nights.run(versions.latest_versions(second), revs)
    scratch_table.run(versions.latest_versions(second), revs)
    got = sorted(nights.current().collect())
    assert got == sorted(scratch_table.current().collect())
    assert [(r.id, r.primary_type) for r in got] == [(1, "A"), (3, "B")]
    assert nights.run(versions.latest_versions(first), revs) == version


def test_history_of_one_record_over_many_partitions(spark):
    many = [(i, 7, "UPDATE", t(1), t(1) + dt.timedelta(hours=i), f"C{i}") for i in range(500)]
    rows = versions.incident_history(_export(spark, [(8, t(2), "part-1", "A")]), _rev(spark, many)).collect()
    mine = sorted((r for r in rows if r.id == 7), key=lambda r: r.valid_from)
    assert [r.valid_to for r in mine] == [r.valid_from for r in mine[1:]] + [None]
    assert [r.valid_to for r in rows if r.id == 8] == [None] and len(rows) == 501

import pytest

from blotter.plans import reports
from blotter.sources import export_csv

from .oracle import assert_same

CASES = [
    ("export_file_inventory", export_csv.EXPORT_FILE_INVENTORY_SQL),
    ("csv_scan", export_csv.CSV_SCAN_SQL),
    ("union_csv_directory", export_csv.UNION_CSV_DIRECTORY_SQL),
    ("validated_export_rows", export_csv.VALIDATED_EXPORT_INGEST_SQL),
    ("export_quarantine_summary", export_csv.EXPORT_QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_reads_each_file_by_its_own_header(spark):
    # made-up export lines for the test
    lines = _lines(spark, {
        "a.csv": ["﻿ID,Latitude,Domestic\r", '1,41.5,TRUE\r', '', "ID,Latitude,Domestic", '2,"41.25",false'],
        "b.csv": ["Domestic,ID,Location,Latitude", 'true,3,"(41.1, -87.2)",', 'x,4,"say ""hi"", ok",42.0,extra'],
        "notes.txt": ["not,a,csv"],
    })
    got = {(r.file_name, r.line_no): r for r in export_csv.csv_scan(lines).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 5), ("b.csv", 2), ("b.csv", 3)}
    assert (got["a.csv", 2].id, got["a.csv", 2].latitude, got["a.csv", 2].domestic) == (1, 41.5, True)
    assert (got["a.csv", 5].latitude, got["a.csv", 5].domestic) == (41.25, False)
    assert (got["b.csv", 2].id, got["b.csv", 2].location, got["b.csv", 2].latitude) == (3, "(41.1, -87.2)", None)
    assert got["b.csv", 3].location == 'say "hi", ok' and got["b.csv", 3].domestic is None
    inv = {r.file_name: r for r in export_csv.export_file_inventory(lines).collect()}
    assert inv["a.csv"].has_bom and inv["a.csv"].has_crlf and inv["a.csv"].n_data_lines == 2
    assert inv["a.csv"].header_columns == ["ID", "Latitude", "Domestic"]
    assert inv["notes.txt"].header_columns is None and inv["notes.txt"].n_data_lines == 0


def test_validation_reasons_in_order(spark):
    # made-up export lines for the test, each broken in one way on purpose
    header = "ID,Date,Arrest,Domestic"
    lines = _lines(spark, {"x.csv": [
        header,
        "1,01/02/2020 12:00:00 AM,true,FALSE",
        "2,01/02/2020 12:00:00 AM,true",
        "A3,01/02/2020 12:00:00 AM,true,false",
        "4,1/2/2020 12:00:00 AM,true,false",
        "5,02/30/2020 01:00:00 AM,yes,false",
        "6,01/02/2020 01:00:00 PM,true,maybe",
    ]})
    validated = export_csv.validate_lines(lines)
    reasons = {r.line_no: r.reason for r in validated.collect()}
    assert reasons == {2: None, 3: "field_count", 4: "bad_id", 5: "bad_date", 6: "bad_date", 7: "bad_flag"}
    valid = export_csv.valid_rows(validated).collect()
    assert len(valid) == 1 and str(valid[0].occurred_at) == "2020-01-02 00:00:00"
    n_bad = sum(r.n_lines for r in export_csv.quarantine_summary(validated).collect())
    assert n_bad + len(valid) == 6

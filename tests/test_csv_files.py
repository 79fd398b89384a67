import os

import datetime as dt

from blotter.plans.cleaning_job import clean_export_files, cleaning_job
from blotter.operators import cleaning
from blotter.sources import csv_files, tables


def test_folder_read_aligns_columns_by_header(spark, scratch):
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    # made-up export files for the test: two layouts, one with a byte-order mark
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("﻿Latitude,Longitude,Domestic\n41.5,-87.1,true\n41.6,-87.2,false\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("Domestic,Latitude\ntrue,42.0\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a csv\n")
    df = csv_files.read_csv_folder(spark, folder)
    got = sorted((r["Latitude"], r["Longitude"], r["Domestic"]) for r in df.collect())
    assert got == [("41.5", "-87.1", "true"), ("41.6", "-87.2", "false"), ("42.0", None, "true")]


def test_cleaning_job_round_trip(spark, sf_small, scratch):
    raw = tables.incident_reports(spark, sf_small)
    stored = cleaning_job(spark, raw, scratch)
    expected = cleaning.clean_incidents(raw)
    assert stored.schema == expected.schema
    assert sorted(stored.collect()) == sorted(expected.collect())
    shape = {r.stage: r.n_rows for r in spark.read.parquet(f"{scratch}/profile/table_shape").collect()}
    assert shape["complete"] == expected.count()
    cleaning_job(spark, raw, scratch)
    assert csv_files.read_csv(spark, f"{scratch}/cleaned", expected.schema).count() == expected.count()


def test_csv_keeps_every_value(spark, scratch):
    # made-up values that plain CSV would change
    texts = ['a "quoted", part', "two\nlines", " spaces ", "", "back\\slash", 'ends in \\"', "é", None, "\\N", "\\\\N", "\\\\\\N\n", "N"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").selectExpr(
        "id", "text", "timestamp_ntz'2020-01-02 03:04:05.123456' AS at", "0.1D + id AS x")
    csv_files.write_csv(df, f"{scratch}/exact")
    assert sorted(csv_files.read_csv(spark, f"{scratch}/exact", df.schema).collect()) == sorted(df.collect())


def test_export_files_are_cleaned_by_their_own_headers(spark, scratch):
    # made-up export files for the test: one with all columns, one without times of change, both with odd lines
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    header = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,"
              "Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location").split(",")
    row = ("7,,01/02/2020 03:04:05 PM,012XX A ST,0110,NON - CRIMINAL,\"a \"\"b\"\", c\",\\N,TRUE,false,0111,1,,,,,,2020,"
           "01/03/2020 12:00:00 AM,41.5,-87.25,\"(41.5, -87.25)\"")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("\r\n".join(["\ufeff" + ",".join(header), row, "", ",".join(header), row.replace("7,", "x,", 1), row.replace("41.5,", ",", 1), row]))
    short = [h for h in reversed(header) if h != "Updated On"]
    values = {"ID": "8", "Date": "bad", "Block": "é", "IUCR": "1", "Primary Type": "T", "Description": "d", "Location Description": "p",
              "Arrest": "false", "Domestic": "true", "Beat": "2", "District": "3", "Year": "2021", "Latitude": "1", "Longitude": "2", "Location": "l"}
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(",".join(short) + "\n" + ",".join(values.get(h, "") for h in short) + "\n")
    with open(os.path.join(folder, "manifest.txt"), "w") as f:
        f.write("not a csv\n")
    first = ("01/02/2020 03:04:05 PM", "012XX A ST", "0110", "NON-CRIMINAL", 'a "b", c', "\\N", True, False, "111", "1", 2020,
             dt.datetime(2020, 1, 3), 41.5, -87.25, "(41.5, -87.25)", "a.csv")
    second = ("bad", "é", "1", "T", "d", "p", False, True, "2", "3", 2021, None, 1.0, 2.0, "l", "b.csv")
    for _ in range(2):
        assert sorted(map(tuple, clean_export_files(spark, folder, f"{scratch}/out").collect())) == [first, first, second]
    counts = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/profile/row_counts").collect()}
    assert counts == {("a.csv", 4, 2), ("b.csv", 1, 1)}

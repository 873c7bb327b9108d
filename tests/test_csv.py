"""Strict CSV intake on small made-up files."""

import os
import tempfile
from datetime import datetime

import pytest

from dailygrid.plans import intake
from dailygrid.plans.intake import csv_report_job, drop_errors, drop_verdicts, load_tables, read_loaded
from dailygrid.plans.publish import published_versions, read_published
from dailygrid.schemas import SALES_COLUMNS
from dailygrid.sources import csv
from dailygrid.sources.csv import read_csv_by_header, read_products_csv, read_sales_csv
from dailygrid.streaming.intake import stream_drop_verdicts, streamed_verdicts
from tests.helpers import rows_of

SALES_HEADER = "sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc,channel\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="dailygrid-csv-")


def test_columns_bound_by_header_in_any_order(spark, folder):
    # Made-up sales: the second file lists its columns in another order.
    write(folder, "a.csv", SALES_HEADER + "7,O-1,3,2025-01-05,2025-01-05T10:00:00Z,web\n")
    write(
        folder,
        "b.csv",
        "channel,insert_timestamp_utc,orderdate_utc,sales,order_id,sku_id\n"
        "app,2025-01-06T10:00:00,2025-01-06,4,O-2 ,+8\n",
    )
    rows = sorted(rows_of(read_csv_by_header(spark, folder, SALES_COLUMNS)))
    assert rows == [
        ("a.csv", "7", "O-1", "3", "2025-01-05", "2025-01-05T10:00:00Z"),
        ("b.csv", "+8", "O-2 ", "4", "2025-01-06", "2025-01-06T10:00:00"),
    ]
    typed = sorted(rows_of(read_sales_csv(spark, folder)))
    assert typed[1][:2] == (8, "O-2 ")


def test_quoted_text_survives(spark, folder):
    # Made-up product descriptions with a comma, doubled quotes, a newline and padding.
    write(
        folder,
        "p.csv",
        'sku_description,sku_id,price,insert_timestamp_utc,category\n'
        '"Mug, ""big""\nblue",007,12.00,2025-01-01T00:00:00+01:00,home\n'
        '  padded  ,8,3,,toys\n'
        ',9,1e1,2025-01-01T00:00:00.5Z,\n',
    )
    rows = sorted(rows_of(read_products_csv(spark, folder)))
    assert rows == [
        (7, 'Mug, "big"\nblue', 12.0, datetime(2024, 12, 31, 23, 0)),
        (8, "  padded  ", 3.0, None),
        (9, "", 10.0, datetime(2025, 1, 1, 0, 0, 0, 500000)),
    ]


def test_missing_columns_and_files_are_named(spark, folder):
    write(folder, "short.csv", "sku_id,sales\n1,2\n")
    with pytest.raises(ValueError, match=r"short\.csv: missing columns order_id, orderdate_utc, insert_timestamp_utc"):
        read_csv_by_header(spark, folder, SALES_COLUMNS)
    with pytest.raises(FileNotFoundError):
        read_csv_by_header(spark, os.path.join(folder, "absent.csv"), SALES_COLUMNS)


def test_bad_value_fails_read_naming_file_field_and_value(spark, folder):
    write(folder, "bad.csv", SALES_HEADER + "7,O-1,3,2025-01-05,,web\n7,O-1,1_000,2024-12-01,,web\n")
    with pytest.raises(ValueError, match=r"bad\.csv: field sales has invalid value '1_000'"):
        read_sales_csv(spark, folder)


def test_verdicts_errors_and_loading_each_file_once(spark, folder):
    good = write(folder + "/in", "good.csv", SALES_HEADER + "7,O-1,3,2025-01-05,,web\n7,O-1,3,2025-01-05,,web\n")
    write(folder + "/in", "bad.csv", SALES_HEADER + "abc,O-1,3,2025/01/05,yesterday,web\n1,O-2,2,2025-01-05,,web\n")
    write(folder + "/in", "empty.csv", "")
    drop = {"sales": folder + "/in"}
    verdicts = {r["source_file"]: tuple(r)[1:] for r in drop_verdicts(spark, drop).collect()}
    assert verdicts == {
        "good.csv": ("sales", 2, 0, True),
        "bad.csv": ("sales", 2, 3, False),
        "empty.csv": ("sales", 0, 5, False),
    }
    errors = sorted(rows_of(drop_errors(spark, drop)))
    assert errors == [
        ("bad.csv", "insert_timestamp_utc", "yesterday", 1),
        ("bad.csv", "orderdate_utc", "2025/01/05", 1),
        ("bad.csv", "sku_id", "abc", 1),
    ]
    tables = load_tables(spark, drop, folder + "/stored")
    load_tables(spark, drop, folder + "/stored")
    loaded = rows_of(read_loaded(spark, tables["sales"], "sales"))
    assert len(loaded) == 2 and good


def test_quoted_header_names_spaces_in_paths_and_equal_names(spark, tmp_path):
    # File contents made up for the test; the second one has a bad quantity that ends in a newline.
    head = '"channel, shop",sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc\n'
    good, bad = tmp_path / "day 1+2", tmp_path / "other"
    for folder, sales in ((good, "7"), (bad, '"7\n"')):
        folder.mkdir()
        (folder / "a b.csv").write_text(f"{head}web,5,ORD-1,{sales},2025-01-02,2025-01-03T00:00:00Z\n")
    paths = [str(good), str(bad)]
    rows = csv.read_sales_csv(spark, str(good)).collect()
    assert [(r.sku_id, r.order_id, r.sales) for r in rows] == [(5, "ORD-1", 7)]
    verdicts = csv.file_verdicts(spark, paths, "sales", with_path=True).collect()
    assert sorted((r.file_path.split("/")[-2], r.records, r.accepted) for r in verdicts) == [("day 1+2", 1, True), ("other", 1, False)]
    tables = intake.load_tables(spark, {"sales": paths}, str(tmp_path / "loaded"))
    assert intake.read_loaded(spark, tables["sales"], "sales").count() == 1
    (bad / "a b.csv").write_text(f"{head}web,6,ORD-2,1,2025-01-02,\n")
    intake.load_tables(spark, {"sales": paths}, str(tmp_path / "loaded"))
    assert intake.read_loaded(spark, tables["sales"], "sales").count() == 2
    none = intake.load_tables(spark, {"product": []}, str(tmp_path / "none"))
    assert intake.read_loaded(spark, none["product"], "product").count() == 0


def test_csv_report_is_published_and_survives_a_bad_drop(spark, folder):
    # Made-up drops: product 10 sells 3 units on the first day, after a correction; product 2 doesn't sell.
    products = write(folder, "p.csv", "sku_id,sku_description,price,insert_timestamp_utc\n2,Cup,1.5,\n10,Mug,2.5,\n")
    sales = write(
        folder,
        "s.csv",
        SALES_HEADER
        + "10,O-1,9,2025-01-01,2025-01-01T10:00:00Z,web\n10,O-1,1,2025-01-01,2025-01-02T10:00:00Z,web\n"
        + "10,O-2,2,2025-01-01,2025-01-01T10:00:00Z,web\n10,O-3,5,2025-01-03,2025-01-03T10:00:00Z,web\n",
    )
    root, first, second = folder + "/report", datetime(2025, 1, 1).date(), datetime(2025, 1, 2).date()
    expected = [("10", first, 2.5, 3, 7.5), ("10", second, 2.5, 0, 0.0), ("2", first, 1.5, 0, 0.0), ("2", second, 1.5, 0, 0.0)]
    assert csv_report_job(spark, products, sales, root, first, second) == 4
    assert sorted(r[:5] for r in rows_of(read_published(spark, root))) == expected
    bad = write(folder, "late.csv", SALES_HEADER + "10,O-4,1.0,2025-01-01,,web\n")
    with pytest.raises(ValueError, match="late.csv: field sales"):
        csv_report_job(spark, products, [sales, bad], root, first, second)
    assert sorted(r[:5] for r in rows_of(read_published(spark, root))) == expected


def test_files_without_newlines_in_fields_can_be_split(spark, folder):
    lines = "".join(f"{i},O-{i},1,2025-01-05,,web\n" for i in range(2000))
    path = write(folder, "long.csv", SALES_HEADER + lines)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_sales_csv(spark, path, multi_line=False)
        assert rows.rdd.getNumPartitions() > 1
        assert sorted(r.sku_id for r in rows.collect()) == list(range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_jobs_split_a_large_file(spark, folder):
    # Made-up sales of one product; the file is far larger than a part of it that a task reads.
    products = write(folder, "p.csv", "sku_id,sku_description,price,insert_timestamp_utc\n7,Cup,2.0,\n")
    lines = "".join(f"7,O-{i},1,2025-01-05,,web\n" for i in range(3000))
    sales = write(folder, "long.csv", SALES_HEADER + lines)
    drop, usual = {"product": products, "sales": sales}, spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert intake.accepted_records(spark, sales, "sales").rdd.getNumPartitions() == 1
        assert intake.accepted_records(spark, sales, "sales", ("product",)).rdd.getNumPartitions() > 3
        day = datetime(2025, 1, 5).date()
        assert rows_of(intake.accepted_revenue(spark, drop, day, day, ("product",))) == [("7", day, 2.0, 3000, 6000.0)]
        assert csv_report_job(spark, products, sales, folder + "/report", day, day, multi_line=("product",)) == 1
        tables = load_tables(spark, drop, folder + "/stored", ("product",))
        assert read_loaded(spark, tables["sales"], "sales").count() == 3000
        assert {r.records for r in drop_verdicts(spark, drop, multi_line=()).collect()} == {1, 3000}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_quarantine_keeps_files_of_the_same_name_apart(spark, folder):
    # Made-up drops: three rejected files called s.csv, one of them without required columns.
    for name, text in (("a", SALES_HEADER + "x,O-1,1,2025-01-05,,web\n"), ("b", SALES_HEADER + "7,O-1,y,2025-01-05,,web\n"), ("c", "sku_id\n1\n")):
        write(f"{folder}/{name}", "s.csv", text)
    drop = {"sales": [f"{folder}/{n}" for n in "abc"], "product": f"{folder}/c"}
    found = intake.quarantine(spark, drop, folder + "/refused").collect()
    assert sorted((r.file_path.split("/")[-2], r.kind, r.bad_values, str(r.field), str(r.value)) for r in found) == [
        ("a", "sales", 1, "sku_id", "x"),
        ("b", "sales", 1, "sales", "y"),
        ("c", "product", 3, "None", "None"),
        ("c", "sales", 4, "None", "None"),
    ]


def test_streamed_verdicts_cover_empty_files_once(spark, folder):
    landing = folder + "/landing"
    write(landing, "good.csv", SALES_HEADER + "7,O-1,3,2025-01-05,,web\n")
    write(landing, "empty.csv", "")
    for _ in range(2):
        stream_drop_verdicts(spark, landing, "sales", folder + "/out")
        found = {r.source_file: r.accepted for r in streamed_verdicts(spark, folder + "/out").collect()}
        assert found == {"good.csv": True, "empty.csv": False}
    assert streamed_verdicts(spark, folder + "/out").count() == 2


def test_many_small_drops_share_a_batch_and_are_judged_once(spark, folder):
    landing, out = folder + "/landing", folder + "/out"
    for n in range(12):  # Made-up drops; every third one has a bad quantity.
        write(landing, f"{n}.csv", SALES_HEADER + f"7,O-{n},{'x' if n % 3 == 0 else n},2025-01-05,,web\n")
    stream_drop_verdicts(spark, landing, "sales", out)
    assert len(published_versions(spark, out + "/verdicts")) == 1
    # As if the run had been stopped before its batch was committed.
    for name in ("0", ".0.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    write(landing, "late.csv", SALES_HEADER + "7,O-1,1,2025-01-05,,web\n")
    stream_drop_verdicts(spark, landing, "sales", out)
    found = sorted((r.source_file, r.accepted) for r in streamed_verdicts(spark, out).collect())
    assert found == sorted([(f"{n}.csv", n % 3 > 0) for n in range(12)] + [("late.csv", True)])
    refused = spark.read.parquet(*[f"{out}/quarantine/{v}" for v in published_versions(spark, out + "/quarantine")])
    assert sorted(r.source_file for r in refused.collect()) == ["0.csv", "3.csv", "6.csv", "9.csv"]

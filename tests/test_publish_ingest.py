"""Single-file CSV publishing and exactly-once streaming ingestion on files the tests write."""

from __future__ import annotations

import os
import uuid

from tablewarden.schemas import CUSTOMERS
from tablewarden.sinks.csv_files import publish_csv, read_published
from tablewarden.streaming.ingest import BronzeTarget, ingest_available, refused_files

# Names made up for the tests, with the awkward characters real names carry.
ODD_NAMES = [
    (1, " Anna", "Smith "),
    (2, "O'Neil", 'Quote "Q" Jones'),
    (3, "Comma, Inc", "Zoë Ångström"),
    (4, "", None),
    (5, None, ""),
    (None, "Line\nBreak", "x" * 5000),
    (1, " Anna", "Smith "),
]


def test_publish_round_trip_is_exact(spark, scratch_dir):
    df = spark.createDataFrame(ODD_NAMES, CUSTOMERS)
    folder = os.path.join(scratch_dir, "customers")
    first = publish_csv(df, folder, "clean")
    assert first.endswith(".csv") and os.path.isfile(first)
    assert sorted(os.listdir(folder)) == [os.path.basename(first)]
    with open(first, encoding="utf-8") as handle:
        assert handle.readline().rstrip("\n") == "customer_id,first_name,last_name"
    back = read_published(spark, first, CUSTOMERS).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(ODD_NAMES, key=repr)
    second = publish_csv(df, folder, "clean")
    assert sorted(os.listdir(folder)) == sorted([os.path.basename(first), os.path.basename(second)])


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_ingest_exactly_once_with_refused_files(spark, scratch_dir):
    # Landing files and customer names made up for this test.
    landing = os.path.join(scratch_dir, "landing", "customers")
    _write(os.path.join(landing, "a.csv"), ["customer_id,first_name,last_name", "1,Ann,Lee", '2,"Smith, Jr","O""Hara"', ""])
    _write(os.path.join(landing, "b.csv"), ["CUSTOMER_ID, First_Name ,last_name", "3, Bo ,Yu", "abc,,", "4,Only"])
    _write(os.path.join(landing, "bad.csv"), ["last_name,first_name,customer_id", "Lee,Ann,5"])
    _write(os.path.join(landing, "clean_x", "part-0.csv"), ["customer_id,first_name,last_name", "9,Hidden,Row"])
    target = BronzeTarget.under(os.path.join(scratch_dir, "bronze"), "customers", f"bronze_customers_{uuid.uuid4().hex[:8]}")

    rows = sorted(map(tuple, ingest_available(spark, landing, target).collect()), key=repr)
    expected = sorted(
        [(1, "Ann", "Lee"), (2, "Smith, Jr", 'O"Hara'), (3, " Bo ", "Yu"), (None, None, None), (4, "Only", None)],
        key=repr,
    )
    assert rows == expected
    assert [r.file_path.rsplit("/", 1)[-1] for r in refused_files(spark, target).collect()] == ["bad.csv"]

    assert sorted(map(tuple, ingest_available(spark, landing, target).collect()), key=repr) == expected

    _write(os.path.join(landing, "c.csv"), ["customer_id,first_name,last_name", "6,New,Row", "6,New,Row"])
    after = sorted(map(tuple, ingest_available(spark, landing, target).collect()), key=repr)
    assert after == sorted(expected + [(6, "New", "Row"), (6, "New", "Row")], key=repr)

    table = spark.catalog.getTable(target.table_name)
    assert table.description and "customers" in table.description
    comments = {c.name: c.description for c in spark.catalog.listColumns(target.table_name)}
    assert comments == {f.name: f.metadata["comment"] for f in CUSTOMERS.fields}


def test_restart_from_checkpoint_adds_nothing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing", "orders")
    for i in range(4):
        _write(
            os.path.join(landing, f"f{i}.csv"),
            ["order_id,customer_id,order_date,order_status", f"{i},1,2026-02-0{i + 1} 10:00:00,NEW", f"{i}b,1,13/31/2026,NEW"],
        )
    name = f"bronze_orders_{uuid.uuid4().hex[:8]}"
    target = BronzeTarget.under(os.path.join(scratch_dir, "bronze"), "orders", name)
    from tablewarden.streaming.ingest import start_ingest

    first = start_ingest(spark, landing, target, available_now=True, max_files_per_trigger=1)
    first.awaitTermination()
    again = BronzeTarget.under(os.path.join(scratch_dir, "bronze"), "orders", name)
    rows = ingest_available(spark, landing, again).collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.order_id is None and r.order_date is None) == 4
    dates = sorted(r.order_date.replace(tzinfo=None).isoformat() for r in rows if r.order_date is not None)
    assert dates == [f"2026-02-0{i + 1}T10:00:00" for i in range(4)]


def test_publish_many_files_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ODD_NAMES * 20, CUSTOMERS).repartition(4)
    folder = os.path.join(scratch_dir, "many")
    paths = publish_csv(df, folder, "clean", single_file=False)
    assert len(paths) >= 2 and sorted(os.listdir(folder)) == sorted(os.path.basename(p) for p in paths)
    back = read_published(spark, paths, CUSTOMERS).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(ODD_NAMES * 20, key=repr)


def test_publish_without_checksum_files(spark, scratch_dir):
    """Cluster file systems keep no checksum file beside a file."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    conf.setBoolean("fs.file.impl.disable.cache", True)
    try:
        path = publish_csv(spark.range(3).selectExpr("id"), scratch_dir, "ids")
    finally:
        conf.unset("fs.file.impl")
        conf.unset("fs.file.impl.disable.cache")
    assert os.listdir(scratch_dir) == [os.path.basename(path)]

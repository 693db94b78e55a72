"""Recovery of refused landing files, from the refused file to the rows that the next ingestion adds."""

from __future__ import annotations

import os
import uuid

import pytest

from tablewarden.operators.recovery import publish_recovered, recovered_rows, refused_files
from tablewarden.streaming.ingest import BronzeTarget, ingest_available

# Landing files and customer names made up for this test.
FILES = {
    "landing/customers/good.csv": ["customer_id,first_name,last_name", "1,Ann,Lee"],
    "landing/customers/turned.csv": [
        "last_name, Customer_ID ,first_name",
        'Lee,5,"Ann ""A"", Jr"',
        "  ",
        "Lee,5",
        "Yu, 6 , Bo ,surplus",
        ",,",
        "Yu,abc,Bo",
        "Yu,abc,Bo",
    ],
    "landing/customers/empty.csv": ["first_name,last_name,customer_id"],
    "landing/customers/short.csv": ["customer_id,first_name", "7,Eve"],
    "landing/customers/twice.csv": ["customer_id,first_name,last_name,last_name", "8,Eve,Po,Po"],
    "landing/customers/deep/turned.csv": ["last_name,customer_id,first_name", "Po,9,Eve"],
    "landing/suppliers/other.csv": ["name,id", "x,1"],
}
FIELDS = [["5", 'Ann "A", Jr', "Lee"], ["5", None, "Lee"], [" 6 ", " Bo ", "Yu"], [None, None, None], ["abc", "Bo", "Yu"], ["abc", "Bo", "Yu"]]


@pytest.fixture()
def lines(spark):
    rows = [(path, i + 1, line) for path, text in FILES.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string").repartition(3)


def test_rows_of_reordered_files_only(lines):
    got = sorted(recovered_rows(lines).collect(), key=lambda row: row.line_no)
    assert {row.file_path for row in got} == {"landing/customers/turned.csv"}
    assert [row.line_no for row in got] == [2, 4, 5, 6, 7, 8] and [row.fields for row in got] == FIELDS


def test_report_says_what_is_wrong(lines):
    got = {row.file_path.split("/", 1)[1]: (row.missing, row.unknown, row.recoverable) for row in refused_files(lines).collect()}
    assert got == {
        "customers/turned.csv": ([], [], True),
        "customers/empty.csv": ([], [], True),
        "customers/short.csv": (["last_name"], [], False),
        "customers/twice.csv": ([], ["last_name"], False),
        "suppliers/other.csv": ([], ["name", "id"], False),
    }


def test_next_ingestion_loads_each_row_once(spark, lines, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    for path, text in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, path)), exist_ok=True)
        with open(os.path.join(scratch_dir, path), "w", encoding="utf-8") as handle:
            handle.write("\n".join(text) + "\n")
    target = BronzeTarget.under(os.path.join(scratch_dir, "bronze"), "customers", f"bronze_customers_{uuid.uuid4().hex[:8]}")
    assert ingest_available(spark, f"{folder}/customers", target).count() == 1

    before = set(os.listdir(f"{folder}/customers"))
    published = publish_recovered(lines, folder)
    assert len(published) == 2 and publish_recovered(lines, folder) == []
    new = {name for name in os.listdir(f"{folder}/customers") if not name.startswith(".")} - before
    assert new == {os.path.basename(path) for path in published}
    assert sorted(os.listdir(folder)) == ["customers", "suppliers"]

    rows = sorted(map(tuple, ingest_available(spark, f"{folder}/customers", target).collect()), key=repr)
    expected = [(1, "Ann", "Lee"), (5, 'Ann "A", Jr', "Lee"), (5, None, "Lee"), (6, " Bo ", "Yu"), (None, None, None)]
    assert rows == sorted([*expected, (None, "Bo", "Yu"), (None, "Bo", "Yu")], key=repr)


def test_a_long_file_keeps_its_order(spark, scratch_dir):
    rows = [("landing/orders/a.csv", 1, "customer_id,order_id,order_date,order_status")]
    rows += [("landing/orders/a.csv", i, f"1,{i},,NEW") for i in range(2, 5000)]
    (path,) = publish_recovered(spark.createDataFrame(rows, "file_path string, line_no long, line string").repartition(7), scratch_dir)
    with open(path, encoding="utf-8") as handle:
        text = handle.read().splitlines()
    assert text == ["order_id,customer_id,order_date,order_status", *[f'"{i}","1",,"NEW"' for i in range(2, 5000)]]

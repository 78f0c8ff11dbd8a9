"""Quoted text that several tasks read."""

import csv
import os

import pytest

from cleanlens.plans import orders
from cleanlens.sources.quoted import quoted_records, read_quoted_text


def write(folder, rows, name="lines.tsv", end="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter="\t", lineterminator=end).writerows(rows)
    return path


@pytest.fixture()
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_that_span_parts_of_a_file(spark, scratch_dir, small_parts, end):
    # Made-up fields with separators, quotes and line breaks; some are longer than a whole part of the file.
    odd = ["plain", "", 'a "quoted" word', "tab\there", "two\nlines", "\n", '"', '""\n"', " spaces ", "é\r\nü", "x\n" * 900, "x" * 2000, "\\", "\\n"]
    rows = [[str(k), odd[k % len(odd)], odd[(k * 5 + 1) % len(odd)]] for k in range(300)]
    path = write(scratch_dir, [["id", "one", "two"], *rows], end=end)
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    found = sorted(((r["id"], r["one"], r["two"]) for r in read_quoted_text(spark, path).collect()), key=lambda r: int(r[0]))
    assert found == [tuple(value or None for value in row) for row in rows]


def test_each_file_of_a_folder_has_a_header(spark, scratch_dir):
    for k in range(3):
        write(scratch_dir, [["id", "text"], [k, f"a\n{k}"]] if k else [["id", "text"]], f"{k}.tsv")
    assert quoted_records(spark, scratch_dir).count() == 5
    assert sorted(tuple(r) for r in read_quoted_text(spark, scratch_dir).collect()) == [("1", "a\n1"), ("2", "a\n2")]


def test_order_lines_from_text(spark, scratch_dir):
    # Made-up order lines.
    rows = [["1", "2", " Izze ", '[a]"\t\n[a]', "$8.75 "], ["1", "1.0", "", "", "NaN"], ["2", "x", "Chips", "", "5d"]]
    path = write(scratch_dir, [["order_id", "quantity", "item_name", "choice_description", "item_price"], *rows])
    found = sorted((tuple(r) for r in orders.ingest_order_lines(spark, path).collect()), key=str)
    assert found == [(1, 1, None, None, None), (1, 2, " Izze ", '[a]"\t\n[a]', 8.75), (2, None, "Chips", None, None)]

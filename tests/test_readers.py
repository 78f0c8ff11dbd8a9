"""Text and monthly-file readers on small files that the tests write."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cleanlens.functions.scalars import parse_currency, parse_number
from cleanlens.plans.taxi_cleaning import clean_trips
from cleanlens.sources.files import read_csv_strings, read_monthly_files


def test_quoted_fields_keep_quotes_and_line_breaks(spark, scratch_dir):
    path = f"{scratch_dir}/lines.tsv"
    with open(path, "w") as file:
        file.write('order_id\titem\n1\t"6"" Sub, ""hot"""\n2\t"two\nlines"\n')
    rows = read_csv_strings(spark, path, sep="\t").collect()
    assert [tuple(r) for r in rows] == [("1", '6" Sub, "hot"'), ("2", "two\nlines")]


@pytest.mark.parametrize(
    "text, number",
    [("1.0", 1.0), ("-3", -3.0), ("1e3", 1000.0), (" .5 ", 0.5), ("NaN", None), ("Infinity", None), ("5d", None), ("1e999", None), ("", None), (None, None)],
)
def test_only_plain_numbers_are_numbers(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(parse_number("t"), parse_currency("t"), parse_number("t", "int")).first()
    assert row[0] == number and row[1] == number
    assert row[2] == (None if number is None else int(number))


def test_columns_spelled_two_ways_keep_their_nulls(spark, scratch_dir):
    when = datetime(2023, 1, 1, 8)
    spark.createDataFrame([(1, "N", when, None), (None, None, None, 2.0)], "VendorID long, Flag string, At timestamp_ntz, Airport_fee double").write.parquet(f"{scratch_dir}/m/2023-01.parquet")
    spark.createDataFrame([(None, "Y", when, None)], "vendorid long, flag string, at timestamp_ntz, airport_fee double").write.parquet(f"{scratch_dir}/m/2023-02.parquet")
    frame = read_monthly_files(spark, f"{scratch_dir}/m").frame
    rows = {tuple(r) for r in frame.toDF(*[c.lower() for c in frame.columns]).select("vendorid", "flag", "at", "airport_fee").collect()}
    assert rows == {(1, "N", when, 0.0), (None, None, None, 2.0), (None, "Y", when, 0.0)}


def test_many_payment_types_lose_no_trips(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet").limit(12_000)
    many = raw.withColumn("payment_type", F.when(F.rand(1) < 0.95, F.monotonically_increasing_id() + 1))
    many.write.parquet(f"{scratch_dir}/many")
    many = spark.read.parquet(f"{scratch_dir}/many")
    counts = set()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "2", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            counts.add(tuple(clean_trips(many).agg(F.count("*"), F.sum("passenger_count"), F.sum("payment_type")).first()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(counts) == 1 and counts.pop()[0] > 10_000

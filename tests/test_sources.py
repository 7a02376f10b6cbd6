import os

import pytest

from shoplens.functions.numeric import count_rate, pct
from shoplens.sources.export import csv_row_count, export_csv
from shoplens.sources.raw import read_feed, read_sample, source_inventory


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_files_of_a_folder_are_aligned_by_header(spark, scratch):
    _write(f"{scratch}/in/a.csv", "user_id,product_id,brand\n1,2,x\n")
    _write(f"{scratch}/in/b.csv", "product_id,user_id\n4,3\n")
    rows = read_feed(spark, f"{scratch}/in").select("user_id", "product_id", "brand").collect()
    assert sorted(map(tuple, rows)) == [("1", "2", "x"), ("3", "4", None)]


def test_parquet_files_may_lack_columns(spark, scratch):
    spark.range(1).selectExpr("id", "'x' AS brand").write.parquet(f"{scratch}/in.parquet")
    spark.range(1, 2).write.mode("append").parquet(f"{scratch}/in.parquet")
    assert sorted(map(tuple, read_feed(spark, f"{scratch}/in.parquet").select("id", "brand").collect())) == [(0, "x"), (1, None)]


def test_inventory_keeps_equal_names_apart(spark, scratch):
    _write(f"{scratch}/one/part-0.csv", "a\n1\n")
    _write(f"{scratch}/two/part-0.csv", "a\n1\n2\n3\n")
    rows = source_inventory(spark, [f"{scratch}/one", f"{scratch}/two"]).collect()
    assert sorted(map(tuple, rows)) == [("part-0.csv", 4, 1), ("part-0.csv", 8, 3)]


def test_exported_text_is_unchanged(spark, scratch):
    import csv

    values = ["\tacme", 'say "hi"', "two\nlines", " padded "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, brand string")
    path = export_csv(spark, df, scratch, "table", [df.n])
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as f:
        assert [r["brand"] for r in csv.DictReader(f)] == values
    assert csv_row_count(spark, path, "table").first().rows == 4


def test_count_rates_round_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (0, 5), (1, 0), (None, 2), (2, 3)], "n long, d long")
    assert [r[0] for r in df.select(count_rate("n", "d")).collect()] == [1.01, 33.33, 0.0, None, None, 66.67]


def test_percentages_round_halves_away_from_zero(spark):
    rows = [(23.0, 4000.0), (-23.0, 4000.0), (23.0, -4000.0), (0.01, 0.03), (1.0, 0.0), (None, 1.0), (-1.0, 1.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [0.58, -0.58, -0.58, 33.33, None, None, -100.0]


def test_csv_values_may_hold_anything(spark, scratch):
    import csv

    rows = [["1", "two\nlines", "x"], ["2", 'a "b", c', "\ttab"], ["3", " padded ", "cr\r\nlf"], ["4", "", None]]
    _write(f"{scratch}/in/empty.csv", "")
    with open(f"{scratch}/in/a.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([["user_id", "brand", "user_session"], *rows])
    got = read_feed(spark, f"{scratch}/in").collect()
    assert sorted(map(tuple, got)) == [tuple(v or None for v in row) for row in rows]


def test_folder_without_csv_files_is_refused(spark, scratch):
    _write(f"{scratch}/in.csv/notes.txt", "")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_feed(spark, f"{scratch}/in.csv")


def test_sample_is_the_head_of_a_file_with_many_splits(spark, scratch):
    spark.range(50_000).coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{scratch}/in.parquet")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.parquet(f"{scratch}/in.parquet").rdd.getNumPartitions() > 1
        read_sample(spark, f"{scratch}/in.parquet", 30_000).write.parquet(f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.id for r in spark.read.parquet(f"{scratch}/out").orderBy("id").collect()] == list(range(30_000))

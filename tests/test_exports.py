import csv

from pyspark.sql import functions as F

from shoplens.sources.export import csv_row_count, export_csv


def test_single_ordered_csv_without_exponents(spark, scratch):
    df = spark.createDataFrame(
        [("b", 229957502.27, None), ("a", 0.5, 3), ("c", -0.0, 1), (None, 1e-2, 2)],
        "k string, money double, n bigint")
    path = export_csv(spark, df, scratch, "table", [F.col("money").desc_nulls_last(), F.col("k").asc_nulls_last()])
    assert path.endswith("/table.csv")
    with open(path.replace("file:", "")) as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["k", "money", "n"]
    assert [r[0] for r in rows[1:]] == ["b", "a", "", "c"]
    assert rows[1][1] == "229957502.27" and "E" not in "".join(r[1] for r in rows[1:])
    assert rows[1][2] == ""
    assert csv_row_count(spark, path, "table").first().rows == 4

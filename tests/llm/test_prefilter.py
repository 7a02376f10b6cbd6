from shoplens.llm import prefilter


def test_keeps_all_listed_and_drops_most_others(spark):
    df = spark.range(20000).selectExpr("IF(id % 1000 = 7, NULL, id) AS id", "'x' AS _other")
    listed = spark.range(0, 20000, 20).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    got = {r.id for r in prefilter.mostly_listed(df, "id", listed).collect()}
    wanted = {i for i in range(0, 20000, 20)}
    assert wanted <= got and len(got) < len(wanted) + 30 and None not in got
    assert prefilter.mostly_listed(df, "id", listed.limit(0)).count() == 0


def test_full_filter_keeps_everything(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "FILTER_BITS", 8)
    assert prefilter.mostly_listed(spark.range(500), "id", spark.range(400)).count() == 500

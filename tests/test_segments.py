import pytest
from pyspark.sql import functions as F

from shoplens.functions.segments import category_level, price_band_label, price_band_order, subcategory_keys
from shoplens.operators.stage import smartphone_scope


@pytest.mark.parametrize("code,levels,keys", [
    (None, [None, None, None, None], ("unknown", "unknown")),
    ("toys", ["toys", None, None, None], ("toys", "unspecified")),
    ("a.b.c.d.e", ["a", "b", "c", "d"], ("a", "b")),
    ("a..c", ["a", None, "c", None], ("a", "unspecified")),
    (".b", ["", "b", None, None], ("", "b")),
])
def test_category_levels_and_keys(spark, code, levels, keys):
    df = spark.createDataFrame([(code,)], "c string")
    k1, k2 = subcategory_keys(category_level("c", 1), category_level("c", 2))
    r = df.select(*[category_level("c", i).alias(f"l{i}") for i in range(1, 5)], k1.alias("k1"), k2.alias("k2")).first()
    assert [r.l1, r.l2, r.l3, r.l4] == levels
    assert (r.k1, r.k2) == keys


@pytest.mark.parametrize("price,order", [
    (None, 0), (-1.0, 0), (0.0, 0), (0.01, 1), (99.99, 1), (100.0, 2), (249.99, 2), (250.0, 3), (499.99, 3),
    (500.0, 4), (799.99, 4), (800.0, 5), (1199.99, 5), (1200.0, 6), (99999.0, 6),
])
def test_price_bands(spark, price, order):
    df = spark.createDataFrame([(price,)], "p double")
    r = df.select(price_band_order("p").alias("o")).select("o", price_band_label("o").alias("l")).first()
    labels = ["Non-positive / Unknown", "Under $100", "$100-$249", "$250-$499", "$500-$799", "$800-$1199", "$1200+"]
    assert r.o == order and r.l == labels[order]


@pytest.mark.parametrize("code,inside", [
    ("electronics.smartphone", True), ("electronics.smartphone.case", True), ("Electronics.Smartphone", False),
    ("electronics.smartphones", False), ("electronics", False), (None, False), ("electronics..smartphone", False),
])
def test_smartphone_scope(spark, code, inside):
    df = spark.createDataFrame([(code,)], "category_code string")
    assert df.filter(smartphone_scope()).count() == (1 if inside else 0)
    assert df.filter(~F.coalesce(smartphone_scope(), F.lit(False))).count() == (0 if inside else 1)


def test_slicer_selection(spark):
    from shoplens.operators.stage import slice_events
    from tests.rows import clean_rows

    events = clean_rows(spark, [
        dict(category_code="electronics.smartphone", brand="a", price=300.0),
        dict(category_code="electronics.smartphone", brand=None, price=300.0),
        dict(category_code="toys", brand="a", price=5.0),
        dict(category_code=None, brand="b", price=5.0),
    ])
    assert slice_events(events, category_l1="electronics", brand="a").count() == 1
    assert slice_events(events, brand="unknown").count() == 1
    assert slice_events(events, category_l2="unspecified").count() == 1
    assert slice_events(events, category_l1="unknown").count() == 1
    assert slice_events(events, price_band="$250-$499").count() == 2
    assert slice_events(events).count() == 4

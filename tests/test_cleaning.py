import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens.operators.clean import clean_events, rejected_events
from shoplens.sources.raw import read_raw_events
from tests.rows import raw_rows

OK_TIME = "2019-10-31 23:59:59 UTC"


def _one(spark, **overrides):
    base = dict(event_time=OK_TIME, event_type="view", product_id=1, category_id=2, category_code="a.b",
                brand="acme", price=1.0, user_id=3, user_session="s")
    base.update(overrides)
    row = tuple(base[k] for k in ("event_time", "event_type", "product_id", "category_id", "category_code",
                                  "brand", "price", "user_id", "user_session"))
    return clean_events(raw_rows(spark, [row])).collect()


def test_calendar_fields(spark):
    (r,) = _one(spark)
    assert r.event_ts == dt.datetime(2019, 10, 31, 23, 59, 59)
    assert (r.event_month, r.event_day, r.event_hour) == ("2019-10", "2019-10-31", 23)
    assert r.event_date == dt.date(2019, 10, 31)


@pytest.mark.parametrize("text", ["junk", "2019-02-30 00:00:00", "2019-10", "N/A", "", "1570000000",
                                  " 2019-10-01 00:00:00", "2019-10-01 00:00:00 UTC\n", "2019-10-01T00:00:00"])
def test_bad_times_are_dropped(spark, text):
    assert _one(spark, event_time=text) == []


@pytest.mark.parametrize("text,expected", [
    ("2019/10/05 10:00:00 UTC", dt.datetime(2019, 10, 5, 10)),
    ("2019-10-05 10:00:00", dt.datetime(2019, 10, 5, 10)),
])
def test_accepted_time_variants(spark, text, expected):
    (r,) = _one(spark, event_time=text)
    assert r.event_ts == expected


@pytest.mark.parametrize("field", ["event_time", "event_type", "user_id", "product_id"])
def test_required_fields(spark, field):
    assert _one(spark, **{field: None}) == []


def test_text_rules(spark):
    # A no-break space counts as a space separator; a tab does not.
    (r,) = _one(spark, event_type=" VIEW ", brand=" Acme ", category_code=" Electronics.Smartphone ",
                user_session="  s-1 ")
    assert (r.event_type, r.brand, r.category_code, r.user_session) == ("view", "acme", "Electronics.Smartphone", "s-1")
    (r,) = _one(spark, event_type="\tcart")
    assert r.event_type == "\tcart"
    (r,) = _one(spark, event_type="   ")
    assert r.event_type == ""


@pytest.mark.parametrize("field", ["brand", "category_code", "user_session"])
def test_blank_text_becomes_null(spark, field):
    (r,) = _one(spark, **{field: "   "})
    assert r[field] is None


def test_ids_and_prices_pass_unchanged(spark):
    (r,) = _one(spark, category_id=9007199254740993, price=-5.0)
    assert r.category_id == 9007199254740993 and r.price == -5.0
    assert _one(spark, price=None)[0].price is None
    assert _one(spark, price=0.0)[0].price == 0.0


def test_repeated_rows_are_kept(spark):
    row = (OK_TIME, "view", 1, 2, "a", "b", 1.0, 3, "s")
    assert clean_events(raw_rows(spark, [row, row])).count() == 2


def test_feeds_align_by_name(spark, scratch):
    main = spark.createDataFrame(
        [(OK_TIME, "view", 1, 2, "a.b", "Acme", 5.0, 7, "s1")],
        "event_time string, event_type string, product_id bigint, category_id bigint, category_code string, "
        "brand string, price double, user_id bigint, user_session string")
    second = spark.createDataFrame(
        [("s2", "cart", OK_TIME, 8, 1, 6.0, "a.c", 2, "resent")],
        "user_session string, event_type string, event_time string, user_id bigint, product_id bigint, "
        "price double, category_code string, category_id bigint, feed_note string")
    main.write.parquet(f"{scratch}/main.parquet")
    second.write.parquet(f"{scratch}/second.parquet")
    out = clean_events(read_raw_events(spark, [f"{scratch}/main.parquet", f"{scratch}/second.parquet"]))
    rows = {r.user_session: r for r in out.collect()}
    assert rows["s1"].brand == "acme" and rows["s2"].brand is None
    assert rows["s2"].event_type == "cart" and rows["s2"].price == 6.0 and rows["s2"].user_id == 8
    assert "feed_note" not in out.columns
    assert rows["s2"].source_file.startswith("part-")


def test_csv_with_bad_price_fails(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w") as f:
        f.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n")
        f.write(f'{OK_TIME},view,1,2,a,"x, y",abc,3,s\n')
    with pytest.raises(PySparkException):
        clean_events(read_raw_events(spark, [path])).collect()


def test_csv_feed_is_read_as_text_and_cast(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w") as f:
        f.write("event_type,event_time,product_id,user_id,price,brand\n")
        f.write(f'view,{OK_TIME},1,3,12.5,"Big ""B"""\n')
    (r,) = clean_events(read_raw_events(spark, [path])).collect()
    assert (r.product_id, r.user_id, r.price, r.brand, r.source_file) == (1, 3, 12.5, 'big "b"', "feed.csv")


def test_reject_reasons_in_order(spark):
    rows = [
        ("junk", None, None, 1, "a", "b", 1.0, None, "s"),
        (OK_TIME, None, None, 1, "a", "b", 1.0, None, "s"),
        (OK_TIME, "view", None, 1, "a", "b", 1.0, None, "s"),
        (OK_TIME, "view", None, 1, "a", "b", 1.0, 3, "s"),
        (OK_TIME, "view", 1, 1, "a", "b", 1.0, 3, "s"),
    ]
    got = [r.reason for r in rejected_events(raw_rows(spark, rows)).orderBy(F.col("reason")).collect()]
    assert sorted(got) == sorted(["bad_event_time", "missing_event_type", "missing_user_id", "missing_product_id"])

import pytest
from shoplens.session import small_tasks
from tests.rows import at

SETTINGS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
]


def test_small_tasks_bound_splits_and_put_settings_back(spark):
    before = [spark.conf.get(key, None) for key in SETTINGS]
    with pytest.raises(ZeroDivisionError), small_tasks(spark):
        assert [spark.conf.get(key) for key in SETTINGS] == ["16777216", "16777216", "20"]
        1 / 0
    assert [spark.conf.get(key, None) for key in SETTINGS] == before


@pytest.mark.parametrize("size, kept", [("1m", 1 << 20), ("64KB", 1 << 16), ("5", 5), ("7b", 7), ("1g", 16 << 20)])
def test_small_tasks_keep_smaller_bounds(spark, size, kept):
    spark.conf.set(SETTINGS[0], size)
    try:
        with small_tasks(spark):
            assert spark.conf.get(SETTINGS[0]) == str(kept)
        assert spark.conf.get(SETTINGS[0]) == size
    finally:
        spark.conf.unset(SETTINGS[0])

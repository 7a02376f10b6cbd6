import datetime as dt

from shoplens import cli


def test_prepare_and_marts_from_the_command_line(spark, scratch, data_root):
    import os

    folder = os.path.join(data_root, "sf0.001")
    raw = [os.path.join(folder, "shop_events.parquet"), os.path.join(folder, "event_redelivery.parquet")]
    assert cli.main(["prepare", "--raw", *raw, "--store", f"{scratch}/store"]) == 0
    assert cli.main(["marts", "--store", f"{scratch}/store", "--marts", f"{scratch}/marts"]) == 0
    assert cli.main(["export", "--marts", f"{scratch}/marts", "--out", f"{scratch}/exports"]) == 0
    assert os.path.exists(f"{scratch}/exports/monthly_kpis.csv")

import threading

import pytest

from tallyhouse.session import (
    SQL_DEFAULTS,
    map_concurrently,
    start_session,
    using_setting,
)

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_defaults_apply_only_to_unset_config_keys(spark):
    assert {name: spark.conf.get(name) for name in SQL_DEFAULTS} == SQL_DEFAULTS
    with using_setting(spark, TIME_ZONE_KEY, "Asia/Tokyo"):
        assert start_session().conf.get(TIME_ZONE_KEY) == "Asia/Tokyo"
    assert spark.conf.get(TIME_ZONE_KEY) == SQL_DEFAULTS[TIME_ZONE_KEY]


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action(key: str, value: int) -> tuple:
        barrier.wait()
        return value, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "sales")
    results = map_concurrently(spark, action, {"a": 1, "b": 2})
    assert results == {"a": (1, "sales"), "b": (2, "sales")}


def test_exception_is_raised_only_after_all_actions_finish(spark):
    results = []

    def action(key: str, num_rows: int) -> None:
        results.append(1 / spark.range(num_rows).count())

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, action, {"fails": 0, "succeeds": 2})
    assert results == [0.5]

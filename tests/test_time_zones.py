"""Results do not depend on session settings: the time zone (stored times carry none) or ANSI mode."""

from __future__ import annotations

import pytest

from cpikit.plans import feeds, store
from tests.conftest import assert_same_rows, data_dir

JOBS = [feeds.load_lag_histogram, store.price_store_month_summary, feeds.clean_feed_rows, feeds.load_price_store]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_session_time_zone(spark, job):
    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [tuple(r) for r in job(spark, d).collect()]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = [tuple(r) for r in job(spark, d).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(other, utc, job.__name__)


ANSI_JOBS = [feeds.clean_feed_rows, store.price_store_month_summary, feeds.price_row_rejects]


@pytest.mark.parametrize("job", ANSI_JOBS, ids=lambda j: j.__name__)
def test_same_result_without_ansi_mode(spark, job):
    from cpikit.plans import cpi

    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = [tuple(r) for r in job(spark, d).collect()]
        index_strict = [tuple(r) for r in cpi.cpi_monthly(spark, d).collect()]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = [tuple(r) for r in job(spark, d).collect()]
        index_lenient = [tuple(r) for r in cpi.cpi_monthly(spark, d).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert_same_rows(lenient, strict, job.__name__)
    assert_same_rows(index_lenient, index_strict, "cpi_monthly")

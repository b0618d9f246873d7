"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from hireflow.plans import runs
from tests.conftest import rows_of

RUNS = [runs.weekly_trend, runs.build_feed, runs.daily_activity, runs.time_to_apply, runs.posting_latency,
        runs.integration_report, runs.decode_applications, runs.complete_ab_tests]


@pytest.mark.parametrize("key,value", [("spark.sql.session.timeZone", "America/Los_Angeles"),
                                       ("spark.sql.ansi.enabled", "false")])
def test_results_ignore_session_settings(spark, sf, key, value):
    baseline = {run.__name__: rows_of(run(spark, sf)) for run in RUNS}
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        changed = {run.__name__: rows_of(run(spark, sf)) for run in RUNS}
    finally:
        spark.conf.set(key, before)
    assert changed == baseline

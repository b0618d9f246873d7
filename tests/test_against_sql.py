"""Standard runs compared with plain SQL over the same stored tables (DuckDB)."""

import duckdb
import pytest

from hireflow.plans import runs, runs_sql
from tests.conftest import normal, rows_of

TABLES = ("openings", "postings", "applicants", "campaigns", "commands", "opening_changes", "responses",
          "currencies", "staff", "views", "envelopes")

CASES = [
    (runs.load_table_open, runs_sql.LOAD_OPEN_OPENINGS_SQL),
    (runs.filter_applicants, runs_sql.COMPANY_APPLICANTS_SQL),
    (runs.application_kpis, runs_sql.APPLICATION_KPIS_SQL),
    (runs.time_to_apply, runs_sql.TIME_TO_APPLY_SQL),
    (runs.source_share, runs_sql.SOURCE_SHARE_SQL),
    (runs.weekly_trend, runs_sql.WEEKLY_TREND_SQL),
    (runs.top_jobs, runs_sql.TOP_JOBS_SQL),
    (runs.top_jobs_per_company, runs_sql.TOP_JOBS_PER_COMPANY_SQL),
    (runs.recent_applicants, runs_sql.RECENT_CHANNEL_APPLICANTS_SQL),
    (runs.integration_stats, runs_sql.INTEGRATION_STATS_SQL),
    (runs.integration_report, runs_sql.INTEGRATION_REPORT_SQL),
    (runs.duplicate_applicant_groups, runs_sql.DUPLICATE_APPLICANT_GROUPS_SQL),
    (runs.filter_postings, runs_sql.ERROR_POSTINGS_SQL),
    (runs.posting_health, runs_sql.POSTING_HEALTH_SQL),
    (runs.posting_latency, runs_sql.POSTING_LATENCY_SQL),
    (runs.last_sync, runs_sql.LAST_SYNC_SQL),
    (runs.daily_activity, runs_sql.DAILY_ACTIVITY_SQL),
    (runs.recent_postings, runs_sql.RECENT_POSTINGS_SQL),
    (runs.failure_alerts, runs_sql.FAILURE_ALERTS_SQL),
    (runs.posting_status, runs_sql.POSTING_STATUS_SQL),
    (runs.orphan_postings, runs_sql.ORPHAN_POSTINGS_SQL),
    (runs.posting_candidates, runs_sql.POSTING_CANDIDATES_SQL),
    (runs.draft_postings, runs_sql.DRAFT_POSTINGS_SQL),
    (runs.build_feed, runs_sql.BUILD_FEED_SQL),
    (runs.normalize_openings, runs_sql.NORMALIZE_OPENINGS_SQL),
    (runs.sync_board_ids, runs_sql.SYNC_BOARD_IDS_SQL),
    (runs.mark_feed_included, runs_sql.MARK_FEED_INCLUDED_SQL),
    (runs.touch_sync, runs_sql.TOUCH_SYNC_SQL),
    (runs.validate_campaigns, runs_sql.VALIDATE_CAMPAIGNS_SQL),
    (runs.default_variants, runs_sql.DEFAULT_VARIANTS_SQL),
    (runs.campaign_transitions, runs_sql.CAMPAIGN_TRANSITIONS_SQL),
    (runs.variant_metrics, runs_sql.VARIANT_METRICS_SQL),
    (runs.select_openings, runs_sql.SELECT_OPENINGS_SQL),
    (runs.notification_recipients, runs_sql.NOTIFICATION_RECIPIENTS_SQL),
    (runs.register_sources, runs_sql.NEW_SOURCE_NAMES_SQL),
    (runs.merge_opening_changes, runs_sql.MERGED_OPENINGS_SQL),
    (runs.recommendations, runs_sql.RECOMMENDATION_CODES_SQL),
    (runs.ab_significance, runs_sql.AB_SIGNIFICANCE_SQL),
    (runs.ab_conclusions, runs_sql.AB_CONCLUSIONS_SQL),
    (runs.complete_ab_tests, runs_sql.COMPLETED_TESTS_SQL),
    (runs.promote_winners, runs_sql.PROMOTED_WINNERS_SQL),
    (runs.failure_monitor, runs_sql.FAILURE_MONITOR_SQL),
    (runs.posting_dashboard, runs_sql.POSTING_DASHBOARD_SQL),
    (runs.spawn_variants, runs_sql.VARIANT_OPENINGS_SQL),
    (runs.launch_ab_tests, runs_sql.VARIANT_OPENINGS_SQL),
    (runs.api_results, runs_sql.BOARD_RESPONSE_OUTCOMES_SQL),
    (runs.posting_retry_queue, runs_sql.POSTING_RETRY_QUEUE_SQL),
    (runs.closed_but_live, runs_sql.CLOSED_BUT_LIVE_SQL),
    (runs.source_variants, runs_sql.SOURCE_SPELLINGS_SQL),
    (runs.time_to_accept_curve, runs_sql.TIME_TO_ACCEPT_SQL),
    (runs.application_change_points, runs_sql.APPLICATION_CHANGE_POINTS_SQL),
    (runs.sequential_ab_verdicts, runs_sql.SEQUENTIAL_AB_VERDICTS_SQL),
    (runs.missing_board_responses, runs_sql.MISSING_RESPONSES_SQL),
    (runs.delivery_gaps, runs_sql.DELIVERY_GAPS_SQL),
    (runs.delivery_repeats, runs_sql.DELIVERY_REPEATS_SQL),
]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_matches_sql(spark, data_root, scale, run, sql):
    base = f"{data_root}/{scale}"
    got_df = run(spark, base)
    con = duck(base)
    rel = con.sql(sql)
    assert list(got_df.columns) == list(rel.columns)
    expected = sorted((tuple(normal(v) for v in r) for r in rel.fetchall()), key=repr)
    assert rows_of(got_df) == expected

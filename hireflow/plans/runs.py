"""Standard runs: each job over the stored tables of one folder.

Every function takes ``(spark, base_dir)``, reads the entity tables stored as
``<base_dir>/<table>.parquet`` and returns the job's result DataFrame, using
the parameters of the sample deployment below. Jobs that write snapshots,
feeds or exports put them in a new folder under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import Period, ReportScope, Settings
from hireflow.operators import bulk, candidates, drivers, experiments, health, ingest, reports, snapshots, syndication, trends
from hireflow.plans import bulk as bulk_plan
from hireflow.plans import experiments as ab_plan
from hireflow.plans import feed as feed_plan
from hireflow.plans import ingestion, reporting, repost, retention
from hireflow.schemas import schema
from hireflow.sources import export, feed_xml
from hireflow.sources.payloads import decode_applications as decode_bodies
from hireflow.sources.storage import new_folder, write_snapshot
from hireflow.sources.tables import load_table, read_table, table_path

# Parameters of the sample deployment.
SITE = "https://careers.example.com"
CHANNEL = "JobBoard"
REPORT_PERIOD = Period(dt.date(2026, 5, 2), dt.date(2026, 5, 31))
MONITOR_AS_OF = dt.datetime(2026, 5, 15)
FEED_AS_OF = dt.datetime(2026, 6, 1)
SYNC_AS_OF = dt.datetime(2026, 7, 1)
RETENTION_DAYS = 90
RESPONSE_LIMIT = dt.timedelta(days=90)
LONGEST_SILENCE = dt.timedelta(minutes=30)
SAMPLE_COMPANY = "Veltrax Freight"
KNOWN_SOURCES = ("Campaign", "Employee Referral", "Walk In", "Website Listing")
SETTINGS = Settings(
    site=SITE,
    channel=CHANNEL,
    method="XML_FEED",
    auto_post=True,
    publisher="Careers Portal",
    publisher_url=SITE,
    contact_email="talent@corp.example.com",
    api_token="configured",
    # Demonstration webhook secret of the sample deployment.
    webhook_secret="whsec_demo_4f2a9c",
)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _scope(**kw) -> ReportScope:
    return ReportScope(period=REPORT_PERIOD, channel=CHANNEL, **kw)


# Scans -----------------------------------------------------------------------------

def load_table_open(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(
        spark, table_path(base_dir, "openings"), schema("openings"),
        columns=["job_id", "job_title", "company", "status", "created_at"],
        where=F.col("status") == "Open",
    )


# Applicant reports --------------------------------------------------------------------

def filter_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.filter_applicants(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"),
        _scope(company=SAMPLE_COMPANY),
    ).select("applicant_id", "job_id", "source", "created_at")


def application_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.application_kpis(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope())


def time_to_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.time_to_apply(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope())


def source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.source_share(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope())


def weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekly_trend(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope())


def top_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_jobs(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope(), k=10)


def top_jobs_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_jobs_per_company(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope(), k=3)


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.recommendations(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope())


def recent_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.recent_applicants(_t(spark, base_dir, "applicants"), CHANNEL, k=5)


def integration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.integration_stats(
        _t(spark, base_dir, "postings"), _t(spark, base_dir, "applicants"), CHANNEL)


def integration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.integration_report(
        _t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"),
        _t(spark, base_dir, "applicants"), REPORT_PERIOD, CHANNEL)


def unique_candidates_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unique_candidates_approx(
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"))


def source_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.source_variants(_t(spark, base_dir, "applicants"))


def duplicate_applicant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_applicant_groups(_t(spark, base_dir, "applicants"))


def candidate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.candidate_profiles(_t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"))


# Posting health --------------------------------------------------------------------------

def filter_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.filter_postings(_t(spark, base_dir, "postings"), REPORT_PERIOD, status="Error").select(
        "posting_id", "job_id", "company", "status", "created_at")


def posting_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.posting_health(health.filter_postings(_t(spark, base_dir, "postings"), REPORT_PERIOD))


def posting_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.posting_latency(health.filter_postings(_t(spark, base_dir, "postings"), REPORT_PERIOD))


def last_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.last_sync(_t(spark, base_dir, "postings"))


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.daily_activity(_t(spark, base_dir, "postings"), MONITOR_AS_OF, days=7)


def recent_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.recent_postings(_t(spark, base_dir, "postings"), k=5)


def failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.failure_alerts(_t(spark, base_dir, "postings"), MONITOR_AS_OF)


def posting_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.posting_status(_t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"))


def closed_but_live(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.closed_but_live(_t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"))


def orphan_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.orphan_postings(_t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"))


def posting_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting.posting_dashboard(
        spark, _t(spark, base_dir, "postings"), REPORT_PERIOD, new_folder(spark, "posting_dashboard"),
        as_of=MONITOR_AS_OF)


def application_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting.application_report(
        spark, _t(spark, base_dir, "applicants"), _t(spark, base_dir, "openings"), _scope(),
        new_folder(spark, "application_report"))


def export_integration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = reports.integration_report(
        _t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"),
        _t(spark, base_dir, "applicants"), REPORT_PERIOD, CHANNEL)
    return export.export_report(report, new_folder(spark, "export_integration_report"),
                                "integration_report", FEED_AS_OF, single_file=True)


def merge_opening_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = snapshots.merge_opening_changes(_t(spark, base_dir, "openings"), _t(spark, base_dir, "opening_changes"))
    path = write_snapshot(merged, new_folder(spark, "merge_opening_changes"), "openings")
    return spark.read.parquet(path).select(
        "job_id", "job_title", "company", "status", "post_enabled", "city", "country", "lower_range",
        "upper_range", "created_at", "modified_at")


# Syndication ------------------------------------------------------------------------------

def normalize_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.normalize_openings(_t(spark, base_dir, "openings"), SETTINGS)


def _candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.posting_candidates(_t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"),
                                          SETTINGS)


def posting_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _candidates(spark, base_dir).select("job_id", "job_title", "company", "created_at")


def draft_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.draft_postings(_candidates(spark, base_dir), _t(spark, base_dir, "currencies"),
                                      SETTINGS).select(
        "job_id", "status", "method", "job_title", "company", "employment_type", "currency", "location",
        "salary_range", "application_url", "feed_included")


def build_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.build_feed(_t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"), SETTINGS)


def api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.api_requests(_candidates(spark, base_dir), SETTINGS)


def api_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.api_results(_t(spark, base_dir, "responses")).drop("received_at")


def posting_retry_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return syndication.posting_retry_queue(
        _t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"),
        syndication.api_results(_t(spark, base_dir, "responses")))


def apply_posting_results(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = syndication.apply_posting_results(
        _t(spark, base_dir, "postings"), syndication.api_results(_t(spark, base_dir, "responses")),
        SETTINGS, SYNC_AS_OF)
    path = write_snapshot(ledger, new_folder(spark, "apply_posting_results"), "postings")
    return spark.read.parquet(path).select(
        "posting_id", "job_id", "status", "board_job_id", "job_url", "posted_at", "last_sync_at",
        "error_message", "feed_included")


def sync_board_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    synced = syndication.sync_board_ids(_t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"))
    path = write_snapshot(synced, new_folder(spark, "sync_board_ids"), "openings")
    return spark.read.parquet(path).select("job_id", "board_job_id")


def mark_feed_included(spark: SparkSession, base_dir: str) -> DataFrame:
    postings = _t(spark, base_dir, "postings")
    feed = syndication.build_feed(postings, _t(spark, base_dir, "openings"), SETTINGS)
    path = write_snapshot(syndication.mark_feed_included(postings, feed), new_folder(spark, "mark_feed_included"),
                          "postings")
    return spark.read.parquet(path).select("posting_id", "feed_included")


def touch_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    postings = _t(spark, base_dir, "postings")
    outcomes, ledger = syndication.touch_sync(postings, postings.select("job_id"), SYNC_AS_OF)
    write_snapshot(ledger, new_folder(spark, "touch_sync"), "postings")
    return outcomes


def write_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = syndication.build_feed(_t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"), SETTINGS)
    return feed_xml.write_feed(spark, feed.select(*feed_plan.FEED_COLUMNS), new_folder(spark, "write_feed"),
                               SETTINGS.feed_publisher, SETTINGS.feed_publisher_url, FEED_AS_OF)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_xml.read_feed(_t(spark, base_dir, "feed_docs"))


def audit_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_xml.audit_feeds(_t(spark, base_dir, "feed_docs"))


def feed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_xml.feed_changes(_t(spark, base_dir, "feed_docs"))


def append_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    current = feed_xml.current_feed(_t(spark, base_dir, "feed_docs"))
    return syndication.append_feed(current, _candidates(spark, base_dir), SETTINGS, FEED_AS_OF)


def regenerate_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_plan.regenerate_feed(spark, _t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"),
                                     SETTINGS, FEED_AS_OF, new_folder(spark, "regenerate_feed"))


def post_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_plan.post_openings(
        spark, _t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"),
        _t(spark, base_dir, "currencies"), SETTINGS, FEED_AS_OF, new_folder(spark, "post_openings"),
        feed_docs=_t(spark, base_dir, "feed_docs"))


def post_chosen_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings named by the bulk commands stand in for a recruiter's choice."""
    return repost.post_chosen_openings(
        spark, _t(spark, base_dir, "commands").select("job_id"), _t(spark, base_dir, "openings"),
        _t(spark, base_dir, "postings"), _t(spark, base_dir, "currencies"), SETTINGS, FEED_AS_OF,
        new_folder(spark, "post_chosen_openings"), _t(spark, base_dir, "feed_docs"))


def retry_failed_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return repost.retry_failed_postings(
        spark, _t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"), _t(spark, base_dir, "currencies"),
        SETTINGS, FEED_AS_OF, new_folder(spark, "retry_failed_postings"), _t(spark, base_dir, "feed_docs"))


def failure_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_plan.failure_monitor(spark, _t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"),
                                     SETTINGS, MONITOR_AS_OF, new_folder(spark, "failure_monitor"))


# Ingestion ----------------------------------------------------------------------------------

def verify_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.verify_envelopes(_t(spark, base_dir, "envelopes"), SETTINGS.webhook_secret).select(
        "envelope_id", "received_at", "signature", "authentic")


def decode_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    authentic = ingest.verify_envelopes(_t(spark, base_dir, "envelopes"), SETTINGS.webhook_secret).where(
        "authentic")
    return decode_bodies(authentic).select(
        "envelope_id", "received_at", "malformed", "application_id", "board_job_id", "external_id", "name",
        "email", "phone", "title", "date", "resume_url", "cover_letter", "answers")


def _judged(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.judge_envelopes(
        _t(spark, base_dir, "envelopes"), _t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"),
        _t(spark, base_dir, "applicants"), SETTINGS, keep_body=False)


def _new_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = _judged(spark, base_dir).where(F.col("outcome") == "accepted")
    return ingest.build_applicants(accepted, CHANNEL, _t(spark, base_dir, "resume_files"))


def _decoded_first(spark: SparkSession, base_dir: str) -> DataFrame:
    first = ingest.verify_envelopes(ingest.first_deliveries(_t(spark, base_dir, "envelopes")),
                                    SETTINGS.webhook_secret)
    return decode_bodies(first.where("authentic")).where(~F.col("malformed"))


def resolve_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.resolve_opening(_decoded_first(spark, base_dir), _t(spark, base_dir, "postings"),
                                  _t(spark, base_dir, "openings")).select("envelope_id", "job_id", "via")


def dedupe_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    resolved = ingest.resolve_opening(_decoded_first(spark, base_dir), _t(spark, base_dir, "postings"),
                                      _t(spark, base_dir, "openings")).where(F.col("job_id").isNotNull())
    return ingest.dedupe_applications(resolved, _t(spark, base_dir, "applicants")).select(
        "envelope_id", "duplicate")


def build_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return _new_applicants(spark, base_dir)


def notification_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.notification_recipients(_t(spark, base_dir, "staff"), SETTINGS.contact_email)


def applicant_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    recipients = ingest.notification_recipients(_t(spark, base_dir, "staff"), SETTINGS.contact_email)
    return ingest.applicant_notifications(_new_applicants(spark, base_dir), recipients, SETTINGS)


def register_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.register_sources(_t(spark, base_dir, "applicants"), (*KNOWN_SOURCES, CHANNEL))


def resume_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.resume_catalog(_decoded_first(spark, base_dir), _t(spark, base_dir, "resume_files"))


def resume_fetch_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = _decoded_first(spark, base_dir)
    files = _t(spark, base_dir, "resume_files")
    return ingest.resume_fetch_gaps(ingest.resume_catalog(decoded, files), decoded, files)


def ingest_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion.ingest_applications(
        spark, _t(spark, base_dir, "envelopes"), _t(spark, base_dir, "postings"), _t(spark, base_dir, "openings"),
        _t(spark, base_dir, "applicants"), _t(spark, base_dir, "staff"), SETTINGS,
        new_folder(spark, "ingest_applications"), KNOWN_SOURCES, _t(spark, base_dir, "resume_files"))


def daily_ingest_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion.daily_ingest_outcomes(_judged(spark, base_dir))


def delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.delivery_gaps(_t(spark, base_dir, "envelopes"), LONGEST_SILENCE)


def delivery_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.delivery_repeats(_t(spark, base_dir, "envelopes"))


# A/B tests ----------------------------------------------------------------------------------

def validate_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.validate_campaigns(_t(spark, base_dir, "campaigns"), _t(spark, base_dir, "openings"))


def default_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.default_variants(_t(spark, base_dir, "campaigns"), _t(spark, base_dir, "openings")).select(
        "campaign_id", "a_title", "a_description", "b_title", "b_description")


def campaign_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    current = _t(spark, base_dir, "campaigns")
    previous = current.withColumn("status", F.lit("Planning"))
    return experiments.campaign_transitions(previous, current)


def spawn_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    campaigns, openings = _t(spark, base_dir, "campaigns"), _t(spark, base_dir, "openings")
    ready, _ = experiments.launchable(campaigns, openings)
    return experiments.spawn_variants(experiments.default_variants(ready, openings), openings).select(
        *ab_plan.LAUNCH_COLUMNS)


def launch_ab_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_plan.launch_ab_tests(spark, _t(spark, base_dir, "campaigns"), _t(spark, base_dir, "openings"),
                                   new_folder(spark, "launch_ab_tests"))


def variant_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.variant_metrics(_t(spark, base_dir, "campaigns"), _t(spark, base_dir, "applicants"))


def ab_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = experiments.variant_metrics(_t(spark, base_dir, "campaigns"), _t(spark, base_dir, "applicants"))
    return experiments.ab_significance(metrics).select("campaign_id", "chi2", "significant", "confidence",
                                                       "winner")


def ab_conclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    campaigns = _t(spark, base_dir, "campaigns")
    verdicts = experiments.ab_significance(experiments.variant_metrics(campaigns, _t(spark, base_dir, "applicants")))
    return experiments.ab_conclusions(campaigns, verdicts)


def traffic_split_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.traffic_split_check(_t(spark, base_dir, "campaigns"), _t(spark, base_dir, "views"))


def complete_ab_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_plan.complete_ab_tests(spark, _t(spark, base_dir, "campaigns"), _t(spark, base_dir, "applicants"),
                                     new_folder(spark, "complete_ab_tests"))


def promote_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_plan.promote_winners(spark, _t(spark, base_dir, "campaigns"), _t(spark, base_dir, "applicants"),
                                   _t(spark, base_dir, "openings"), new_folder(spark, "promote_winners"))


# Bulk commands ----------------------------------------------------------------------------

def select_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    return bulk.select_openings(_t(spark, base_dir, "openings"), company=SAMPLE_COMPANY, status="Open", limit=100)


def _apply(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    return bulk_plan.apply_commands(
        spark, _t(spark, base_dir, "commands"), _t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"),
        _t(spark, base_dir, "currencies"), SETTINGS, FEED_AS_OF, new_folder(spark, job),
        feed_docs=_t(spark, base_dir, "feed_docs"))


def bulk_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return bulk.bulk_outcomes(_apply(spark, base_dir, "bulk_apply"))


def bulk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = bulk.evaluate_commands(_t(spark, base_dir, "commands"), _t(spark, base_dir, "openings"),
                                _t(spark, base_dir, "postings"))
    return bulk.bulk_summary(bulk.bulk_outcomes(ev))


def bulk_update_status(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _apply(spark, base_dir, "bulk_update_status")
    return ev.where(F.col("operation") == bulk.UPDATE_STATUS).select(
        "seq", "job_id", "success", "message", "final_status")


def bulk_set_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _apply(spark, base_dir, "bulk_set_posting")
    return ev.where(F.col("operation") == bulk.POST).select("seq", "job_id", "success", "message")


def bulk_remove(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _apply(spark, base_dir, "bulk_remove")
    return ev.where(F.col("operation") == bulk.REMOVE).select("seq", "job_id", "success", "message", "ledger_rows")


# Streams --------------------------------------------------------------------------------------

def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table read as a file stream, be it one file or a folder of part files.

    A file stream takes a folder or a pattern; this pattern matches just the table's own path.
    """
    return (spark.readStream.schema(schema(name)).option("maxFilesPerTrigger", 16)
            .parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]"))


def stream_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    from hireflow.streaming import jobs as streams

    store = new_folder(spark, "stream_applications")
    streams.stream_applications(
        spark, _stream(spark, base_dir, "envelopes"), _t(spark, base_dir, "postings"),
        _t(spark, base_dir, "openings"), _t(spark, base_dir, "applicants"), SETTINGS, store,
        resume_files=_t(spark, base_dir, "resume_files"))
    return streams.stream_outcomes(spark, store)


def stream_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    from hireflow.streaming import jobs as streams

    store = new_folder(spark, "stream_postings")
    streams.stream_postings(spark, _stream(spark, base_dir, "opening_changes"), _t(spark, base_dir, "postings"),
                            _t(spark, base_dir, "currencies"), SETTINGS, FEED_AS_OF, store)
    return streams.stream_posted(spark, store)


def refresh_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from hireflow.streaming import jobs as streams

    store = new_folder(spark, "refresh_feed_stream")
    openings = _t(spark, base_dir, "openings")
    streams.refresh_feed_stream(spark, _stream(spark, base_dir, "postings"), openings, SETTINGS, FEED_AS_OF, store)
    return streams.latest_feed(spark, store, openings, SETTINGS)


def stream_failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    from hireflow.streaming import jobs as streams

    store = new_folder(spark, "stream_failure_alerts")
    streams.stream_failure_alerts(spark, _stream(spark, base_dir, "postings"), store)
    daily = streams.daily_failures(spark, store)
    write_snapshot(streams.failure_alert_rows(daily, SETTINGS.contact_email), store, "alerts")
    return daily


# Daily jobs over several tables ------------------------------------------------------------

def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.conversion_funnel(_t(spark, base_dir, "openings"), _t(spark, base_dir, "views"),
                                     _t(spark, base_dir, "applicants"), REPORT_PERIOD)


def explain_missing_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.explain_missing_jobs(_t(spark, base_dir, "openings"), _t(spark, base_dir, "postings"),
                                       feed_xml.current_feed(_t(spark, base_dir, "feed_docs")))


def opening_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.opening_audit_trail(_t(spark, base_dir, "openings"), _t(spark, base_dir, "opening_changes"))


def anonymize_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.anonymize_applicants(
        spark, _t(spark, base_dir, "applicants"), _t(spark, base_dir, "envelopes"), _t(spark, base_dir, "resume_files"),
        FEED_AS_OF, RETENTION_DAYS, new_folder(spark, "anonymize_applicants"))


def run_ab_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_plan.run_ab_tests(
        spark, _t(spark, base_dir, "campaigns"), _t(spark, base_dir, "openings"), _t(spark, base_dir, "applicants"),
        _t(spark, base_dir, "views"), new_folder(spark, "run_ab_tests"))


def sync_board(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_plan.sync_board(
        spark, _t(spark, base_dir, "openings"), _t(spark, base_dir, "opening_changes"), _t(spark, base_dir, "postings"),
        _t(spark, base_dir, "currencies"), SETTINGS, SYNC_AS_OF, new_folder(spark, "sync_board"))


def opening_at_application(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = _judged(spark, base_dir).where(F.col("outcome") == "accepted")
    return snapshots.opening_at_application(accepted, _t(spark, base_dir, "openings"), _t(spark, base_dir, "opening_changes"))


def sequential_ab_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.sequential_ab_verdicts(_t(spark, base_dir, "campaigns"), _t(spark, base_dir, "applicants"),
                                              _t(spark, base_dir, "views"))


def time_to_accept_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.time_to_accept_curve(_t(spark, base_dir, "openings"), _t(spark, base_dir, "applicants"), FEED_AS_OF)


def application_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.application_change_points(_t(spark, base_dir, "openings"), _t(spark, base_dir, "applicants"), REPORT_PERIOD.end)


def missing_board_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    from hireflow.streaming import jobs as streams

    store = new_folder(spark, "missing_board_responses")
    streams.watch_board_responses(spark, _stream(spark, base_dir, "postings"), _stream(spark, base_dir, "responses"), store)
    return streams.missing_responses(spark, store, RESPONSE_LIMIT)


def application_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    observed = drivers.opening_features(_t(spark, base_dir, "openings"), _t(spark, base_dir, "applicants"), _t(spark, base_dir, "views"))
    path = write_snapshot(observed, new_folder(spark, "application_drivers"), "observed")
    return drivers.application_drivers(spark.read.parquet(path))

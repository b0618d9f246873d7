"""Feed jobs: rebuild the feed, post new openings, and the daily failure monitor."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import Settings
from hireflow.operators import health, snapshots, syndication
from hireflow.sources import feed_xml
from hireflow.sources.storage import write_snapshot

FEED_COLUMNS = ("title", "date", "referencenumber", "url", "company", "city", "description", "jobtype",
                "salary")


def pair_posting_ids(written: DataFrame, feed: DataFrame) -> DataFrame:
    """Give read-back jobs their ledger ids, one row per feed row.

    An opening with several live ledger rows is written once per row, and its
    copies are identical, so the read-back rows are reduced to distinct rows
    (partial aggregation) and joined to the ledger ids on the reference number:
    a many-to-one join with no pairing of copies.
    """
    rows = written.select(*FEED_COLUMNS).distinct()
    ids = feed.select("posting_id", "referencenumber")
    return ids.join(rows, "referencenumber").select("posting_id", *FEED_COLUMNS)


def regenerate_feed(spark: SparkSession, postings: DataFrame, openings: DataFrame, cfg: Settings,
                    as_of: dt.datetime, folder: str) -> DataFrame:
    """Rebuild the whole feed from the live ledger rows and flag the included rows.

    Writes the feed documents to ``<folder>/feed`` and the next ledger to
    ``<folder>/postings``; returns the written jobs read back, one per feed row.
    """
    feed = syndication.build_feed(postings, openings, cfg)
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(feed_xml.write_feed, spark, feed.select(*FEED_COLUMNS), f"{folder}/feed",
                            cfg.feed_publisher, cfg.feed_publisher_url, as_of),
                pool.submit(write_snapshot, syndication.mark_feed_included(postings, feed), folder, "postings")]
        for job in jobs:
            job.result()
    return pair_posting_ids(feed_xml.read_written_jobs(spark, f"{folder}/feed"), feed)


def failure_monitor(spark: SparkSession, postings: DataFrame, openings: DataFrame, cfg: Settings,
                    as_of: dt.datetime, folder: str) -> DataFrame:
    """Daily monitor: one alert row when postings failed in the last 24 hours; rebuild the feed."""
    summary = health.failure_summary(health.failure_alerts(postings, as_of), as_of)
    outbox = summary.select(F.lit(cfg.contact_email).alias("recipient"),
                            F.lit("Job board posting failures").alias("subject"), "message", "as_of")
    outbox.write.mode("errorifexists").parquet(f"{folder}/alert_outbox")
    regenerate_feed(spark, postings, openings, cfg, as_of, f"{folder}/refresh")
    return summary


def deliver_to_feed(spark: SparkSession, posted: DataFrame, cfg: Settings, as_of: dt.datetime, folder: str,
                    feed_docs: DataFrame | None = None) -> DataFrame:
    """Write the current feed with newly posted openings appended to ``<folder>/feed``."""
    current = (feed_xml.current_feed(feed_docs) if feed_docs is not None
               else spark.createDataFrame([], ", ".join(f"{c} string" for c in feed_xml.JOB_FIELDS)))
    feed = syndication.append_feed(current, posted, cfg, as_of)
    return feed_xml.write_feed(spark, feed.drop("appended"), f"{folder}/feed", cfg.feed_publisher,
                               cfg.feed_publisher_url, as_of)


POSTED_COLUMNS = ("posting_id", "job_id", "status", "method", "board_job_id", "job_title", "company",
                  "location", "employment_type", "currency", "salary_range", "application_url",
                  "feed_included", "posted_at", "last_sync_at", "error_message")


def post_openings(spark: SparkSession, openings: DataFrame, postings: DataFrame, currencies: DataFrame,
                  cfg: Settings, as_of: dt.datetime, folder: str, feed_docs: DataFrame | None = None,
                  responses: DataFrame | None = None, deliver: bool = True) -> DataFrame:
    """Syndicate flagged openings without a ledger row.

    Writes the next ledger (new rows added), the next openings (board ids
    copied back) and, for XML_FEED, the feed with the new jobs appended; for
    API, the request outbox, with outcomes taken from ``responses``.
    Rerunning on the written snapshots adds nothing: posted openings are no
    longer candidates. Without ``deliver`` the caller writes the feed.
    """
    candidates = syndication.posting_candidates(openings, postings, cfg)
    drafts = syndication.draft_postings(candidates, currencies, cfg)
    if cfg.method == "API":
        # The create-job requests go out through an outbox of JSON lines, one per candidate.
        syndication.api_requests(candidates, cfg).write.mode("errorifexists").json(f"{folder}/api_outbox")
    deliveries = syndication.api_results(responses) if responses is not None else None
    new_rows = syndication.posted_ledger_rows(drafts, cfg, as_of, deliveries)
    write_snapshot(new_rows.select(*syndication.LEDGER_COLUMNS), folder, "new_postings")
    added = spark.read.parquet(f"{folder}/new_postings")
    ledger = postings.select(*syndication.LEDGER_COLUMNS).unionByName(added)
    write_snapshot(ledger, folder, "postings")
    write_snapshot(syndication.sync_board_ids(openings, added), folder, "openings")
    if deliver and cfg.method == "XML_FEED":
        deliver_to_feed(spark, candidates, cfg, as_of, folder, feed_docs)
    return added.select(*POSTED_COLUMNS)


def sync_board(spark: SparkSession, openings: DataFrame, changes: DataFrame, postings: DataFrame, currencies: DataFrame,
               cfg: Settings, as_of: dt.datetime, folder: str) -> DataFrame:
    """Nightly sync: apply the opening changes, post newly flagged openings, rebuild the feed.

    The next openings are in ``<folder>/posted/openings``, the next ledger and
    the feed documents in ``<folder>/board``. Returns the written jobs read
    back, one per live ledger row; added marks rows that this run created,
    whose posting_id is left out.
    """
    merged = spark.read.parquet(write_snapshot(snapshots.merge_opening_changes(openings, changes), folder, "merged"))
    new = post_openings(spark, merged, postings, currencies, cfg, as_of, f"{folder}/posted", deliver=False)
    current, ledger = (spark.read.parquet(f"{folder}/posted/{name}") for name in ("openings", "postings"))
    jobs = regenerate_feed(spark, ledger, current, cfg, as_of, f"{folder}/board")
    added = F.coalesce("is_new", F.lit(False))
    return jobs.join(new.select("posting_id", F.lit(True).alias("is_new")), "posting_id", "left").select(
        "referencenumber", F.when(~added, F.col("posting_id")).alias("posting_id"), added.alias("added"),
        *[c for c in FEED_COLUMNS if c != "referencenumber"])

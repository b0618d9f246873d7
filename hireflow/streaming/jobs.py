"""Streaming jobs: continuous ingestion, posting on opening changes, feed refresh
and daily failure counts."""

from __future__ import annotations

import dataclasses
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireflow.config import Settings
from hireflow.operators import ingest, syndication
from hireflow.plans.feed import pair_posting_ids, regenerate_feed
from hireflow.plans.ingestion import outcome_rows
from hireflow.schemas import schema
from hireflow.sources import feed_xml
from hireflow.streaming.store import (
    attempt_path, compact, done_attempt, last_done, new_attempt, read_done, write_attempt)

def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Continuous ingestion ---------------------------------------------------------------------

def _outcome_schema() -> StructType:
    return StructType.fromDDL("envelope_id string, status_code int, outcome string, job_id string")


def stream_applications(spark: SparkSession, envelope_stream: DataFrame, postings: DataFrame,
                        openings: DataFrame, applicants: DataFrame, cfg: Settings, store: str,
                        available_now: bool = True, checkpoint: str | None = None,
                        resume_files: DataFrame | None = None):
    """Ingest deliveries per micro-batch with the batch job's outcomes.

    Envelope ids judged by an earlier micro-batch are replays and add nothing;
    duplicates are checked against the stored history plus every applicant
    appended by earlier micro-batches. Outputs per micro-batch under
    ``store``: outcomes, applicants and quarantine.
    """
    app_schema = schema("applicants")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if done_attempt(spark, store, "outcomes", batch_id):
            return
        attempt = new_attempt()
        seen = read_done(spark, store, "outcomes", _outcome_schema(), "outcomes", before=batch_id).select(
            "envelope_id")
        earlier_apps = read_done(spark, store, "applicants", app_schema, "outcomes", before=batch_id)
        history = applicants.unionByName(earlier_apps)
        fresh = batch.join(seen, "envelope_id", "left_anti")
        judged = ingest.judge_envelopes(fresh, postings, openings, history, cfg)
        j = spark.read.parquet(write_attempt(judged, store, "judged", batch_id, attempt))
        new = ingest.as_history_rows(ingest.build_applicants(j.where(F.col("outcome") == "accepted"), cfg.channel, resume_files))
        rejected = j.where(F.col("outcome") != "accepted").select(
            "envelope_id", "received_at", "signature", F.col("outcome").alias("reason"), "body")
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(write_attempt, new, store, "applicants", batch_id, attempt),
                      pool.submit(write_attempt, rejected, store, "quarantine", batch_id, attempt)]:
                f.result()
        # Outcomes last: their commit marks the micro-batch as done.
        write_attempt(outcome_rows(j), store, "outcomes", batch_id, attempt)
        compact(spark, store, "outcomes", _outcome_schema(), "outcomes", batch_id)
        compact(spark, store, "applicants", app_schema, "outcomes", batch_id)

    return _run(envelope_stream, handle, checkpoint or f"{store}/_checkpoint", available_now)


def stream_outcomes(spark: SparkSession, store: str) -> DataFrame:
    return read_done(spark, store, "outcomes", _outcome_schema(), "outcomes")


# Posting on opening changes ---------------------------------------------------------------

POSTED_STREAM_COLUMNS = ("job_id", "seq", "status", "board_job_id", "job_title", "company", "location",
                         "salary_range", "application_url", "feed_included")


def _posted_schema() -> StructType:
    return StructType.fromDDL(
        "job_id string, seq bigint, status string, board_job_id string, job_title string, company string, "
        "location string, salary_range string, application_url string, feed_included boolean")


def stream_postings(spark: SparkSession, change_stream: DataFrame, postings: DataFrame, currencies: DataFrame,
                    cfg: Settings, as_of: dt.datetime, store: str, available_now: bool = True):
    """Post openings once each as their user insert and update events arrive.

    Import and patch events trigger nothing. A job posts on its first
    triggering event unless it already has a ledger row or an earlier
    micro-batch posted it. Writes the new ledger rows and a feed document of
    the newly posted jobs per micro-batch.
    """
    feed_cfg = dataclasses.replace(cfg, method="XML_FEED")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if done_attempt(spark, store, "posted", batch_id):
            return
        attempt = new_attempt()
        earlier = read_done(spark, store, "posted", _posted_schema(), "posted", before=batch_id).select("job_id")
        triggers = batch.dropDuplicates(["seq"]).where((F.col("origin") == "user") & F.col("post_enabled"))
        first = triggers.groupBy("job_id").agg(F.min_by(F.struct(*triggers.columns), F.col("seq")).alias("e"))
        events = (first.select("e.*")
                  .join(postings.select("job_id"), "job_id", "left_anti")
                  .join(earlier, "job_id", "left_anti"))
        drafts = syndication.draft_postings(events, currencies, feed_cfg).join(
            events.select("job_id", "seq"), "job_id")
        posted = syndication.posted_ledger_rows(drafts, feed_cfg, as_of)
        write_attempt(posted.select(*syndication.LEDGER_COLUMNS), store, "ledger", batch_id, attempt)
        rows = syndication.append_rows(events, feed_cfg, as_of)
        feed_xml.write_feed(spark, rows, attempt_path(store, "feed", batch_id, attempt), feed_cfg.feed_publisher,
                            feed_cfg.feed_publisher_url, as_of)
        # The posted rows last: their commit marks the micro-batch as done.
        write_attempt(posted.select(*POSTED_STREAM_COLUMNS), store, "posted", batch_id, attempt)
        compact(spark, store, "posted", _posted_schema(), "posted", batch_id)

    return _run(change_stream, handle, f"{store}/_checkpoint", available_now)


def stream_posted(spark: SparkSession, store: str) -> DataFrame:
    return read_done(spark, store, "posted", _posted_schema(), "posted")


# Feed refresh -------------------------------------------------------------------------------

def refresh_feed_stream(spark: SparkSession, posting_stream: DataFrame, openings: DataFrame, cfg: Settings,
                        as_of: dt.datetime, store: str, available_now: bool = True):
    """Rebuild the whole feed from the current ledger on every micro-batch.

    The current ledger is the one written by the newest earlier micro-batch,
    with each posting that arrives now replaced or added. Of several versions
    in one micro-batch the one with the latest sync or creation time counts.
    Each trigger writes a complete feed and the flagged ledger to its own folder.
    """
    ledger_schema = schema("postings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if done_attempt(spark, store, "done", batch_id):
            return
        attempt = new_attempt()
        version = F.struct(F.greatest("last_sync_at", "posted_at", "created_at"), *ledger_schema.fieldNames())
        newest = batch.groupBy("posting_id").agg(F.max(version).alias("v")).select(
            *[F.col(f"v.{c}") for c in ledger_schema.fieldNames()])
        ledger = spark.read.parquet(write_attempt(newest, store, "ledger", batch_id, attempt))
        if earlier := last_done(spark, store, "done"):
            stored = spark.read.parquet(f"{attempt_path(store, 'refresh', *earlier)}/postings")
            ledger = ledger.unionByName(stored.join(ledger.select("posting_id"), "posting_id", "left_anti"))
        regenerate_feed(spark, ledger, openings, cfg, as_of, attempt_path(store, "refresh", batch_id, attempt))
        # A marker written after the feed and the flagged ledger: the micro-batch is done.
        write_attempt(spark.range(1), store, "done", batch_id, attempt)

    return _run(posting_stream, handle, f"{store}/_checkpoint", available_now)


def latest_feed(spark: SparkSession, store: str, openings: DataFrame, cfg: Settings) -> DataFrame:
    """Jobs of the newest complete feed written by the refresh stream, read back with their ledger ids."""
    batch_id, attempt = last_done(spark, store, "done")
    folder = attempt_path(store, "refresh", batch_id, attempt)
    ledger = spark.read.parquet(f"{folder}/postings")
    return pair_posting_ids(feed_xml.read_written_jobs(spark, f"{folder}/feed"), syndication.build_feed(ledger, openings, cfg))


# Daily failure counts ---------------------------------------------------------------------

FAILED_STATUSES = ("Error", "Failed")


def _failure_schema() -> StructType:
    return StructType.fromDDL("day date, posting_id string")


def stream_failure_alerts(spark: SparkSession, posting_stream: DataFrame, store: str,
                          available_now: bool = True):
    """Gather the failed postings of each day as ledger rows arrive.

    Each micro-batch writes its distinct (day, posting) pairs, few rows beside
    the ledger. They are counted when they are read, so a day is exact however
    late its rows arrive and however they are split into micro-batches, and no
    state has to be bounded by a watermark. Days are those of created_at.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if done_attempt(spark, store, "failures", batch_id):
            return
        failed = batch.where(F.col("status").isin(*FAILED_STATUSES)).select(
            F.to_date("created_at").alias("day"), "posting_id").distinct()
        write_attempt(failed, store, "failures", batch_id, new_attempt())
        compact(spark, store, "failures", _failure_schema(), "failures", batch_id)

    return _run(posting_stream, handle, f"{store}/_checkpoint", available_now)


def daily_failures(spark: SparkSession, store: str) -> DataFrame:
    """Failed postings per day over all micro-batches, each posting once."""
    failures = read_done(spark, store, "failures", _failure_schema(), "failures")
    return failures.groupBy("day").agg(F.count_distinct("posting_id").alias("failed"))


def failure_alert_rows(daily: DataFrame, recipient: str | None) -> DataFrame:
    return daily.where(F.col("failed") > 0).select(
        F.lit(recipient).alias("recipient"), "day", "failed",
        F.concat(F.lit("Failed jobs on "), F.col("day").cast("string"), F.lit(": "),
                 F.col("failed").cast("string")).alias("message"))


# Postings without an answer -----------------------------------------------------------------

def _sent_schema() -> StructType:
    return StructType.fromDDL("posting_id string, job_id string, created_at timestamp_ntz")


def _answer_schema() -> StructType:
    return StructType.fromDDL("posting_id string, received_at timestamp_ntz")


def watch_board_responses(spark: SparkSession, posting_stream: DataFrame, response_stream: DataFrame, store: str,
                          available_now: bool = True) -> list:
    """Gather API postings and the board's responses as they arrive, each with its own checkpoint.

    A micro-batch writes only its own rows. Postings and responses meet when
    ``missing_responses`` reads the store, so neither has to wait for the other
    in memory and no row can come too late.
    """
    def gather(stream: DataFrame, table: str, layout: StructType):
        def handle(batch: DataFrame, batch_id: int) -> None:
            if not done_attempt(spark, f"{store}/{table}", "rows", batch_id):
                write_attempt(batch.select(*layout.fieldNames()).distinct(), f"{store}/{table}", "rows", batch_id, new_attempt())
                compact(spark, f"{store}/{table}", "rows", layout, "rows", batch_id)

        return _run(stream, handle, f"{store}/{table}/_checkpoint", available_now)

    return [gather(posting_stream.where(F.col("method") == "API"), "sent", _sent_schema()),
            gather(response_stream, "answers", _answer_schema())]


def missing_responses(spark: SparkSession, store: str, limit: dt.timedelta) -> DataFrame:
    """API postings without a response within ``limit`` of their creation: posting_id, job_id, created_at, due_at.

    Only those due before the newest response are told; for later ones an answer may still be on its way.
    """
    sent = read_done(spark, f"{store}/sent", "rows", _sent_schema(), "rows").distinct().withColumn(
        "due_at", (F.col("created_at") + F.lit(limit)).cast("timestamp_ntz"))
    answers = read_done(spark, f"{store}/answers", "rows", _answer_schema(), "rows")
    newest = answers.agg(F.max("received_at").alias("newest"))
    due = sent.join(F.broadcast(newest), F.col("due_at") < F.col("newest")).drop("newest")
    a = answers.withColumnRenamed("posting_id", "answered")
    return due.join(a, (F.col("posting_id") == F.col("answered")) & F.col("received_at").between(F.col("created_at"), F.col("due_at")), "left_anti")

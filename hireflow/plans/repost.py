"""Posting by hand and again: chosen openings, and openings whose deliveries all failed."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import Settings
from hireflow.operators import syndication
from hireflow.plans.feed import deliver_to_feed
from hireflow.sources.storage import write_snapshot


def _post(spark: SparkSession, chosen: DataFrame, posting_id: Column | None, openings: DataFrame, postings: DataFrame,
          currencies: DataFrame, cfg: Settings, as_of: dt.datetime, folder: str, feed_docs: DataFrame | None) -> DataFrame:
    """Post the openings in ``chosen`` (job_id and what ``posting_id`` needs) through the feed.

    Writes the next ledger, the next openings with their board ids, and the
    feed with the jobs appended; returns the new ledger rows.
    """
    feed_cfg = dataclasses.replace(cfg, method="XML_FEED")
    picked = openings.join(chosen.select("job_id"), "job_id", "left_semi")
    rows = syndication.posted_ledger_rows(syndication.draft_postings(picked, currencies, feed_cfg), feed_cfg, as_of)
    if posting_id is not None:
        rows = rows.drop("posting_id").join(chosen.select("job_id", posting_id.alias("posting_id")), "job_id")
    new = spark.read.parquet(write_snapshot(rows.select(*syndication.LEDGER_COLUMNS), folder, "new_postings"))
    write_snapshot(postings.select(*syndication.LEDGER_COLUMNS).unionByName(new), folder, "postings")
    write_snapshot(syndication.sync_board_ids(openings, new), folder, "openings")
    deliver_to_feed(spark, picked, feed_cfg, as_of, folder, feed_docs)
    return new


def post_chosen_openings(spark: SparkSession, chosen: DataFrame, openings: DataFrame, postings: DataFrame,
                         currencies: DataFrame, cfg: Settings, as_of: dt.datetime, folder: str,
                         feed_docs: DataFrame | None = None) -> DataFrame:
    """Post the openings that ``chosen`` (job_id) names, flagged for posting or not.

    One row per distinct id: unknown openings and those with any ledger row
    are reported and left as they are.
    """
    known = openings.select("job_id", F.lit(True).alias("known"))
    listed = postings.select("job_id", F.lit(True).alias("listed")).distinct()
    outcome = (F.when(F.col("known").isNull(), F.lit("unknown_opening"))
               .when(F.col("listed").isNotNull(), F.lit("already_posted")).otherwise(F.lit("posted")))
    judged = spark.read.parquet(write_snapshot(
        chosen.select("job_id").where(F.col("job_id").isNotNull()).distinct().join(known, "job_id", "left")
        .join(listed, "job_id", "left").select("job_id", outcome.alias("outcome")), folder, "chosen"))
    new = _post(spark, judged.where(F.col("outcome") == "posted"), None, openings, postings, currencies, cfg, as_of,
                folder, feed_docs)
    return judged.join(new.select("job_id", "status", "board_job_id", "location", "salary_range"), "job_id", "left").select(
        "job_id", (F.col("outcome") == "posted").alias("success"), "outcome", "status", "board_job_id", "location",
        "salary_range")


def retry_failed_postings(spark: SparkSession, openings: DataFrame, postings: DataFrame, currencies: DataFrame,
                          cfg: Settings, as_of: dt.datetime, folder: str, feed_docs: DataFrame | None = None,
                          retry_statuses: tuple[str, ...] = ("Error", "Failed")) -> DataFrame:
    """Post flagged openings again whose ledger rows are all in ``retry_statuses``.

    Each gets a new ledger row whose id counts the attempts; earlier rows stay.
    """
    failed = F.coalesce(F.col("status").isin(*retry_statuses), F.lit(False))
    history = postings.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min(failed).alias("all_failed"),
        F.max(F.struct("created_at", "posting_id", "error_message")).alias("last"))
    due = history.where("all_failed").join(openings.where("post_enabled").select("job_id"), "job_id", "left_semi").select(
        "job_id", "attempts", F.col("last.posting_id").alias("last_posting_id"), F.col("last.error_message").alias("last_error"))
    due = spark.read.parquet(write_snapshot(due, folder, "retried"))
    new_id = F.concat(syndication.new_posting_id(F.col("job_id")), F.lit("-R"), F.col("attempts").cast("string"))
    new = _post(spark, due, new_id, openings, postings, currencies, cfg, as_of, folder, feed_docs)
    return due.join(new, "job_id").select(
        "job_id", "posting_id", "attempts", "last_posting_id", "last_error", "status", "board_job_id", "feed_included",
        "posted_at")

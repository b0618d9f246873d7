"""Data retention and erasure: strip personal data, wherever it is stored, by age or at a candidate's request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import ts_lit
from hireflow.operators.reports import candidate_key
from hireflow.sources.payloads import decode_applications
from hireflow.sources.storage import write_snapshot, write_snapshots

PERSONAL_FIELDS = ("applicant_name", "email", "phone", "notes", "cover_letter", "resume_path", "board_application_id",
                   "profile_url")


def anonymize_applicants(spark: SparkSession, applicants: DataFrame, envelopes: DataFrame, resume_files: DataFrame,
                         as_of: dt.datetime, retention_days: int, folder: str) -> DataFrame:
    """Apply the retention policy as of a time; returns the next applicants with the flag anonymized.

    Writes the next applicants (personal fields of old rows NULL), the next
    webhook log (old bodies empty) and the resume files to delete. Rows are
    never dropped, so counts stay as they are, and a second run on the written
    tables changes nothing.
    """
    cutoff = ts_lit(as_of - dt.timedelta(days=retention_days))
    old = F.col("created_at") < cutoff
    people = applicants.withColumns({c: F.when(~old, F.col(c)) for c in PERSONAL_FIELDS})
    log = envelopes.withColumn("body", F.when(F.col("received_at") < cutoff, F.lit(b"")).otherwise(F.col("body")))
    files = resume_files.where(F.col("fetched_at") < cutoff).select("path", "resume_url", "fetched_at")
    write_snapshots([(people, "applicants"), (log, "envelopes"), (files, "resume_files_to_delete")], folder)
    written = spark.read.parquet(f"{folder}/applicants")
    return written.select("applicant_id", old.alias("anonymized"), *[c for c in written.columns if c != "applicant_id"])


def records_of_people(people: DataFrame, applicants: DataFrame, deliveries: DataFrame, resume_files: DataFrame) -> DataFrame:
    """Every stored record about the given people: email, table_name and record_id, each once.

    `people` holds different addresses (email). `deliveries` are decoded webhook
    requests (envelope_id, email, resume_url). A resume file belongs to whoever's
    application or delivery names it, so one file can belong to several people.
    """
    record = lambda rows, table, key: rows.select("person", F.lit(table).alias("table_name"), F.col(key).alias("record_id"))
    wanted = people.select(F.col("email").alias("person"))
    theirs = lambda rows: rows.withColumn("person", candidate_key(F.col("email"))).join(wanted, "person")
    applied, sent = theirs(applicants.select("applicant_id", "email", "resume_path")), theirs(deliveries)
    # Repeated rows would multiply in the joins.
    by_path = applied.select("person", F.col("resume_path").alias("path")).distinct().join(resume_files.select("path").distinct(), "path")
    by_url = sent.select("person", "resume_url").distinct().join(resume_files.select("path", "resume_url").distinct(), "resume_url")
    found = record(applied, "applicants", "applicant_id").unionByName(record(sent, "envelopes", "envelope_id")).unionByName(
        record(by_path, "resume_files", "path")).unionByName(record(by_url, "resume_files", "path"))
    return found.withColumnRenamed("person", "email").distinct()


def erase_candidates(spark: SparkSession, people: DataFrame, applicants: DataFrame, envelopes: DataFrame, resume_files: DataFrame,
                     folder: str) -> DataFrame:
    """Erase everything stored about the people whose addresses `people` (email) lists; returns what was erased.

    Addresses compare without surrounding spaces and in lower case; NULL and blank
    ones belong to nobody. Writes to `folder`: erased (as returned), the next
    applicants with PERSONAL_FIELDS NULL, the next webhook log with empty bodies,
    and the resume files to delete. Rows are never dropped, so counts stay as they
    are. Deliveries are erased whatever their signature; bodies that hold no
    application stay. Running again on what was written finds nothing.
    """
    people = people.select(candidate_key(F.col("email")).alias("email")).where("email is not null").distinct()
    # Ids of deliveries can repeat with other bodies, so a delivery is known by both. Bodies are parsed once.
    log = envelopes.withColumn("body_hash", F.sha2("body", 256))
    decoded = decode_applications(log).select("envelope_id", "body_hash", "email", "resume_url")
    sent = decoded.withColumn("address", candidate_key(F.col("email"))).join(people.select(F.col("email").alias("address")), "address", "left_semi")
    sent = spark.read.parquet(write_snapshot(sent.drop("address"), folder, "deliveries"))
    found = spark.read.parquet(write_snapshot(records_of_people(people, applicants, sent, resume_files), folder, "erased"))

    marked = applicants.withColumn("address", candidate_key(F.col("email"))).join(
        people.select(F.col("email").alias("address"), F.lit(True).alias("erased")), "address", "left")
    kept = F.col("erased").isNull()
    next_people = marked.select(*[F.when(kept, F.col(c)).alias(c) if c in PERSONAL_FIELDS else F.col(c) for c in applicants.columns])
    emptied = log.join(sent.select("envelope_id", "body_hash", F.lit(True).alias("erased")).distinct(), ["envelope_id", "body_hash"], "left")
    next_log = emptied.withColumn("body", F.when(kept, F.col("body")).otherwise(F.lit(b""))).select(envelopes.columns)
    files = found.where("table_name = 'resume_files'").select(F.col("record_id").alias("path")).distinct()
    write_snapshots([(next_people, "applicants"), (next_log, "envelopes"), (files, "resume_files_to_delete")], folder)
    return found

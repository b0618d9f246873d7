"""Candidates as people: profiles of e-mail addresses, and the same person under several addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.columns import blank_to_null
from hireflow.operators.components import components
from hireflow.operators.reports import candidate_key

_LATEST = ("applicant_name", "phone", "resume_path")


def candidate_profiles(applicants: DataFrame, openings: DataFrame) -> DataFrame:
    """One row per e-mail address, without case and surrounding spaces.

    Name, phone and resume are each the most recent stored value. Applications
    are gathered per (address, opening) before openings are joined, so a much
    sought opening meets the join once per candidate.
    """
    when = ("created_at", "applicant_id")
    per_job = (
        applicants.withColumn("address", candidate_key(F.col("email")))
        .where(F.col("address").isNotNull())
        .groupBy("address", "job_id")
        .agg(
            F.count(F.lit(1)).alias("applications"), F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.max(F.coalesce(F.col("status") == "Accepted", F.lit(False))).alias("accepted"),
            *[F.max(F.when(F.col(c).isNotNull(), F.struct(*when, c))).alias(c) for c in _LATEST])
    )
    return (
        per_job.join(openings.select("job_id", "company"), "job_id", "left")
        .groupBy("address")
        .agg(
            *[F.max(c).getField(c).alias(c) for c in _LATEST], F.sum("applications").alias("applications"),
            F.array_sort(F.collect_set("company")).alias("companies"), F.min("first_at").alias("first_applied_at"),
            F.max("last_at").alias("last_applied_at"), F.max("accepted").alias("accepted"))
        .withColumnRenamed("address", "email")
    )


def candidate_matches(applicants: DataFrame) -> DataFrame:
    """Which applications come from the same person: applicant_id, person_id, applications and addresses.

    Two applications match if they share the e-mail address, the profile page, or
    both phone number and name. Addresses and names compare without surrounding
    spaces and case, phone numbers by their digits; what is missing or blank matches
    nothing. Matches carry over. person_id is the person's smallest applicant_id.

    Everyone who shares a feature is linked to the smallest of them, so a feature
    that very many share gives one link each and no pairs.
    """
    feature = lambda kind, value, name: F.struct(F.lit(kind).alias("kind"), value.alias("value"), name.alias("name"))
    features = F.array(
        feature("email", candidate_key(F.col("email")), F.lit("")),
        feature("profile", blank_to_null(F.col("profile_url")), F.lit("")),
        feature("phone", blank_to_null(F.regexp_replace("phone", "[^0-9]", "")), candidate_key(F.col("applicant_name"))))
    shared = applicants.select("applicant_id", F.inline(features)).where("value is not null and name is not null")
    first = shared.groupBy("kind", "value", "name").agg(F.min("applicant_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(first, ["kind", "value", "name"]).select(F.col("applicant_id").alias("a"), F.col("first").alias("b"))
    found = applicants.select("applicant_id", candidate_key(F.col("email")).alias("address")).join(
        components(links), F.col("applicant_id") == F.col("node"), "left").select(
        "applicant_id", "address", F.coalesce("component", "applicant_id").alias("person_id"))
    people = found.groupBy("person_id").agg(F.count("*").alias("applications"), F.count_distinct("address").alias("addresses"))
    return found.join(people, "person_id").select("applicant_id", "person_id", "applications", "addresses")

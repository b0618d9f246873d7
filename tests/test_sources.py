"""Typed scans and approximate counts against the stored tables."""

import pytest
from pyspark.sql import functions as F

from hireflow.operators import reports
from hireflow.schemas import schema
from hireflow.sources.storage import new_folder
from hireflow.sources.tables import SchemaMismatch, load_table, read_table, table_path


def test_load_table_prunes_and_filters(spark, sf):
    df = load_table(spark, table_path(sf, "openings"), schema("openings"),
                    columns=["job_id", "status"], where=F.col("status") == "Open")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Open)]" in plan
    assert "ReadSchema: struct<job_id:string,status:string>" in plan
    assert set(r.status for r in df.collect()) == {"Open"}


def test_load_table_refuses_other_types(spark, sf):
    folder = new_folder(spark, "test_bad_types")
    read_table(spark, sf, "openings").withColumn("lower_range", F.col("lower_range").cast("double")) \
        .write.parquet(f"{folder}/openings.parquet")
    with pytest.raises(SchemaMismatch, match="lower_range"):
        load_table(spark, f"{folder}/openings.parquet", schema("openings"))


def test_distinct_candidates_within_five_percent(spark, sf):
    applicants, openings = read_table(spark, sf, "applicants"), read_table(spark, sf, "openings")
    est = {r.company: r.candidates for r in reports.unique_candidates_approx(applicants, openings).collect()}
    key = reports.candidate_key(F.col("email"))
    exact = {r.company: r.n for r in applicants.join(openings.select("job_id", "company"), "job_id")
             .where(key.isNotNull()).groupBy("company").agg(F.count_distinct(key).alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_load_table_checks_every_file(spark, sf):
    folder = new_folder(spark, "test_mixed_files")
    good = read_table(spark, sf, "openings")
    good.write.parquet(f"{folder}/openings.parquet")
    good.limit(1).withColumn("post_enabled", F.col("post_enabled").cast("string")) \
        .write.mode("append").parquet(f"{folder}/openings.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, f"{folder}/openings.parquet", schema("openings"))

"""Physical plans keep the properties the jobs rely on at scale."""

from hireflow.operators.reports import candidate_key
from hireflow.plans import runs
from hireflow.sources.payloads import decode_applications
from tests.helpers import table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan_and_aggregate_before_the_join(spark, sf):
    plan = plan_of(runs.top_jobs(spark, sf))
    assert plan.count("GreaterThanOrEqual(created_at,2026-05-02T00:00)") == 2
    assert "ReadSchema: struct<job_id:string,source:string,created_at:timestamp_ntz>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_per_company_top_k_limits_before_the_shuffle(spark, sf):
    plan = plan_of(runs.top_jobs_per_company(spark, sf))
    assert "WindowGroupLimit" in plan


def test_kpis_read_only_needed_columns(spark, sf):
    plan = plan_of(runs.application_kpis(spark, sf))
    assert "ReadSchema: struct<job_id:string,source:string,created_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<job_id:string,company:string>" in plan


def test_distinct_candidates_shuffle_one_partial_sketch_per_company(spark, sf):
    plan = plan_of(runs.unique_candidates_approx(spark, sf))
    assert "keys=[company" in plan and "partial_hll_sketch_agg" in plan
    assert "hll_union_agg" not in plan


def test_conditions_on_decoded_fields_do_not_repeat_the_parsing(spark):
    decoded = decode_applications(table(spark, "envelopes", []))
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    assert 0 < parses(decoded.where(candidate_key(decoded.email).isNotNull())) == parses(decoded)

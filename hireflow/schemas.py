"""Declared schemas of the stored entity tables.

Timestamps carry no zone (TIMESTAMP_NTZ); salary bounds are DECIMAL(18,2).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_OPENING_COLUMNS = (
    "job_id string, job_title string, description string, company string, department string, "
    "designation string, status string, city string, state string, country string, "
    "employment_type string, experience string, currency string, lower_range decimal(18,2), "
    "upper_range decimal(18,2), post_enabled boolean, board_job_id string, campaign_id string, "
    "variant string, created_at timestamp_ntz"
)

DDL = {
    "openings": _OPENING_COLUMNS + ", modified_at timestamp_ntz",
    "postings": (
        "posting_id string, job_id string, board_job_id string, status string, method string, "
        "job_title string, company string, location string, employment_type string, "
        "salary_range string, currency string, job_url string, application_url string, "
        "error_message string, feed_included boolean, created_at timestamp_ntz, "
        "posted_at timestamp_ntz, last_sync_at timestamp_ntz"
    ),
    "applicants": (
        "applicant_id string, job_id string, applied_title string, applicant_name string, "
        "email string, phone string, source string, status string, notes string, "
        "cover_letter string, resume_path string, board_application_id string, "
        "profile_url string, application_date date, created_at timestamp_ntz"
    ),
    "envelopes": "envelope_id string, signature string, body binary, received_at timestamp_ntz",
    "campaigns": (
        "campaign_id string, test_name string, status string, base_job_id string, "
        "test_variable string, a_title string, a_description string, b_title string, "
        "b_description string, a_job_id string, b_job_id string, start_date date, "
        "end_date date, traffic_split int, created_at timestamp_ntz"
    ),
    "commands": (
        "seq bigint, batch_id string, job_id string, operation string, new_status string, "
        "action string, issued_by string, issued_at timestamp_ntz"
    ),
    "opening_changes": (
        "seq bigint, origin string, change_type string, changed_at timestamp_ntz, "
        + _OPENING_COLUMNS
    ),
    "responses": (
        "request_id string, posting_id string, job_id string, status_code int, body string, "
        "received_at timestamp_ntz"
    ),
    "resume_files": (
        "resume_url string, path string, content_type string, size_bytes bigint, "
        "fetched_at timestamp_ntz"
    ),
    "feed_docs": "path string, fetched_at timestamp_ntz, xml string",
    "views": "job_id string, day date, views bigint",
    "currencies": "currency string, symbol string, fraction_units int",
    "staff": "user_id string, email string, full_name string, roles array<string>, enabled boolean",
}



def schema(name: str) -> StructType:
    """The declared StructType of an entity table (parsed by the active session)."""
    return StructType.fromDDL(DDL[name])

FEED_FIELDS = (
    "title", "date", "referencenumber", "url", "company", "city", "description",
    "jobtype", "salary", "category", "experience",
)
REQUIRED_FEED_FIELDS = FEED_FIELDS[:7]

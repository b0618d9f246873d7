"""DuckDB SQL stating what several standard runs return.

Each constant is plain SQL over the stored tables registered as views under
their names, with the sample deployment's parameters written in. The test
suite runs both sides and compares the rows; a constant exists only where
SQL can state the result exactly.
"""

PERIOD_START = "TIMESTAMP '2026-05-02 00:00:00'"
PERIOD_END = "TIMESTAMP '2026-06-01 00:00:00'"

LOAD_OPEN_OPENINGS_SQL = """
SELECT job_id, job_title, company, status, created_at FROM openings WHERE status = 'Open'
"""

COMPANY_APPLICANTS_SQL = f"""
SELECT a.applicant_id, a.job_id, a.source, a.created_at
FROM applicants a
WHERE a.created_at >= {PERIOD_START} AND a.created_at < {PERIOD_END}
  AND a.job_id IN (SELECT job_id FROM openings WHERE company = 'Veltrax Freight')
"""

APPLICATION_KPIS_SQL = f"""
WITH scoped AS (
  SELECT a.*, o.company FROM applicants a LEFT JOIN openings o USING (job_id)
  WHERE a.created_at >= {PERIOD_START} AND a.created_at < {PERIOD_END}
), companies AS (SELECT DISTINCT company FROM openings),
agg AS (SELECT company, count(*) AS total, count_if(source = 'JobBoard') AS channel FROM scoped GROUP BY company)
SELECT c.company, coalesce(agg.total, 0) AS total, coalesce(agg.channel, 0) AS channel,
       CASE WHEN coalesce(agg.total, 0) = 0 THEN 0.0 ELSE 100.0 * agg.channel / agg.total END AS channel_share
FROM companies c LEFT JOIN agg ON c.company = agg.company
UNION ALL
SELECT NULL, total, channel, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * channel / total END
FROM agg WHERE company IS NULL
"""

TIME_TO_APPLY_SQL = f"""
WITH lags AS (
  SELECT o.company, date_diff('day', CAST(o.created_at AS DATE), CAST(a.created_at AS DATE)) AS days
  FROM applicants a JOIN openings o USING (job_id)
  WHERE a.created_at >= {PERIOD_START} AND a.created_at < {PERIOD_END}
), kept AS (SELECT * FROM lags WHERE days >= 0)
SELECT c.company, coalesce(avg(k.days), 0.0) AS mean_days, count(k.days) AS counted
FROM (SELECT DISTINCT company FROM openings) c LEFT JOIN kept k ON c.company = k.company
GROUP BY c.company
"""

SOURCE_SHARE_SQL = f"""
WITH counts AS (
  SELECT coalesce(source, 'Unknown') AS source, count(*) AS applications FROM applicants
  WHERE created_at >= {PERIOD_START} AND created_at < {PERIOD_END} GROUP BY 1
)
SELECT source, applications, 100.0 * applications / sum(applications) OVER () AS percent,
       CAST(row_number() OVER (ORDER BY applications DESC, source ASC) AS INTEGER) AS rank
FROM counts
"""

WEEKLY_TREND_SQL = f"""
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS total,
       count_if(source = 'JobBoard') AS channel,
       100.0 * count_if(source = 'JobBoard') / count(*) AS channel_percent
FROM applicants WHERE created_at >= {PERIOD_START} AND created_at < {PERIOD_END}
GROUP BY 1
"""

_JOB_RANKING = f"""
  SELECT o.job_id, o.job_title, o.company, count(*) AS applications,
         count_if(a.source = 'JobBoard') AS channel_applications,
         100.0 * count_if(a.source = 'JobBoard') / count(*) AS channel_percent
  FROM openings o JOIN applicants a USING (job_id)
  WHERE o.created_at >= {PERIOD_START} AND o.created_at < {PERIOD_END}
    AND a.created_at >= {PERIOD_START} AND a.created_at < {PERIOD_END}
  GROUP BY o.job_id, o.job_title, o.company
"""

TOP_JOBS_SQL = f"""
WITH ranked AS ({_JOB_RANKING})
SELECT CAST(row_number() OVER (ORDER BY applications DESC, job_id) AS INTEGER) AS rank, job_id, job_title,
       company, applications, channel_applications, channel_percent
FROM ranked ORDER BY applications DESC, job_id LIMIT 10
"""

TOP_JOBS_PER_COMPANY_SQL = f"""
WITH ranked AS ({_JOB_RANKING}),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY applications DESC, job_id)
             AS INTEGER) AS rank FROM ranked)
SELECT company, rank, job_id, applications, channel_applications, channel_percent FROM numbered WHERE rank <= 3
"""

RECENT_CHANNEL_APPLICANTS_SQL = """
SELECT applicant_id, applicant_name, job_id, created_at FROM applicants WHERE source = 'JobBoard'
ORDER BY created_at DESC, applicant_id LIMIT 5
"""

INTEGRATION_STATS_SQL = """
SELECT (SELECT count_if(status IN ('Posted', 'Active')) FROM postings) AS posted,
       (SELECT count_if(status IN ('Error', 'Failed')) FROM postings) AS failed,
       (SELECT count(*) FROM postings) AS total,
       (SELECT count_if(source = 'JobBoard') FROM applicants) AS channel_applicants
"""

INTEGRATION_REPORT_SQL = f"""
WITH counts AS (SELECT job_id, count(*) AS n, count_if(source = 'JobBoard') AS c FROM applicants GROUP BY job_id)
SELECT o.job_id, o.job_title, o.company, o.department, o.status AS job_status, o.created_at AS job_created,
       p.posting_id, p.status AS posting_status, p.created_at AS posting_created_at, p.posted_at,
       p.error_message, coalesce(counts.n, 0) AS applications, coalesce(counts.c, 0) AS channel_applications
FROM openings o LEFT JOIN postings p USING (job_id) LEFT JOIN counts USING (job_id)
WHERE o.created_at >= {PERIOD_START} AND o.created_at < {PERIOD_END}
"""

DUPLICATE_APPLICANT_GROUPS_SQL = """
WITH keyed AS (SELECT lower(trim(email)) AS email, applied_title, applicant_id, job_id, created_at
               FROM applicants WHERE email IS NOT NULL AND lower(trim(email)) <> '')
SELECT email, applied_title, count(*) AS rows, arg_min(applicant_id, (created_at, applicant_id)) AS first_applicant_id,
       list_sort(list_distinct(list(job_id))) AS job_ids
FROM keyed GROUP BY email, applied_title HAVING count(*) >= 2
"""

ERROR_POSTINGS_SQL = f"""
SELECT posting_id, job_id, company, status, created_at FROM postings
WHERE created_at >= {PERIOD_START} AND created_at < {PERIOD_END} AND status = 'Error'
"""

POSTING_HEALTH_SQL = f"""
WITH scoped AS (SELECT * FROM postings WHERE created_at >= {PERIOD_START} AND created_at < {PERIOD_END}),
agg AS (
  SELECT company, count(*) AS total, count_if(status = 'Posted') AS successful,
         count_if(status IN ('Error', 'Failed')) AS failed, count_if(status IN ('Draft', 'Pending')) AS pending,
         count_if(status IN ('Posted', 'Active')) AS active
  FROM scoped GROUP BY company)
SELECT company, total, successful, failed, pending, active, 100.0 * successful / total AS success_rate FROM agg
UNION ALL
SELECT NULL, 0, 0, 0, 0, 0, 0.0 WHERE NOT EXISTS (SELECT 1 FROM scoped)
"""

POSTING_LATENCY_SQL = f"""
SELECT company,
       coalesce(avg(CASE WHEN posted_at IS NOT NULL
                         THEN date_diff('microsecond', created_at, posted_at) / 3.6e9 END), 0.0) AS mean_hours,
       count(posted_at) AS counted
FROM postings WHERE created_at >= {PERIOD_START} AND created_at < {PERIOD_END} GROUP BY company
"""

LAST_SYNC_SQL = "SELECT max(CASE WHEN status = 'Posted' THEN created_at END) AS last_sync FROM postings"

DAILY_ACTIVITY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count_if(status = 'Posted') AS posted,
       count_if(status IN ('Error', 'Failed')) AS failed, count_if(status IN ('Draft', 'Pending')) AS pending
FROM postings WHERE created_at >= TIMESTAMP '2026-05-08 00:00:00' GROUP BY 1
"""

RECENT_POSTINGS_SQL = """
SELECT posting_id, job_id, status, posted_at, board_job_id, created_at FROM postings
ORDER BY created_at DESC, posting_id LIMIT 5
"""

FAILURE_ALERTS_SQL = """
SELECT posting_id, job_id, error_message, created_at FROM postings
WHERE status IN ('Error', 'Failed') AND created_at >= TIMESTAMP '2026-05-14 00:00:00'
"""

POSTING_STATUS_SQL = """
SELECT o.job_id, p.posting_id IS NOT NULL AS posted, p.posting_id, p.status, p.method, p.board_job_id, p.job_url,
       p.created_at AS posting_created_at, p.posted_at, p.last_sync_at, p.error_message
FROM openings o LEFT JOIN postings p USING (job_id)
"""

ORPHAN_POSTINGS_SQL = """
SELECT posting_id, job_id, status, created_at FROM postings WHERE job_id NOT IN (SELECT job_id FROM openings)
"""

POSTING_CANDIDATES_SQL = """
SELECT job_id, job_title, company, created_at FROM openings
WHERE post_enabled AND job_id NOT IN (SELECT job_id FROM postings)
"""

_LOCATION = "concat_ws(', ', nullif(city, ''), nullif(state, ''), nullif(country, ''))"

DRAFT_POSTINGS_SQL = f"""
SELECT o.job_id, 'Draft' AS status, 'XML_FEED' AS method, o.job_title, o.company, o.employment_type, o.currency,
       {_LOCATION} AS location,
       CASE WHEN o.lower_range IS NOT NULL AND o.upper_range IS NOT NULL AND o.lower_range <> 0 AND o.upper_range <> 0
            THEN coalesce(c.symbol, '') || CAST(o.lower_range AS VARCHAR) || ' - ' || coalesce(c.symbol, '')
                 || CAST(o.upper_range AS VARCHAR) END AS salary_range,
       'https://careers.example.com/jobs/' || o.job_id AS application_url, false AS feed_included
FROM openings o LEFT JOIN currencies c USING (currency)
WHERE o.post_enabled AND o.job_id NOT IN (SELECT job_id FROM postings)
"""

BUILD_FEED_SQL = f"""
SELECT p.posting_id, o.job_title AS title, strftime(o.created_at, '%a, %d %b %Y %H:%M:%S') || ' GMT' AS date,
       o.job_id AS referencenumber, 'https://careers.example.com/jobs/' || o.job_id AS url, o.company,
       {_LOCATION} AS city, coalesce(o.description, '') AS description,
       coalesce(o.employment_type, 'Full-time') AS jobtype,
       CASE WHEN o.lower_range IS NOT NULL AND o.upper_range IS NOT NULL AND o.lower_range <> 0 AND o.upper_range <> 0
            THEN CAST(o.lower_range AS VARCHAR) || '-' || CAST(o.upper_range AS VARCHAR) END AS salary
FROM postings p JOIN openings o USING (job_id) WHERE p.status IN ('Posted', 'Active')
"""

NORMALIZE_OPENINGS_SQL = f"""
SELECT job_id AS external_id, job_title AS title, coalesce(description, '') AS description, {_LOCATION} AS location,
       company, 'https://careers.example.com' AS company_url, coalesce(employment_type, 'Full-time') AS employment_type,
       coalesce(experience, '') AS experience_level, lower_range AS salary_min, upper_range AS salary_max,
       coalesce(currency, 'USD') AS currency, 'https://careers.example.com/jobs/' || job_id AS application_url,
       strftime(created_at, '%Y-%m-%d') AS posting_date, coalesce(department, '') AS department,
       coalesce(designation, '') AS job_category
FROM openings
"""

SYNC_BOARD_IDS_SQL = """
WITH latest AS (
  SELECT job_id, arg_max(board_job_id, (created_at, posting_id)) AS b FROM postings
  WHERE board_job_id IS NOT NULL AND board_job_id <> '' GROUP BY job_id)
SELECT o.job_id, coalesce(latest.b, o.board_job_id) AS board_job_id FROM openings o LEFT JOIN latest USING (job_id)
"""

MARK_FEED_INCLUDED_SQL = """
SELECT p.posting_id,
       p.feed_included OR (p.status IN ('Posted', 'Active') AND p.job_id IN (SELECT job_id FROM openings))
       AS feed_included
FROM postings p
"""

TOUCH_SYNC_SQL = """
WITH firsts AS (
  SELECT job_id, arg_min(posting_id, (created_at, posting_id)) AS posting_id FROM postings GROUP BY job_id)
SELECT f.job_id, f.posting_id, (p.board_job_id IS NOT NULL AND p.board_job_id <> '') AS success,
       CASE WHEN p.board_job_id IS NOT NULL AND p.board_job_id <> '' THEN 'Status sync completed'
            ELSE 'No board job id found for this posting' END AS message,
       CASE WHEN p.board_job_id IS NOT NULL AND p.board_job_id <> '' THEN TIMESTAMP '2026-07-01 00:00:00'
            ELSE p.last_sync_at END AS last_sync_at
FROM firsts f JOIN postings p USING (posting_id)
"""

VALIDATE_CAMPAIGNS_SQL = """
WITH c AS (SELECT *, base_job_id IN (SELECT job_id FROM openings) AS base_ok FROM campaigns)
SELECT campaign_id, 'dates' AS rule FROM c WHERE start_date >= end_date
UNION ALL SELECT campaign_id, 'split' FROM c WHERE traffic_split < 10 OR traffic_split > 90
UNION ALL SELECT campaign_id, 'same_title' FROM c
  WHERE test_variable = 'Job Title' AND a_title IS NOT DISTINCT FROM b_title
UNION ALL SELECT campaign_id, 'same_description' FROM c
  WHERE test_variable = 'Job Description' AND a_description IS NOT DISTINCT FROM b_description
UNION ALL SELECT campaign_id, 'no_base' FROM c WHERE base_job_id IS NULL OR NOT coalesce(base_ok, false)
"""

DEFAULT_VARIANTS_SQL = """
SELECT c.campaign_id,
       CASE WHEN o.job_id IS NOT NULL AND coalesce(c.a_title, '') = '' THEN o.job_title ELSE c.a_title END AS a_title,
       CASE WHEN o.job_id IS NOT NULL AND coalesce(c.a_title, '') = '' THEN o.description ELSE c.a_description END
         AS a_description,
       CASE WHEN o.job_id IS NOT NULL AND coalesce(c.a_title, '') = '' AND coalesce(c.b_title, '') = ''
            THEN o.job_title || ' (Variant B)' ELSE c.b_title END AS b_title,
       c.b_description
FROM campaigns c LEFT JOIN openings o ON o.job_id = c.base_job_id
"""

CAMPAIGN_TRANSITIONS_SQL = """
SELECT campaign_id, CASE status WHEN 'Active' THEN 'launch' ELSE 'complete' END AS action
FROM campaigns WHERE status IN ('Active', 'Completed')
"""

VARIANT_METRICS_SQL = """
WITH v AS (
  SELECT campaign_id, 'A' AS variant, a_job_id AS job_id, start_date, end_date FROM campaigns
  UNION ALL SELECT campaign_id, 'B', b_job_id, start_date, end_date FROM campaigns),
hits AS (
  SELECT v.campaign_id, v.variant, v.job_id, count(a.applicant_id) AS applications
  FROM v LEFT JOIN applicants a ON a.job_id = v.job_id
   AND coalesce(a.application_date, CAST(a.created_at AS DATE)) BETWEEN v.start_date AND v.end_date
  GROUP BY ALL)
SELECT campaign_id, variant, job_id, CASE WHEN job_id IS NULL THEN 0 ELSE applications END AS applications,
       CASE WHEN job_id IS NULL THEN 0 ELSE 100 END AS views,
       CASE WHEN job_id IS NULL THEN 0.0 ELSE 100.0 * applications / 100 END AS rate
FROM hits
"""

SELECT_OPENINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, job_id) AS INTEGER) AS rank, job_id, job_title, company,
       department, status, created_at, CASE WHEN post_enabled THEN 'Enabled' ELSE 'Disabled' END AS posting
FROM openings WHERE company = 'Veltrax Freight' AND status = 'Open'
ORDER BY created_at DESC, job_id LIMIT 100
"""

NOTIFICATION_RECIPIENTS_SQL = """
SELECT DISTINCT email FROM (
  SELECT email FROM staff WHERE list_has_any(roles, ['HR Manager', 'HR User'])
  UNION ALL SELECT 'talent@corp.example.com') WHERE email IS NOT NULL AND email <> ''
"""

NEW_SOURCE_NAMES_SQL = """
SELECT DISTINCT source FROM applicants WHERE source IS NOT NULL
  AND source NOT IN ('Campaign', 'Employee Referral', 'Walk In', 'Website Listing', 'JobBoard')
"""

MERGED_OPENINGS_SQL = """
WITH latest AS (SELECT job_id, arg_max(c, seq) AS c FROM (SELECT job_id, seq, c FROM opening_changes c) GROUP BY job_id)
SELECT coalesce(l.job_id, o.job_id) AS job_id,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.job_title ELSE o.job_title END AS job_title,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.company ELSE o.company END AS company,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.status ELSE o.status END AS status,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.post_enabled ELSE o.post_enabled END AS post_enabled,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.city ELSE o.city END AS city,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.country ELSE o.country END AS country,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.lower_range ELSE o.lower_range END AS lower_range,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.upper_range ELSE o.upper_range END AS upper_range,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.created_at ELSE o.created_at END AS created_at,
       CASE WHEN l.job_id IS NOT NULL THEN l.c.changed_at ELSE o.modified_at END AS modified_at
FROM openings o FULL OUTER JOIN latest l ON o.job_id = l.job_id
"""

RECOMMENDATION_CODES_SQL = f"""
WITH scoped AS (
  SELECT a.*, o.company FROM applicants a LEFT JOIN openings o USING (job_id)
  WHERE a.created_at >= {PERIOD_START} AND a.created_at < {PERIOD_END}
), companies AS (SELECT DISTINCT company FROM openings),
k AS (
  SELECT c.company, count(s.applicant_id) AS total, count_if(s.source = 'JobBoard') AS channel,
         count(DISTINCT CASE WHEN s.applicant_id IS NOT NULL THEN coalesce(s.source, 'Unknown') END) AS source_count
  FROM companies c LEFT JOIN scoped s ON s.company = c.company GROUP BY c.company
), tta AS ({TIME_TO_APPLY_SQL}),
m AS (
  SELECT k.company, k.total, CASE WHEN k.total = 0 THEN 0.0 ELSE 100.0 * k.channel / k.total END AS share,
         tta.mean_days, k.source_count
  FROM k JOIN tta USING (company)
), coded AS (
  SELECT company, total, list_filter([
    CASE WHEN share < 20 THEN 'low_channel_share' WHEN share > 50 THEN 'strong_channel_share' END,
    CASE WHEN total < 10 THEN 'low_volume' END,
    CASE WHEN mean_days > 14 THEN 'slow_to_apply' WHEN mean_days < 2 THEN 'fast_to_apply' END,
    CASE WHEN source_count = 1 THEN 'single_source' END], lambda x: x IS NOT NULL) AS codes
  FROM m
), filled AS (
  SELECT company, total, CASE WHEN len(codes) = 0 THEN ['keep_monitoring'] ELSE codes END AS codes FROM coded
)
SELECT company, CAST(unnest(generate_series(1, len(codes))) AS INTEGER) AS position, unnest(codes) AS code, total
FROM filled
"""

_PAIRED_METRICS = f"""
  SELECT campaign_id,
         max(CASE WHEN variant = 'A' THEN applications END) AS a_applications,
         max(CASE WHEN variant = 'A' THEN views END) AS a_views,
         max(CASE WHEN variant = 'A' THEN rate END) AS a_rate,
         max(CASE WHEN variant = 'B' THEN applications END) AS b_applications,
         max(CASE WHEN variant = 'B' THEN views END) AS b_views,
         max(CASE WHEN variant = 'B' THEN rate END) AS b_rate,
         max(CASE WHEN variant = 'A' THEN job_id END) AS a_job_id,
         max(CASE WHEN variant = 'B' THEN job_id END) AS b_job_id
  FROM ({VARIANT_METRICS_SQL}) GROUP BY campaign_id
"""

_VERDICTS = f"""
  WITH p AS ({_PAIRED_METRICS}),
  e AS (
    SELECT *, CAST(a_applications + b_applications AS DOUBLE) AS total, CAST(a_views + b_views AS DOUBLE) AS v
    FROM p
  ), x AS (
    SELECT *, CASE WHEN v > 0 THEN a_views / v * total END AS ea, CASE WHEN v > 0 THEN b_views / v * total END AS eb
    FROM e
  ), c AS (
    SELECT *, CASE WHEN total > 0 AND v > 0 AND ea <> 0 AND eb <> 0
                   THEN pow(a_applications - ea, 2) / ea + pow(b_applications - eb, 2) / eb END AS chi2
    FROM x
  )
  SELECT *, coalesce(chi2 > 3.84, false) AS significant,
         CASE WHEN chi2 > 3.84 THEN 95.0 WHEN chi2 IS NOT NULL THEN chi2 / 3.84 * 95.0 ELSE 0.0 END AS confidence,
         CASE WHEN chi2 > 3.84 THEN CASE WHEN a_rate > b_rate THEN 'Variant A' ELSE 'Variant B' END
              ELSE 'No Significant Difference' END AS winner
  FROM c
"""

AB_SIGNIFICANCE_SQL = f"""
SELECT campaign_id, chi2, significant, confidence, winner FROM ({_VERDICTS})
"""

_GAP_ADVICE = """
  CASE WHEN winner IN ('Variant A', 'Variant B') THEN abs(a_rate - b_rate) END AS gap,
  CASE winner WHEN 'Variant A' THEN 'use_variant_a' WHEN 'Variant B' THEN 'use_variant_b'
       ELSE 'test_other_variables' END AS advice
"""

AB_CONCLUSIONS_SQL = f"""
SELECT c.campaign_id, c.test_name, c.start_date, c.end_date, c.test_variable, c.a_title, c.b_title,
       v.a_applications, v.a_rate, v.b_applications, v.b_rate, v.winner, v.confidence, {_GAP_ADVICE},
       NOT v.significant AS caution
FROM campaigns c JOIN ({_VERDICTS}) v USING (campaign_id)
"""

COMPLETED_TESTS_SQL = f"""
SELECT v.campaign_id, a_applications, b_applications, a_rate, b_rate, chi2, significant, confidence, winner,
       {_GAP_ADVICE}
FROM ({_VERDICTS}) v JOIN campaigns c USING (campaign_id) WHERE c.status = 'Completed'
"""

PROMOTED_WINNERS_SQL = f"""
WITH w AS (
  SELECT v.campaign_id, CASE v.winner WHEN 'Variant A' THEN v.a_job_id WHEN 'Variant B' THEN v.b_job_id END AS win
  FROM ({_VERDICTS}) v JOIN campaigns c USING (campaign_id) WHERE c.status = 'Completed'
)
SELECT w.campaign_id, o.job_id IS NOT NULL AS promoted, o.job_id AS source_job_id,
       o.job_title || ' (Optimized)' AS job_title, o.company
FROM w LEFT JOIN openings o ON o.job_id = w.win
"""

FAILURE_MONITOR_SQL = """
SELECT TIMESTAMP '2026-05-15 00:00:00' AS as_of, count(*) AS failed,
       'Failed jobs in last 24hrs: ' || CAST(count(*) AS VARCHAR) AS message
FROM postings WHERE status IN ('Error', 'Failed') AND created_at >= TIMESTAMP '2026-05-14 00:00:00'
HAVING count(*) > 0
"""

POSTING_DASHBOARD_SQL = f"""
SELECT company, count(*) AS total, count_if(status = 'Posted') AS successful,
       count_if(status IN ('Error', 'Failed')) AS failed, count_if(status IN ('Draft', 'Pending')) AS pending,
       count_if(status IN ('Posted', 'Active')) AS active, 100.0 * count_if(status = 'Posted') / count(*) AS success_rate,
       coalesce(avg(CASE WHEN posted_at IS NOT NULL
                         THEN date_diff('microsecond', created_at, posted_at) / 3.6e9 END), 0.0) AS mean_hours,
       (SELECT max(created_at) FROM postings WHERE status = 'Posted') AS last_sync
FROM postings WHERE created_at >= {PERIOD_START} AND created_at < {PERIOD_END} GROUP BY company
"""

VARIANT_OPENINGS_SQL = """
WITH ready AS (
  SELECT c.*, o.job_title AS base_title, o.description AS base_description, o.company,
         coalesce(c.a_title, '') = '' AS fill
  FROM campaigns c JOIN openings o ON o.job_id = c.base_job_id
  WHERE c.status = 'Active' AND c.a_job_id IS NULL
)
SELECT campaign_id, 'Variant A' AS variant, CASE WHEN fill THEN base_title ELSE a_title END AS job_title,
       CASE WHEN fill THEN base_description ELSE a_description END AS description, company,
       true AS post_enabled, base_job_id
FROM ready
UNION ALL
SELECT campaign_id, 'Variant B', CASE WHEN fill AND coalesce(b_title, '') = '' THEN base_title || ' (Variant B)'
                                      ELSE b_title END,
       b_description, company, true, base_job_id
FROM ready
"""

BOARD_RESPONSE_OUTCOMES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j FROM responses
), x AS (
  SELECT request_id, posting_id, job_id, status_code, body,
         json_extract(j, '$.data.createJob.job') AS job, json_extract(j, '$.data.createJob.errors') AS errors
  FROM p
), f AS (
  SELECT *, coalesce(json_type(job) = 'OBJECT', false) AS has_job,
         coalesce(json_type(errors) = 'ARRAY' AND json_array_length(errors) > 0, false) AS has_errors
  FROM x
)
SELECT request_id, posting_id, job_id,
       status_code = 200 AND NOT has_errors AND has_job AS success,
       CASE WHEN status_code = 200 AND NOT has_errors AND has_job THEN json_extract_string(job, '$.id') END
         AS board_job_id,
       CASE WHEN status_code = 200 AND NOT has_errors AND has_job THEN json_extract_string(job, '$.sourcedPostingId') END
         AS sourced_posting_id,
       CASE WHEN status_code = 200 AND NOT has_errors AND has_job THEN json_extract_string(job, '$.jobUrl') END
         AS job_url,
       CASE WHEN status_code <> 200 THEN 'HTTP ' || CAST(status_code AS VARCHAR) || ': ' || coalesce(body, '')
            WHEN has_errors THEN array_to_string(json_extract_string(errors, '$[*].message'), '; ')
            WHEN NOT has_job THEN 'Invalid response' END AS message
FROM f
"""

POSTING_RETRY_QUEUE_SQL = f"""
WITH r AS ({BOARD_RESPONSE_OUTCOMES_SQL}),
h AS (
  SELECT r.posting_id, count(*) AS attempts, max(x.received_at) AS last_response_at,
         arg_max_null(r.message, (x.received_at, r.request_id)) AS last_message
  FROM r JOIN responses x USING (request_id) GROUP BY r.posting_id
)
SELECT p.posting_id, p.job_id, p.status, p.error_message, coalesce(h.attempts, 0) AS attempts,
       h.last_response_at, h.last_message
FROM postings p LEFT JOIN h USING (posting_id)
WHERE p.status IN ('Error', 'Failed') AND p.job_id IN (SELECT job_id FROM openings WHERE post_enabled)
"""

CLOSED_BUT_LIVE_SQL = """
SELECT p.posting_id, p.job_id, o.status AS opening_status, p.status AS posting_status, p.posted_at
FROM postings p JOIN openings o USING (job_id)
WHERE p.status IN ('Posted', 'Active') AND o.status <> 'Open'
"""

SOURCE_SPELLINGS_SQL = """
WITH c AS (SELECT source, count(*) AS applications, lower(trim(source)) AS normalized
           FROM applicants WHERE source IS NOT NULL GROUP BY source)
SELECT normalized, source, applications FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) > 1)
"""

TIME_TO_ACCEPT_SQL = """
WITH o AS (SELECT job_id, company, CAST(created_at AS DATE) AS born,
                  CAST(CASE WHEN status = 'Open' THEN TIMESTAMP '2026-06-01'
                            ELSE least(modified_at, TIMESTAMP '2026-06-01') END AS DATE) AS watched
           FROM openings WHERE created_at < TIMESTAMP '2026-06-01'),
a AS (SELECT job_id, min(CAST(x.created_at AS DATE) - born) AS age FROM applicants x JOIN o USING (job_id)
      WHERE x.status = 'Accepted' AND x.created_at < TIMESTAMP '2026-06-01' AND CAST(x.created_at AS DATE) >= born
      GROUP BY job_id),
e AS (SELECT company, age IS NOT NULL AS accepted, coalesce(age, greatest(watched - born, 0)) AS age_days
      FROM o LEFT JOIN a USING (job_id)),
s AS (SELECT company, age_days, count(*) FILTER (accepted) AS accepted,
             (SELECT count(*) FROM e y WHERE y.company = e.company AND y.age_days >= e.age_days) AS at_risk
      FROM e GROUP BY company, age_days)
SELECT company, age_days, at_risk, accepted,
       product(1 - accepted / at_risk) OVER (PARTITION BY company ORDER BY age_days) AS waiting_share
FROM s WHERE accepted > 0
"""

# Tries every split of every opening's days, also those without applications.
APPLICATION_CHANGE_POINTS_SQL = """
WITH d AS (SELECT job_id, CAST(created_at AS DATE) AS first_day,
                  CAST(unnest(generate_series(CAST(created_at AS DATE), DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day
           FROM openings),
c AS (SELECT d.job_id, d.first_day, d.day, count(a.job_id) AS n FROM d
      LEFT JOIN applicants a ON a.job_id = d.job_id AND CAST(a.created_at AS DATE) = d.day GROUP BY ALL),
s AS (SELECT job_id, day + 1 AS change_day, day - first_day + 1 AS n1, sum(n) OVER (PARTITION BY job_id ORDER BY day) AS c1,
             count(*) OVER (PARTITION BY job_id) AS days, sum(n) OVER (PARTITION BY job_id) AS total FROM c),
e AS (SELECT *, 2 * (CASE WHEN c1 > 0 THEN c1 * ln(c1 / n1) ELSE 0 END
                     + CASE WHEN total > c1 THEN (total - c1) * ln((total - c1) / (days - n1)) ELSE 0 END
                     - CASE WHEN total > 0 THEN total * ln(total / days) ELSE 0 END) AS evidence
      FROM s WHERE n1 < days),
m AS (SELECT *, max(evidence) OVER (PARTITION BY job_id) AS most FROM e)
SELECT job_id, change_day, c1 / n1 AS mean_before, (total - c1) / (days - n1) AS mean_after, evidence
FROM m WHERE evidence > 20 AND evidence >= most * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_day) = 1
"""

SEQUENTIAL_AB_VERDICTS_SQL = """
WITH v AS (SELECT job_id, day, sum(views) AS views FROM views GROUP BY ALL HAVING sum(views) > 0),
a AS (SELECT job_id, coalesce(application_date, CAST(created_at AS DATE)) AS day, count(*) AS n FROM applicants GROUP BY ALL),
d AS (SELECT c.campaign_id, va.day, va.views AS a_views, vb.views AS b_views, coalesce(aa.n, 0) AS a, coalesce(ab.n, 0) AS b
      FROM campaigns c JOIN v va ON va.job_id = c.a_job_id AND va.day BETWEEN c.start_date AND c.end_date
      JOIN v vb ON vb.job_id = c.b_job_id AND vb.day = va.day
      LEFT JOIN a aa ON aa.job_id = c.a_job_id AND aa.day = va.day LEFT JOIN a ab ON ab.job_id = c.b_job_id AND ab.day = va.day),
s AS (SELECT campaign_id, day, sum(a + b) OVER w AS n, sum(a - (a + b) * a_views / (a_views + b_views)) OVER w AS lead
      FROM d WINDOW w AS (PARTITION BY campaign_id ORDER BY day)),
e AS (SELECT *, lead * lead / (2 + n / 2) - ln(1 + n / 4) / 2 AS evidence FROM s),
p AS (SELECT campaign_id, day, n, lead, evidence, evidence >= ln(20) AS stops FROM e
      QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY evidence >= ln(20) DESC,
                                 CASE WHEN evidence >= ln(20) THEN day END, day DESC) = 1)
SELECT campaign_id, CASE WHEN stops THEN day END AS stop_day,
       CASE WHEN stops AND lead > 0 THEN 'Variant A' WHEN stops THEN 'Variant B' ELSE 'No Significant Difference' END AS winner,
       coalesce(n, 0) AS applications, coalesce(evidence, 0) AS log_evidence
FROM campaigns LEFT JOIN p USING (campaign_id)
"""

MISSING_RESPONSES_SQL = """
SELECT posting_id, job_id, created_at, created_at + INTERVAL 90 DAY AS due_at FROM postings p
WHERE method = 'API' AND created_at + INTERVAL 90 DAY < (SELECT max(received_at) FROM responses)
  AND NOT EXISTS (FROM responses r WHERE r.posting_id = p.posting_id
                  AND r.received_at BETWEEN p.created_at AND p.created_at + INTERVAL 90 DAY)
"""

DELIVERY_GAPS_SQL = """
SELECT lag(received_at) OVER (ORDER BY received_at) AS last_before, received_at AS first_after FROM envelopes
QUALIFY first_after - last_before > INTERVAL 30 MINUTE
"""

DELIVERY_REPEATS_SQL = """
WITH e AS (SELECT envelope_id, min(received_at) AS first, count(*) AS n, count(DISTINCT received_at) AS times
           FROM envelopes GROUP BY ALL)
SELECT CAST(first AS DATE) AS day, count(*) AS envelopes, count(*) FILTER (n > 1) AS repeated,
       count(*) FILTER (times > 1) AS sent_again, sum(n) AS deliveries
FROM e GROUP BY ALL
"""

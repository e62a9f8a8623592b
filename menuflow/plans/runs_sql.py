"""SQL statements (DuckDB dialect) that state what the audit-log queries return."""

from __future__ import annotations

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _time(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_TIME}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


# Parsed audit records, one per non-blank log line.
AUDIT_CTE = f"""audit AS (
  SELECT f[1] AS job_id, f[2] AS job_step, f[3] AS spark_submit_command,
         {_time('f[4]')} AS job_start_time, {_time('f[5]')} AS job_end_time,
         f[6] AS job_status, log_file
  FROM (SELECT string_split(line, ',') AS f, log_file FROM run_log_lines WHERE NOT regexp_matches(line, '^\\s*$'))
)"""

LOAD_RUN_LOGS_SQL = f"WITH {AUDIT_CTE} SELECT * FROM audit"

RECORD_RUN_AUDIT_SQL = """WITH r AS (
  SELECT event_id, date_trunc('second', ts) AS started, value, event_type FROM events
)
SELECT strftime(started, '%Y:%m:%d:%H:%M:%S') AS job_id,
       CASE WHEN event_id % 2 = 0 THEN 'Module_1' ELSE 'Module_2' END AS job_step,
       CASE WHEN event_id % 2 = 0 THEN 'spark-submit extract.py' ELSE '-' END AS spark_submit_command,
       started AS job_start_time,
       started + CAST(floor(value) AS BIGINT) * INTERVAL 1 SECOND AS job_end_time,
       CASE WHEN event_type = 'error' OR event_type IS NULL THEN 'FAILURE' ELSE 'SUCCESS' END AS job_status
FROM r"""

RUN_DURATIONS_SQL = f"""WITH {AUDIT_CTE},
d AS (
  SELECT *, CASE WHEN job_status = 'SUCCESS' AND job_end_time >= job_start_time
                 THEN CAST(date_diff('second', job_start_time, job_end_time) AS DOUBLE) END AS s
  FROM audit
)
SELECT job_step, count(s) AS runs, count(*) FILTER (WHERE job_status = 'FAILURE') AS failed,
       min(s) AS min_s, quantile_cont(s, 0.5) AS median_s, avg(s) AS mean_s, max(s) AS max_s
FROM d GROUP BY job_step"""

DAILY_RUN_STATUS_SQL = f"""WITH {AUDIT_CTE}
SELECT CAST(job_start_time AS DATE) AS day, job_step,
       count(*) FILTER (WHERE job_status = 'SUCCESS') AS success,
       count(*) FILTER (WHERE job_status = 'FAILURE') AS failure,
       count(*) FILTER (WHERE job_status IS NULL OR job_status NOT IN ('SUCCESS', 'FAILURE')) AS other
FROM audit WHERE job_start_time IS NOT NULL GROUP BY 1, 2"""

RUN_LOG_ANOMALIES_SQL = f"""WITH {AUDIT_CTE},
a AS (
  SELECT log_file, job_id, job_step,
         date_diff('second', job_start_time,
           CASE WHEN regexp_matches(job_id, '^[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                THEN TRY_STRPTIME(job_id, '%Y:%m:%d:%H:%M:%S') END) AS id_skew_s,
         job_end_time < job_start_time AS ends_early
  FROM audit WHERE job_start_time IS NOT NULL
)
SELECT * FROM a WHERE id_skew_s <> 0 OR ends_early"""

MODULE_PAIRS_SQL = f"""WITH {AUDIT_CTE},
r AS (
  SELECT DISTINCT job_id, job_step, spark_submit_command, job_start_time, job_end_time, job_status FROM audit
  WHERE job_start_time IS NOT NULL AND job_end_time IS NOT NULL
),
choice AS (
  SELECT x.job_id AS x_id, x.job_start_time AS x_start, x.job_end_time AS x_end, x.job_status AS x_status,
         x.job_step AS x_step, x.spark_submit_command AS x_cmd,
         y.job_id AS y_id, y.job_start_time AS y_start, y.job_end_time AS y_end, y.job_status AS y_status,
         y.spark_submit_command AS y_cmd
  FROM r x JOIN r y ON y.job_step = 'Module_2' AND y.job_start_time >= x.job_end_time
       AND y.job_start_time <= x.job_end_time + INTERVAL 60 SECOND
  WHERE x.job_step = 'Module_1'
  QUALIFY row_number() OVER (PARTITION BY x.job_id, x.job_step, x.spark_submit_command, x.job_start_time, x.job_end_time, x.job_status
                             ORDER BY y.job_start_time, y.job_id, y.spark_submit_command, y.job_end_time, y.job_status) = 1
),
kept AS (
  SELECT * FROM choice
  QUALIFY row_number() OVER (PARTITION BY y_id, y_start, y_end, y_status, y_cmd
                             ORDER BY x_end DESC, x_start DESC, x_id, x_cmd, x_status) = 1
)
SELECT x_start AS extract_start, y_end AS load_end, date_diff('second', x_start, y_end) AS total_s,
       x_status = 'SUCCESS' AND y_status = 'SUCCESS' AS both_ok
FROM kept"""

RUN_LOG_QUARANTINE_SQL = f"""WITH f AS (
  SELECT log_file, line_no, line, string_split(line, ',') AS p FROM run_log_lines
), r AS (
  SELECT *, {_time('p[4]')} AS s, {_time('p[5]')} AS e FROM f
)
SELECT log_file, line_no, line, reason FROM (
  SELECT *, CASE
    WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
    WHEN len(p) <> 6 THEN 'field_count'
    WHEN s IS NULL OR e IS NULL THEN 'bad_time'
    WHEN p[6] NOT IN ('SUCCESS', 'FAILURE') THEN 'bad_status'
    WHEN p[2] NOT IN ('Module_1', 'Module_2') THEN 'bad_step'
    WHEN e < s THEN 'end_before_start'
  END AS reason FROM r
) WHERE reason IS NOT NULL"""

SET_TABLE_LOCATION_SQL = f"""WITH {AUDIT_CTE},
files AS (SELECT log_file, row_number() OVER (ORDER BY log_file) - 1 AS k, count(*) OVER () AS n
          FROM (SELECT DISTINCT log_file FROM audit))
SELECT a.* FROM audit a JOIN files USING (log_file) WHERE k >= floor(n / 2)"""

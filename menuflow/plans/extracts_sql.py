"""SQL statements (DuckDB dialect) stating what the extract-file queries return."""

from __future__ import annotations

from menuflow.layout import LISTING_FIELDS

FILEDATE_FROM_PATH_SQL = """SELECT file_name, substr(file_name, length(file_name) - 18, 15) AS filedate,
  coalesce(regexp_matches(substr(file_name, length(file_name) - 18, 15), '^[0-9]{8}_[0-9]{6}$')
           AND try_strptime(substr(file_name, length(file_name) - 18, 15), '%Y%m%d_%H%M%S') IS NOT NULL, false) AS valid
FROM (SELECT DISTINCT file_name FROM extract_lines)"""

TSV_SCAN_SQL = "SELECT " + ", ".join(
    f"CASE WHEN p[{i + 1}] = chr(92) || chr(78) THEN NULL ELSE p[{i + 1}] END AS {n}" for i, (n, _, _) in enumerate(LISTING_FIELDS)
) + ", source_file, line_no FROM (SELECT string_split(line, chr(9)) AS p, file_name AS source_file, line_no FROM extract_lines)"

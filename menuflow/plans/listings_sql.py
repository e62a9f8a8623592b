"""SQL statements (DuckDB dialect) that state what the listing queries return.

They run over the Parquet tables registered as views under their table
names and serve as independent checks of the Spark plans in ``listings``.
"""

from __future__ import annotations

from menuflow.layout import LISTING_FIELDS

_NUMERIC = r"^([+-]?[0-9]+)(\.[0-9]*)?$"


def _typed(expr: str, typ: str) -> str:
    if typ == "string":
        return expr
    if typ == "double":
        return f"CASE WHEN regexp_matches({expr}, '{_NUMERIC}') THEN TRY_CAST({expr} AS DOUBLE) END"
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[typ]
    return f"CASE WHEN regexp_matches({expr}, '{_NUMERIC}') THEN TRY_CAST(regexp_extract({expr}, '{_NUMERIC}', 1) AS {sql_type}) END"


_TEXT_COLS = ",\n    ".join(f"e.restaurant.{'.'.join(path)} AS {name}" for name, path, _ in LISTING_FIELDS)
_TYPED_COLS = ",\n    ".join(f"{_typed(name, typ)} AS {name}" for name, _, typ in LISTING_FIELDS)
_COLS = ", ".join(name for name, _, _ in LISTING_FIELDS)

# Flat listing text: one row per array element with page, file, fetch time and position.
FLAT_TEXT_CTE = f"""flat_text AS (
  SELECT page_id, source_file, fetched_at, position, {_TEXT_COLS.replace(chr(10) + '    ', ' ')}
  FROM (
    SELECT page_id, source_file, fetched_at,
           generate_subscripts(restaurants, 1) - 1 AS position,
           unnest(restaurants) AS e
    FROM listing_pages
  )
)"""

# Flat listings typed as the table columns.
FLAT_TYPED_CTE = f"""{FLAT_TEXT_CTE},
flat AS (
  SELECT page_id, source_file, fetched_at, CAST(position AS INTEGER) AS position,
    {_TYPED_COLS}
  FROM flat_text
)"""

# One row per res_id: latest fetched_at, then larger page_id, then smaller position.
CURRENT_CTE = f"""{FLAT_TYPED_CTE},
cur AS (
  SELECT {_COLS}, fetched_at FROM flat
  WHERE res_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY fetched_at DESC, page_id DESC, position ASC) = 1
),
cur_city AS (
  SELECT *, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key FROM cur
  WHERE city IS NOT NULL AND regexp_replace(city, '^\\s+|\\s+$', '', 'g') <> ''
),
names AS (
  SELECT country_code AS country_id, min(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country FROM country_codes GROUP BY 1
),
cur_cuisine AS (
  SELECT DISTINCT res_id, cuisine FROM (
    SELECT res_id, lower(regexp_replace(unnest(string_split(cuisines, ',')), '^\\s+|\\s+$', '', 'g')) AS cuisine FROM cur
  ) WHERE cuisine <> ''
)"""

CONFORM_SCHEMA_SQL = f"""WITH {FLAT_TYPED_CTE}
SELECT page_id, position, {_COLS} FROM flat"""

EXPLODE_LISTINGS_SQL = f"""WITH {FLAT_TEXT_CTE}
SELECT page_id, CAST(position AS INTEGER) AS position, res_id, name FROM flat_text"""

LATEST_LISTING_SQL = f"""WITH {CURRENT_CTE}
SELECT * FROM cur"""

LISTINGS_WITH_COUNTRY_SQL = f"""WITH {CURRENT_CTE}
SELECT c.res_id, c.country_id, n.country FROM cur c LEFT JOIN names n ON c.country_id = n.country_id"""

COUNTRY_SUMMARY_SQL = f"""WITH {CURRENT_CTE}
SELECT c.country_id, any_value(n.country) AS country, count(*) AS restaurants,
       count(*) FILTER (WHERE aggregate_rating > 0) AS rated,
       avg(aggregate_rating) FILTER (WHERE aggregate_rating > 0) AS avg_rating,
       CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes
FROM cur c LEFT JOIN names n ON c.country_id = n.country_id
GROUP BY c.country_id"""

CITY_SUMMARY_SQL = f"""WITH {CURRENT_CTE}
SELECT city_key, count(*) AS restaurants,
       avg(aggregate_rating) FILTER (WHERE aggregate_rating > 0) AS avg_rating,
       quantile_cont(CAST(average_cost_for_two AS DOUBLE), 0.5) AS median_cost
FROM cur_city GROUP BY city_key"""

CUISINE_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT cuisine, count(*) AS restaurants FROM cur_cuisine GROUP BY cuisine"""

TOP_CUISINES_PER_CITY_SQL = f"""WITH {CURRENT_CTE},
counts AS (
  SELECT city_key, cuisine, count(*) AS restaurants
  FROM cur_city JOIN cur_cuisine USING (res_id) GROUP BY 1, 2
)
SELECT city_key, CAST(rank AS INTEGER) AS rank, cuisine, restaurants FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY restaurants DESC, cuisine ASC) AS rank FROM counts
) WHERE rank <= 5"""

TOP_RATED_PER_CITY_SQL = f"""WITH {CURRENT_CTE}
SELECT city_key, CAST(rank AS INTEGER) AS rank, res_id, name, aggregate_rating, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY aggregate_rating DESC, votes DESC, res_id ASC) AS rank
  FROM cur_city WHERE aggregate_rating > 0 AND votes >= 50
) WHERE rank <= 10"""

RATING_TEXT_DISTRIBUTION_SQL = f"""WITH {CURRENT_CTE}
SELECT country_id, rating_text, count(*) AS restaurants FROM cur GROUP BY 1, 2"""

COST_BY_PRICE_RANGE_SQL = f"""WITH {CURRENT_CTE}
SELECT currency, price_range, count(*) AS restaurants, count(average_cost_for_two) AS priced,
       min(average_cost_for_two) AS min_cost, max(average_cost_for_two) AS max_cost,
       avg(average_cost_for_two) AS avg_cost
FROM cur GROUP BY 1, 2"""

PAGE_COUNT_RECONCILIATION_SQL = """SELECT page_id, source_file, results_shown, actual FROM (
  SELECT page_id, source_file, results_shown,
         CAST(CASE WHEN restaurants IS NULL THEN 0 ELSE len(restaurants) END AS INTEGER) AS actual
  FROM listing_pages
) WHERE results_shown IS DISTINCT FROM actual"""

COUNTRY_LOOKUP_VALIDATION_SQL = f"""WITH {FLAT_TYPED_CTE},
used AS (SELECT country_id AS country_code, count(*) AS listings FROM flat WHERE country_id IS NOT NULL GROUP BY 1),
codes AS (SELECT country_code, count(*) AS names FROM country_codes GROUP BY 1)
SELECT country_code, 'repeated' AS issue, names, CAST(NULL AS BIGINT) AS listings FROM codes WHERE names > 1
UNION ALL
SELECT country_code, 'unused', NULL, NULL FROM codes WHERE country_code NOT IN (SELECT country_code FROM used)
UNION ALL
SELECT country_code, 'missing', NULL, listings FROM used WHERE country_code NOT IN (SELECT country_code FROM codes WHERE country_code IS NOT NULL)"""

DEDUPE_FLAT_LISTINGS_SQL = f"""WITH {FLAT_TYPED_CTE}
SELECT DISTINCT page_id, position, {_COLS} FROM flat"""

DELIVERY_SHARE_BY_CITY_SQL = f"""WITH {CURRENT_CTE}
SELECT city_key, count(*) AS restaurants,
       avg(CASE WHEN has_online_delivery IN (0, 1) THEN CAST(has_online_delivery = 1 AS DOUBLE) END) AS delivery_share,
       avg(CASE WHEN has_table_booking IN (0, 1) THEN CAST(has_table_booking = 1 AS DOUBLE) END) AS booking_share
FROM cur_city GROUP BY city_key"""

CHAIN_RESTAURANTS_SQL = f"""WITH {CURRENT_CTE},
keyed AS (
  SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'), ' ')) AS name_key,
         CASE WHEN regexp_replace(city, '^\\s+|\\s+$', '', 'g') <> '' THEN lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) END AS city_key,
         aggregate_rating
  FROM cur
)
SELECT name_key, count(*) AS restaurants, count(DISTINCT city_key) AS cities,
       avg(aggregate_rating) FILTER (WHERE aggregate_rating > 0) AS avg_rating
FROM keyed WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(*) >= 5"""

LOCALITY_RANKINGS_SQL = f"""WITH {CURRENT_CTE},
counts AS (
  SELECT city_key, regexp_replace(locality, '^\\s+|\\s+$', '', 'g') AS locality, count(*) AS restaurants
  FROM cur_city WHERE locality IS NOT NULL AND regexp_replace(locality, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY 1, 2
)
SELECT city_key, CAST(rank AS INTEGER) AS rank, locality, restaurants FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY restaurants DESC, locality ASC) AS rank FROM counts
) WHERE rank <= 3"""

_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

GEO_GRID_DENSITY_SQL = f"""WITH {CURRENT_CTE},
pts AS (
  SELECT CASE WHEN regexp_matches(longitude, '{_DEC}') THEN TRY_CAST(longitude AS DOUBLE) END AS lon,
         CASE WHEN regexp_matches(latitude, '{_DEC}') THEN TRY_CAST(latitude AS DOUBLE) END AS lat
  FROM cur
)
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell, count(*) AS restaurants
FROM pts
WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 1, 2"""

VOTES_WEIGHTED_RATING_BY_CUISINE_SQL = f"""WITH {CURRENT_CTE}
SELECT cuisine, count(*) AS restaurants, sum(votes) AS votes,
       sum(aggregate_rating * votes) / sum(votes) AS weighted_rating
FROM cur JOIN cur_cuisine USING (res_id)
WHERE aggregate_rating > 0 AND votes > 0
GROUP BY cuisine"""

REPEATED_PAGES_SQL = """SELECT page_id, count(*) AS copies, count(DISTINCT p) = 1 AS identical
FROM (SELECT page_id, listing_pages AS p FROM listing_pages) GROUP BY page_id HAVING count(*) > 1"""

MONTHLY_RESTAURANT_CHURN_SQL = f"""WITH {FLAT_TYPED_CTE},
seen AS (
  SELECT DISTINCT res_id, date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS m
  FROM flat WHERE res_id IS NOT NULL
),
firsts AS (SELECT res_id, min(m) AS m FROM seen GROUP BY 1)
SELECT strftime(s.m, '%Y-%m') AS month, count(*) AS seen,
       (SELECT count(*) FROM firsts f WHERE f.m = s.m) AS new,
       (SELECT count(*) FROM seen p WHERE p.m = s.m - INTERVAL 1 MONTH
          AND p.res_id NOT IN (SELECT res_id FROM seen q WHERE q.m = s.m)) AS gone
FROM seen s GROUP BY s.m"""

LATE_ARRIVAL_REPORT_SQL = """WITH pages AS (
  SELECT DISTINCT ON (page_id) page_id, fetched_at, arrived_at FROM listing_pages
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS pages,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(fetched_at) > 86400000000) AS late_pages,
       max(epoch_us(arrived_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_delay_hours
FROM pages GROUP BY 1"""

BATCH_STAMP_SQL = """WITH files AS (
  SELECT source_file, count(*) AS pages FROM listing_pages GROUP BY 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY source_file) - 1 AS INTEGER) AS ordinal FROM files
)
SELECT source_file, ordinal,
       strftime(TIMESTAMP '2024-01-05 09:00:00' + ordinal * INTERVAL 1 SECOND, '%Y%m%d_%H%M%S') AS filedate, pages
FROM ranked"""

FLATTEN_PAGES_TO_EXTRACT_SQL = f"""WITH {FLAT_TEXT_CTE},
ranked AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) - 1 AS ordinal
  FROM (SELECT DISTINCT source_file FROM listing_pages)
)
SELECT {_COLS}, f.source_file,
       strftime(TIMESTAMP '2024-01-05 09:00:00' + r.ordinal * INTERVAL 1 SECOND, '%Y%m%d_%H%M%S') AS filedate
FROM flat_text f JOIN ranked r USING (source_file)"""

ARRAY_FIELD_PLUCK_SQL = """SELECT page_id,
  CASE WHEN restaurants IS NULL THEN NULL ELSE list_transform(restaurants, lambda x: x.restaurant.R.res_id) END AS res_ids
FROM listing_pages"""

DATA_QUALITY_REPORT_SQL = f"""WITH {FLAT_TEXT_CTE},
both_forms AS (
  SELECT source_file, {", ".join(f"{n} AS x_{n}, {_typed(n, t)} AS y_{n}" for n, _, t in LISTING_FIELDS)}
  FROM flat_text
)
SELECT source_file, column_name, count(*) AS rows,
       count(*) FILTER (WHERE y IS NULL) AS nulls,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NULL AND is_num) AS unparsable
FROM (
  {" UNION ALL ".join(f"SELECT source_file, '{n}' AS column_name, x_{n} AS x, CAST(y_{n} AS VARCHAR) AS y, {str(t != 'string').upper()} AS is_num FROM both_forms" for n, _, t in LISTING_FIELDS)}
) GROUP BY 1, 2"""

BATCH_DIFF_SQL = f"""WITH {FLAT_TYPED_CTE},
ranked AS (
  SELECT source_file, strftime(TIMESTAMP '2024-01-05 09:00:00' + (row_number() OVER (ORDER BY source_file) - 1) * INTERVAL 1 SECOND, '%Y%m%d_%H%M%S') AS filedate
  FROM (SELECT DISTINCT source_file FROM listing_pages)
),
stamped AS (SELECT f.*, r.filedate FROM flat f JOIN ranked r USING (source_file)),
present AS (SELECT filedate, row_number() OVER (ORDER BY filedate) AS k FROM (SELECT DISTINCT filedate FROM stamped)),
vals AS (
  SELECT DISTINCT p.k, s.res_id,
    {", ".join(f"s.{n}" for n, _, _ in LISTING_FIELDS if n != "res_id")}
  FROM stamped s JOIN present p USING (filedate) WHERE s.res_id IS NOT NULL
),
ids AS (SELECT DISTINCT k, res_id FROM vals),
pairs AS (
  SELECT l.k, l.filedate, e.filedate AS previous_filedate FROM present l JOIN present e ON e.k = l.k - 1
),
both_sides AS (
  SELECT a.k, a.res_id FROM ids a JOIN ids b ON b.k = a.k - 1 AND a.res_id = b.res_id
),
changed AS (
  SELECT k, count(*) AS changed FROM both_sides bs
  WHERE EXISTS (
    (SELECT * EXCLUDE (k) FROM vals v WHERE v.k = bs.k AND v.res_id = bs.res_id
     EXCEPT SELECT * EXCLUDE (k) FROM vals v WHERE v.k = bs.k - 1 AND v.res_id = bs.res_id)
    UNION ALL
    (SELECT * EXCLUDE (k) FROM vals v WHERE v.k = bs.k - 1 AND v.res_id = bs.res_id
     EXCEPT SELECT * EXCLUDE (k) FROM vals v WHERE v.k = bs.k AND v.res_id = bs.res_id)
  )
  GROUP BY k
)
SELECT p.filedate, p.previous_filedate,
  (SELECT count(*) FROM ids a WHERE a.k = p.k AND a.res_id NOT IN (SELECT res_id FROM ids b WHERE b.k = p.k - 1)) AS added,
  (SELECT count(*) FROM ids a WHERE a.k = p.k - 1 AND a.res_id NOT IN (SELECT res_id FROM ids b WHERE b.k = p.k)) AS removed,
  coalesce(c.changed, 0) AS changed
FROM pairs p LEFT JOIN changed c USING (k)"""

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

QUARANTINE_INVALID_LISTINGS_SQL = f"""WITH {FLAT_TEXT_CTE},
both_forms AS (
  SELECT page_id, CAST(position AS INTEGER) AS position,
    {", ".join(f"{n} AS x_{n}, {_typed(n, t)} AS {n}" for n, _, t in LISTING_FIELDS)}
  FROM flat_text
),
pts AS (
  SELECT *,
    CASE WHEN regexp_matches(longitude, '{_DECIMAL}') THEN TRY_CAST(longitude AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(latitude, '{_DECIMAL}') THEN TRY_CAST(latitude AS DOUBLE) END AS lat
  FROM both_forms
)
SELECT page_id, position, res_id, CASE
  WHEN {" AND ".join(f"{n} IS NULL" for n, _, _ in LISTING_FIELDS)} THEN 'null_listing'
  WHEN res_id IS NULL THEN 'no_res_id'
  WHEN {" OR ".join(f"(x_{n} IS NOT NULL AND {n} IS NULL)" for n, _, t in LISTING_FIELDS if t != "string")} THEN 'bad_number'
  WHEN country_id IS NULL OR country_id NOT IN (SELECT country_code FROM country_codes WHERE country_code IS NOT NULL) THEN 'unknown_country'
  WHEN lon IS NULL OR lat IS NULL OR (lon = 0 AND lat = 0) OR lon NOT BETWEEN -180 AND 180 OR lat NOT BETWEEN -90 AND 90 THEN 'bad_coordinates'
END AS reason
FROM pts"""

EXPORT_LISTINGS_TSV_SQL = f"""WITH {FLAT_TEXT_CTE}
SELECT {_COLS}, source_file FROM flat_text"""

LISTING_CHANGE_HISTORY_SQL = f"""WITH {FLAT_TYPED_CTE},
obs AS (
  SELECT res_id, fetched_at, page_id, position, aggregate_rating, rating_text, average_cost_for_two, price_range,
    lag(struct_pack(aggregate_rating, rating_text, average_cost_for_two, price_range))
      OVER (PARTITION BY res_id ORDER BY fetched_at, page_id, position) AS prev,
    row_number() OVER (PARTITION BY res_id ORDER BY fetched_at, page_id, position) AS n
  FROM flat WHERE res_id IS NOT NULL AND fetched_at IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN n = 1 OR prev.aggregate_rating IS DISTINCT FROM aggregate_rating
                   OR prev.rating_text IS DISTINCT FROM rating_text
                   OR prev.average_cost_for_two IS DISTINCT FROM average_cost_for_two
                   OR prev.price_range IS DISTINCT FROM price_range THEN 1 ELSE 0 END AS new_version
  FROM obs
),
versioned AS (
  SELECT *, sum(new_version) OVER (PARTITION BY res_id ORDER BY fetched_at, page_id, position ROWS UNBOUNDED PRECEDING) AS version FROM flagged
),
versions AS (
  SELECT res_id, CAST(version AS INTEGER) AS version, min(fetched_at) AS valid_from,
         any_value(aggregate_rating) AS aggregate_rating, any_value(rating_text) AS rating_text,
         any_value(average_cost_for_two) AS average_cost_for_two, any_value(price_range) AS price_range
  FROM versioned GROUP BY 1, 2
)
SELECT res_id, version, valid_from, lead(valid_from) OVER (PARTITION BY res_id ORDER BY version) AS valid_to,
       aggregate_rating, rating_text, average_cost_for_two, price_range,
       lead(valid_from) OVER (PARTITION BY res_id ORDER BY version) IS NULL AS is_current
FROM versions"""

APPROX_EXACT_DISTINCT_SQL = f"""WITH {FLAT_TYPED_CTE}
SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key, count(DISTINCT res_id) AS restaurants
FROM flat WHERE res_id IS NOT NULL AND city IS NOT NULL AND regexp_replace(city, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY 1"""

STALE_RESTAURANTS_SQL = f"""WITH {CURRENT_CTE},
newest AS (SELECT max(fetched_at) AS newest FROM listing_pages)
SELECT city_key, count(*) AS restaurants,
       count(*) FILTER (WHERE epoch_us(fetched_at) < epoch_us(newest) - 30 * 86400000000) AS stale,
       min(fetched_at) AS oldest_fetch
FROM cur_city, newest GROUP BY city_key"""

RATING_TEXT_MISMATCH_SQL = f"""WITH {CURRENT_CTE},
lab AS (SELECT * FROM cur WHERE aggregate_rating > 0 AND rating_text IS NOT NULL),
counts AS (SELECT aggregate_rating, rating_text, count(*) AS n FROM lab GROUP BY 1, 2),
model AS (
  SELECT aggregate_rating, rating_text AS band FROM counts
  QUALIFY row_number() OVER (PARTITION BY aggregate_rating ORDER BY n DESC, rating_text) = 1
)
SELECT l.res_id, l.aggregate_rating, l.rating_text, m.band AS expected_band
FROM lab l JOIN model m USING (aggregate_rating) WHERE l.rating_text <> m.band"""

CITY_NAME_VARIANTS_SQL = f"""WITH {FLAT_TEXT_CTE},
keyed AS (
  SELECT city, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key FROM flat_text
  WHERE city IS NOT NULL AND regexp_replace(city, '^\\s+|\\s+$', '', 'g') <> ''
),
per_spelling AS (SELECT city_key, city, count(*) AS n FROM keyed GROUP BY 1, 2)
SELECT city_key, count(*) AS spellings, sum(n) AS listings,
       arg_min(city, struct_pack(m := -n, c := city)) AS main_spelling
FROM per_spelling GROUP BY city_key"""

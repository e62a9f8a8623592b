"""SQL statements (DuckDB dialect) that state what the queries of ``market`` return."""

from __future__ import annotations

from menuflow.layout import LISTING_FIELDS
from menuflow.plans.listings_sql import CURRENT_CTE, FLAT_TYPED_CTE

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TRIMMED = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"


def _number(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_DECIMAL}') THEN TRY_CAST({column} AS DOUBLE) END"


def _plausible(lon: str, lat: str) -> str:
    return f"(coalesce({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90 AND NOT ({lon} = 0 AND {lat} = 0), false))"


NEARBY_COMPETITORS_SQL = f"""WITH {CURRENT_CTE},
places AS (
  SELECT res_id, {_number('latitude')} AS lat, {_number('longitude')} AS lon, (SELECT list(cuisine) FROM cur_cuisine c WHERE c.res_id = cur.res_id) AS cuisines FROM cur
),
usable AS (SELECT * FROM places WHERE cuisines IS NOT NULL AND {_plausible('lon', 'lat')}),
pairs AS (
  SELECT a.res_id, b.res_id AS other,
         2 * 6371 * asin(sqrt(least(1, power(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM usable a JOIN usable b ON a.res_id <> b.res_id AND abs(a.lat - b.lat) < 0.01 AND list_has_any(a.cuisines, b.cuisines)
),
near AS (SELECT res_id, count(*) AS n, min((km, other)) AS best FROM pairs WHERE km <= 1 GROUP BY res_id)
SELECT res_id, coalesce(n, 0) AS competitors, best[2] AS nearest_id, best[1] AS nearest_km FROM usable LEFT JOIN near USING (res_id)"""

SEARCH_RANK_HISTORY_SQL = f"""WITH {FLAT_TYPED_CTE},
pages AS (SELECT DISTINCT page_id, search_city, results_start FROM listing_pages),
monthly AS (
  SELECT search_city, res_id, CAST(date_trunc('month', fetched_at) AS DATE) AS month,
         count(DISTINCT page_id) AS pages, min(CAST(results_start AS BIGINT) + position + 1) AS best_rank
  FROM flat JOIN pages USING (page_id) WHERE res_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.best_rank - m.best_rank AS places_gained
FROM monthly m LEFT JOIN monthly p
  ON p.search_city = m.search_city AND p.res_id = m.res_id AND p.month + INTERVAL 1 MONTH = m.month"""


def _master_columns() -> str:
    filled = {n: f"{n} IS NOT NULL" + (f" AND trim({n}, ' ') <> ''" if kind == "string" else "") for n, _, kind in LISTING_FIELDS}
    filled["country_id"] = "country_id IN (SELECT country_code FROM country_codes)"
    filled["longitude"] = filled["latitude"] = _plausible(f"({_number('longitude')})", f"({_number('latitude')})")
    filled["aggregate_rating"] = filled["rating_text"] = f"{filled['aggregate_rating']} AND {filled['rating_text']}"
    return ", ".join(f"arg_max({n}, (fetched_at, page_id, -position)) FILTER (WHERE {filled[n]}) AS {n}" for n in filled if n != "res_id")


RESTAURANT_MASTER_RECORDS_SQL = f"""WITH {FLAT_TYPED_CTE}
SELECT res_id, {_master_columns()}, max(fetched_at) AS fetched_at FROM flat WHERE res_id IS NOT NULL GROUP BY res_id"""

MONTH_END_RESTATEMENT_SQL = f"""WITH {FLAT_TYPED_CTE},
arrivals AS (SELECT page_id, min(arrived_at) AS arrived_at FROM listing_pages GROUP BY page_id),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), INTERVAL 1 MONTH)) AS month
  FROM listing_pages
),
known AS (
  SELECT month, late, res_id, city, aggregate_rating,
         row_number() OVER (PARTITION BY month, late, res_id ORDER BY fetched_at DESC, page_id DESC, position) AS nth
  FROM flat JOIN arrivals USING (page_id), months, (VALUES (false), (true)) AS views (late)
  WHERE res_id IS NOT NULL AND fetched_at < month + INTERVAL 1 MONTH AND (late OR arrived_at < month + INTERVAL 1 MONTH)
)
SELECT CAST(month AS DATE) AS month, lower({_TRIMMED.format('city')}) AS city_key,
       count(*) FILTER (WHERE NOT late) AS restaurants_reported, count(*) FILTER (WHERE late) AS restaurants_revised,
       avg(aggregate_rating) FILTER (WHERE NOT late AND aggregate_rating > 0) AS avg_rating_reported,
       avg(aggregate_rating) FILTER (WHERE late AND aggregate_rating > 0) AS avg_rating_revised
FROM known WHERE nth = 1 AND {_TRIMMED.format('city')} <> '' GROUP BY ALL"""

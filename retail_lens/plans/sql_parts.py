"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""



def is_nan(column: str) -> str:
    """NaN test that also catches NaN payloads DuckDB's ``isnan`` misses."""
    return f"(lower(CAST({column} AS VARCHAR)) LIKE '%nan%')"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN {is_nan(column)} THEN NULL ELSE {column} END"


#: Line revenue with NaN as NULL.
REVENUE = nan_to_null("line_value_aed")

#: 'YYYY-MM' of the purchase time.
MONTH = "strftime(order_datetime, '%Y-%m')"

#: Dashboard age band of ``age``.
AGE_BAND = """CASE
  WHEN age BETWEEN 0 AND 17 THEN '<18'
  WHEN age BETWEEN 18 AND 24 THEN '18-24'
  WHEN age BETWEEN 25 AND 34 THEN '25-34'
  WHEN age BETWEEN 35 AND 44 THEN '35-44'
  WHEN age BETWEEN 45 AND 54 THEN '45-54'
  WHEN age BETWEEN 55 AND 64 THEN '55-64'
  WHEN age BETWEEN 65 AND 120 THEN '65+'
END"""


def top_n_sql(key: str, n: int, measure: str = REVENUE) -> str:
    """Top ``n`` groups of ``key`` by summed ``measure``, NULL key kept."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank, {key}, value
FROM (SELECT {key}, CAST(coalesce(sum({measure}), 0) AS DOUBLE) AS value FROM order_lines GROUP BY {key})
ORDER BY value DESC, {key} ASC NULLS LAST
LIMIT {n}"""


def share_with_others_sql(key: str, n: int = 8) -> str:
    """Top ``n`` groups plus an Others row, shares of the grand total."""
    return f"""
WITH g AS (SELECT CAST({key} AS VARCHAR) AS key, coalesce(sum({REVENUE}), 0) AS value
           FROM order_lines GROUP BY 1),
r AS (SELECT key, value, row_number() OVER (ORDER BY value DESC, key ASC NULLS LAST) AS rn FROM g),
t AS (SELECT sum(value) AS total FROM g),
rows AS (
  SELECT CAST(rn AS INTEGER) AS rank, key, false AS is_others, CAST(value AS DOUBLE) AS value FROM r WHERE rn <= {n}
  UNION ALL
  SELECT CAST((SELECT count(*) FROM r WHERE rn <= {n}) + 1 AS INTEGER), 'Others', true,
         CAST(coalesce((SELECT sum(value) FROM r WHERE rn > {n}), 0) AS DOUBLE))
SELECT rank, key, is_others, value,
       CASE WHEN t.total <> 0 THEN 100.0 * value / t.total END AS share_pct
FROM rows, t ORDER BY rank"""

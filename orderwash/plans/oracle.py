"""Independent SQL statements of what each fixed-result job returns.

They are written for DuckDB over the raw tables registered as views under
their own names (``order_rows``, ``customer_versions``, ``products``,
``order_csv_lines``), using window functions and ``EXISTS`` rather than the
operators the Spark jobs use, so a test that compares the two checks the
semantics rather than repeating the implementation.  Money is summed
exactly at two decimals; the mean order value is computed in whole cents.
"""

from __future__ import annotations

TS_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
DATE_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _parsed_ts(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {TS_SHAPE}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def _parsed_day(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {DATE_SHAPE}) THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


def _amount_ok(col: str) -> str:
    return f"COALESCE({col} IS NOT NULL AND isfinite({col}) AND {col} > 0, false)"


def _cents(col: str) -> str:
    """An amount at two decimals, half up from its shortest decimal text (Spark's cast rule)."""
    return f"CAST(ROUND(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


MONEY = f"CAST(SUM({_cents('amount')}) AS DECIMAL(18,2))"

# The cleaning steps as common table expressions.
CLEANING_CTES_SQL = f"""
dedup AS (
  SELECT order_id, customer_id, product_id, amount, ts, country, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at ASC NULLS LAST,
      customer_id ASC NULLS LAST, product_id ASC NULLS LAST, amount ASC NULLS LAST, ts ASC NULLS LAST,
      country ASC NULLS LAST) AS rn
    FROM order_rows) WHERE rn = 1),
latest_customers AS (
  SELECT customer_id, name, country, signup_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_parsed_day('signup_date')} DESC NULLS LAST,
      name ASC NULLS LAST, country ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
    FROM customer_versions) WHERE rn = 1),
tagged AS (
  SELECT d.*, {_parsed_ts('d.ts')} AS ts_parsed,
    EXISTS (SELECT 1 FROM latest_customers c WHERE c.customer_id = d.customer_id) AS known_customer,
    {_amount_ok('d.amount')} AS amount_ok
  FROM dedup d),
staged AS (
  SELECT *, CASE WHEN NOT amount_ok THEN 'bad_amount' WHEN ts_parsed IS NULL THEN 'bad_timestamp'
                 WHEN NOT known_customer THEN 'orphan' ELSE 'clean' END AS outcome
  FROM tagged),
clean_orders AS (
  SELECT customer_id, order_id, product_id, amount, country, ts_parsed AS ts FROM staged WHERE outcome = 'clean'),
orphan_orders AS (
  SELECT customer_id, order_id, product_id, amount, country, ts_parsed AS ts FROM staged WHERE outcome = 'orphan')
"""


def with_cleaning(select: str) -> str:
    """Prefix a statement with the cleaning CTEs (it may add its own after a comma)."""
    body = select.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {CLEANING_CTES_SQL}, {body[5:]}"
    return f"WITH {CLEANING_CTES_SQL} {body}"


CLEAN_ORDERS_SQL = with_cleaning("SELECT * FROM clean_orders")
ORPHAN_ORDERS_SQL = with_cleaning("SELECT * FROM orphan_orders")
LATEST_CUSTOMERS_SQL = with_cleaning("SELECT * FROM latest_customers")
CUSTOMER_PROJECTION_SQL = with_cleaning(
    "SELECT customer_id, name, country AS customer_country, signup_date FROM latest_customers")
DEDUP_ORDERS_SQL = with_cleaning("SELECT * FROM dedup")
VALID_AMOUNTS_SQL = f"SELECT * FROM order_rows WHERE {_amount_ok('amount')}"
BAD_AMOUNTS_SQL = f"SELECT * FROM order_rows WHERE NOT {_amount_ok('amount')}"
PARSE_TIMESTAMPS_SQL = f"""
SELECT order_id, customer_id, product_id, amount, {_parsed_ts('ts')} AS ts, country, loaded_at
FROM order_rows WHERE {_parsed_ts('ts')} IS NOT NULL"""
BAD_TIMESTAMPS_SQL = f"SELECT * FROM order_rows WHERE {_parsed_ts('ts')} IS NULL"
MATCHED_ORDERS_SQL = """
SELECT * FROM order_rows o
WHERE EXISTS (SELECT 1 FROM customer_versions c WHERE c.customer_id = o.customer_id)"""

QUALITY_LEDGER_SQL = with_cleaning("""
SELECT
  (SELECT COUNT(*) FROM order_rows) AS orders_start,
  (SELECT COUNT(*) FROM customer_versions) AS customers_start,
  (SELECT COUNT(*) FROM products) AS products_start,
  (SELECT COUNT(*) FROM staged) AS orders_after_dedup,
  (SELECT COUNT(*) FROM order_rows) - (SELECT COUNT(*) FROM staged) AS duplicates_removed,
  (SELECT COUNT(*) FROM staged WHERE outcome = 'bad_amount') AS bad_amount_removed,
  (SELECT COUNT(*) FROM staged WHERE outcome <> 'bad_amount') AS orders_after_amount_filter,
  (SELECT COUNT(*) FROM staged WHERE outcome = 'bad_timestamp') AS bad_timestamp_removed,
  (SELECT COUNT(*) FROM staged WHERE outcome IN ('orphan', 'clean')) AS orders_after_ts_filter,
  (SELECT COUNT(*) FROM customer_versions) - (SELECT COUNT(*) FROM latest_customers) AS customer_dupes_removed,
  (SELECT COUNT(*) FROM latest_customers) AS clean_customers_count,
  (SELECT COUNT(*) FROM orphan_orders) AS orphans_set_aside,
  (SELECT COUNT(*) FROM clean_orders) AS clean_rows_remaining
""")

RECONCILIATION_SQL = with_cleaning("""
SELECT
  (SELECT COUNT(*) FROM order_rows) AS orders_start,
  (SELECT COUNT(*) FROM order_rows) - (SELECT COUNT(*) FROM staged) AS duplicates_removed,
  (SELECT COUNT(*) FROM staged WHERE outcome = 'bad_amount') AS bad_amount_removed,
  (SELECT COUNT(*) FROM staged WHERE outcome = 'bad_timestamp') AS bad_timestamp_removed,
  (SELECT COUNT(*) FROM staged WHERE outcome IN ('orphan', 'clean')) AS orders_after_ts_filter,
  (SELECT COUNT(*) FROM orphan_orders) AS orphans_counted,
  (SELECT COUNT(*) FROM clean_orders) AS clean_counted,
  true AS accounting_ok,
  true AS split_ok
""")

MULTI_DEFECT_ORDERS_SQL = with_cleaning("""
SELECT order_id, NOT amount_ok AS bad_amount, ts_parsed IS NULL AS bad_ts, NOT known_customer AS orphan,
  CASE WHEN NOT amount_ok THEN 'amount' WHEN ts_parsed IS NULL THEN 'timestamp' ELSE 'orphan' END AS first_defect
FROM tagged
WHERE CAST(NOT amount_ok AS INTEGER) + CAST(ts_parsed IS NULL AS INTEGER) + CAST(NOT known_customer AS INTEGER) >= 2
""")

DUPLICATE_ORDER_CONFLICTS_SQL = """
SELECT order_id, COUNT(*) AS copies,
  COUNT(DISTINCT (customer_id, product_id, amount, ts, country)) AS versions,
  COUNT(DISTINCT (customer_id, product_id, amount, ts, country)) > 1 AS conflicting
FROM order_rows WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) >= 2"""

CUSTOMER_VERSION_AUDIT_SQL = with_cleaning(f"""
SELECT v.customer_id, COUNT(*) AS versions,
  COUNT(DISTINCT (v.name, v.country, v.signup_date)) AS distinct_versions,
  COUNT(*) FILTER (WHERE {_parsed_day('v.signup_date')} IS NULL) AS bad_dates,
  ANY_VALUE(l.signup_date) AS kept_signup_date
FROM customer_versions v LEFT JOIN latest_customers l ON l.customer_id = v.customer_id
WHERE v.customer_id IS NOT NULL
GROUP BY v.customer_id
HAVING COUNT(*) > 1 OR COUNT(*) FILTER (WHERE {_parsed_day('v.signup_date')} IS NULL) > 0
""")

QUALITY_LEDGER_BY_LOAD_DAY_SQL = with_cleaning("""
WITH received AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, COUNT(*) AS rows_in
  FROM order_rows GROUP BY 1),
kept AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, COUNT(*) AS survivors,
    COUNT(*) FILTER (WHERE outcome = 'bad_amount') AS bad_amounts,
    COUNT(*) FILTER (WHERE outcome = 'bad_timestamp') AS bad_timestamps,
    COUNT(*) FILTER (WHERE outcome = 'orphan') AS orphans,
    COUNT(*) FILTER (WHERE outcome = 'clean') AS clean
  FROM staged GROUP BY 1)
SELECT r.load_date, r.rows_in, r.rows_in - COALESCE(k.survivors, 0) AS duplicates,
  COALESCE(k.bad_amounts, 0) AS bad_amounts, COALESCE(k.bad_timestamps, 0) AS bad_timestamps,
  COALESCE(k.orphans, 0) AS orphans, COALESCE(k.clean, 0) AS clean
FROM received r LEFT JOIN kept k USING (load_date)
""")

DAILY_REVENUE_ON_TIME_SQL = with_cleaning(f"""
WITH c AS (
  SELECT CAST(ts_parsed AS DATE) AS order_date, amount,
    (loaded_at AT TIME ZONE 'UTC') < CAST(CAST(ts_parsed AS DATE) + INTERVAL 8 DAY AS TIMESTAMP) AS on_time
  FROM staged WHERE outcome = 'clean')
SELECT order_date,
  COALESCE(CAST(SUM({_cents('amount')}) FILTER (WHERE on_time) AS DECIMAL(18,2)), 0) AS revenue,
  COUNT(*) FILTER (WHERE on_time) AS orders,
  COUNT(*) FILTER (WHERE NOT on_time) AS late_orders
FROM c GROUP BY order_date
""")

LATE_ORDERS_BY_DELAY_SQL = with_cleaning(f"""
WITH c AS (
  SELECT ts_parsed, amount,
    epoch(loaded_at) - epoch(CAST(ts_parsed AS TIMESTAMP) AT TIME ZONE 'UTC') AS delay
  FROM staged WHERE outcome = 'clean')
SELECT CAST(year(ts_parsed) AS INTEGER) AS year, CAST(month(ts_parsed) AS INTEGER) AS month,
  CASE WHEN delay < 86400 THEN 'under_1_day' WHEN delay < 7 * 86400 THEN '1_to_7_days'
       WHEN delay < 31 * 86400 THEN '7_to_31_days' ELSE 'over_31_days' END AS delay_bucket,
  COUNT(*) AS orders, {MONEY} AS revenue
FROM c GROUP BY 1, 2, 3""")

RESTATED_REVENUE_SQL = with_cleaning(f"""
WITH c AS (
  SELECT CAST(ts_parsed AS DATE) AS order_date, amount,
    (loaded_at AT TIME ZONE 'UTC') < CAST(CAST(ts_parsed AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS in_time
  FROM staged WHERE outcome = 'clean')
SELECT order_date,
  COALESCE(CAST(SUM({_cents('amount')}) FILTER (WHERE in_time) AS DECIMAL(18,2)), 0) AS first_reported_revenue,
  CAST(SUM({_cents('amount')}) AS DECIMAL(18,2)) AS final_revenue,
  CAST(SUM({_cents('amount')}) - COALESCE(SUM({_cents('amount')}) FILTER (WHERE in_time), 0) AS DECIMAL(18,2))
    AS restated_revenue,
  COUNT(*) FILTER (WHERE NOT in_time) AS late_orders
FROM c GROUP BY order_date""")

CUSTOMER_COUNTRY_CHANGES_SQL = with_cleaning("""
WITH changed AS (
  SELECT customer_id, COUNT(*) AS versions, COUNT(DISTINCT country) AS countries
  FROM customer_versions WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING COUNT(DISTINCT country) > 1)
SELECT ch.customer_id, ch.versions, ch.countries, l.country AS kept_country,
  (SELECT COUNT(*) FROM clean_orders c WHERE c.customer_id = ch.customer_id) AS orders
FROM changed ch LEFT JOIN latest_customers l ON l.customer_id = ch.customer_id""")

REVENUE_BY_COUNTRY_SQL = with_cleaning(f"""
SELECT country, {MONEY} AS revenue, COUNT(*) AS orders
FROM clean_orders GROUP BY country ORDER BY revenue DESC, country ASC NULLS LAST""")

REVENUE_BY_COUNTRY_AS_DOUBLE_SQL = with_cleaning(f"""
SELECT country, CAST(SUM({_cents('amount')}) AS DOUBLE) AS revenue, COUNT(*) AS orders
FROM clean_orders GROUP BY country ORDER BY revenue DESC, country ASC NULLS LAST""")

TOP_CUSTOMERS_SQL = with_cleaning(f"""
SELECT c.customer_id, l.name, {MONEY} AS revenue
FROM clean_orders c JOIN latest_customers l ON l.customer_id = c.customer_id
GROUP BY c.customer_id, l.name ORDER BY revenue DESC, c.customer_id ASC LIMIT 10""")

REVENUE_BY_CATEGORY_SQL = with_cleaning(f"""
SELECT p.category, {MONEY} AS revenue
FROM clean_orders c JOIN products p ON p.product_id = c.product_id
GROUP BY p.category ORDER BY revenue DESC, p.category ASC NULLS LAST""")

CATEGORY_REVENUE_ANOMALIES_SQL = with_cleaning(f"""
WITH daily AS (
  SELECT p.category, CAST(c.ts AS DATE) AS order_date, {MONEY} AS revenue
  FROM clean_orders c JOIN products p ON p.product_id = c.product_id GROUP BY ALL),
calendar AS (
  SELECT category, CAST(UNNEST(generate_series((SELECT MIN(order_date) FROM daily), (SELECT MAX(order_date) FROM daily),
    INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM (SELECT DISTINCT category FROM daily)),
series AS (
  SELECT c.category, c.order_date, COALESCE(d.revenue, 0)::DECIMAL(18,2) AS revenue
  FROM calendar c LEFT JOIN daily d ON d.category IS NOT DISTINCT FROM c.category AND d.order_date = c.order_date),
judged AS (
  SELECT *, COUNT(*) OVER w AS seen, SUM(revenue) OVER w AS total, stddev_samp(revenue::DOUBLE) OVER w AS spread
  FROM series
  WINDOW w AS (PARTITION BY category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT category, order_date, revenue, total::DOUBLE / 28 AS expected, spread FROM judged
WHERE seen = 28 AND ABS(revenue * 28 - total)::DOUBLE / 28 > 3 * spread""")

ORPHAN_RECOVERY_SQL = with_cleaning("""
SELECT * FROM orphan_orders o
WHERE EXISTS (SELECT 1 FROM customer_versions_later c WHERE c.customer_id = o.customer_id)""")

ORDER_CORRECTIONS_SQL = with_cleaning(f"""
WITH valid AS (
  SELECT order_id, customer_id, product_id, amount, {_parsed_ts('ts')} AS ts, country, loaded_at FROM order_rows o
  WHERE order_id IS NOT NULL AND {_amount_ok('amount')} AND {_parsed_ts('ts')} IS NOT NULL
    AND EXISTS (SELECT 1 FROM customer_versions c WHERE c.customer_id = o.customer_id)),
newest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC NULLS LAST,
    customer_id ASC NULLS LAST, product_id ASC NULLS LAST, amount, ts, country ASC NULLS LAST) = 1)
SELECT n.order_id, c.amount AS old_amount, n.amount AS new_amount, c.ts AS old_ts, n.ts AS new_ts,
  n.loaded_at AS corrected_at
FROM newest n LEFT JOIN clean_orders c ON c.order_id = n.order_id
WHERE c.order_id IS NULL OR (c.customer_id, c.amount, c.ts) <> (n.customer_id, n.amount, n.ts)
  OR c.product_id IS DISTINCT FROM n.product_id OR c.country IS DISTINCT FROM n.country""")

AOV_BY_SIGNUP_YEAR_SQL = with_cleaning(f"""
WITH j AS (
  SELECT CAST(year({_parsed_day('l.signup_date')}) AS INTEGER) AS signup_year,
    CAST({_cents('c.amount')} * 100 AS BIGINT) AS cents
  FROM clean_orders c JOIN latest_customers l ON l.customer_id = c.customer_id)
SELECT signup_year, CAST((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_order_value
FROM j GROUP BY signup_year ORDER BY signup_year ASC NULLS FIRST""")

MONTHLY_REVENUE_SQL = with_cleaning(f"""
SELECT CAST(month(ts) AS INTEGER) AS month, {MONEY} AS revenue
FROM clean_orders WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1 ORDER BY 1""")

REVENUE_BY_COUNTRY_CATEGORY_SQL = with_cleaning(f"""
SELECT c.country, p.category, {MONEY} AS revenue, COUNT(*) AS orders
FROM clean_orders c JOIN products p ON p.product_id = c.product_id
GROUP BY c.country, p.category""")

BEST_CATEGORY_PER_COUNTRY_SQL = with_cleaning(f"""
WITH pairs AS (
  SELECT c.country, p.category, {MONEY} AS revenue
  FROM clean_orders c JOIN products p ON p.product_id = c.product_id
  GROUP BY c.country, p.category),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, category ASC NULLS LAST) AS rn
  FROM pairs)
SELECT country, category, revenue FROM ranked WHERE rn = 1 ORDER BY country ASC NULLS LAST""")

CUSTOMER_ORDER_SUMMARY_SQL = with_cleaning(f"""
SELECT c.customer_id, l.name, l.country AS customer_country, COUNT(*) AS orders, {MONEY} AS revenue,
  MIN(c.ts) AS first_order_ts, MAX(c.ts) AS last_order_ts
FROM clean_orders c JOIN latest_customers l ON l.customer_id = c.customer_id
GROUP BY c.customer_id, l.name, l.country""")

CUSTOMER_RFM_SCORES_SQL = with_cleaning(f"""
WITH s AS (
  SELECT customer_id, CAST(MAX(ts) AS DATE) AS last_day, COUNT(*) AS orders, {MONEY} AS revenue
  FROM clean_orders GROUP BY customer_id)
SELECT customer_id, CAST((SELECT MAX(last_day) FROM s) - last_day AS INTEGER) AS days_since_last, orders, revenue,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM s""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_cleaning("""
WITH b AS (SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day, product_id FROM clean_orders),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, na.n AS baskets_a, nb.n AS baskets_b,
  CAST(baskets AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, day FROM b)) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = with_cleaning(f"""
WITH s AS (
  SELECT c.customer_id, l.name, l.country AS customer_country, {MONEY} AS revenue
  FROM clean_orders c JOIN latest_customers l ON l.customer_id = c.customer_id
  GROUP BY c.customer_id, l.name, l.country),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_country ORDER BY revenue DESC, customer_id ASC) AS rank
      FROM s)
SELECT customer_country, CAST(rank AS INTEGER) AS rank, customer_id, name, revenue FROM r WHERE rank <= 3""")

MONTHLY_REVENUE_BY_CATEGORY_SQL = with_cleaning(f"""
SELECT CAST(year(c.ts) AS INTEGER) AS year, CAST(month(c.ts) AS INTEGER) AS month, p.category,
  {MONEY} AS revenue, COUNT(*) AS orders
FROM clean_orders c JOIN products p ON p.product_id = c.product_id
GROUP BY 1, 2, 3""")

COHORT_REVENUE_SQL = with_cleaning(f"""
SELECT CAST(year({_parsed_day('l.signup_date')}) AS INTEGER) AS signup_year, CAST(year(c.ts) AS INTEGER) AS order_year,
  COUNT(DISTINCT c.customer_id) AS customers, COUNT(*) AS orders, {MONEY} AS revenue
FROM clean_orders c JOIN latest_customers l ON l.customer_id = c.customer_id
GROUP BY 1, 2""")

UNKNOWN_PRODUCT_ORDERS_SQL = with_cleaning(f"""
SELECT product_id, COUNT(*) AS orders, {MONEY} AS revenue
FROM clean_orders c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
GROUP BY product_id""")

_BAND = """CASE WHEN amount IS NULL OR isnan(amount) THEN NULL WHEN amount > 200 THEN 'large'
  WHEN amount > 50 THEN 'medium' ELSE 'small' END"""

SIZE_BAND_COUNTS_SQL = with_cleaning(f"""
SELECT {_BAND} AS size, COUNT(*) AS count FROM clean_orders GROUP BY 1 ORDER BY 1 ASC NULLS FIRST""")

SIZE_BAND_BY_COUNTRY_SQL = with_cleaning(f"""
SELECT country, {_BAND} AS size, COUNT(*) AS count FROM clean_orders GROUP BY 1, 2""")

REVENUE_BY_CUSTOMER_COUNTRY_SQL = with_cleaning("""
SELECT l.country AS customer_country, SUM(c.amount) AS revenue
FROM clean_orders c JOIN latest_customers l ON l.customer_id = c.customer_id
GROUP BY l.country""")

SKEWED_REVENUE_SQL = with_cleaning("SELECT country, SUM(amount) AS revenue FROM clean_orders GROUP BY country")

RECENT_ORDERS_WITH_CATEGORY_SQL = with_cleaning("""
SELECT c.product_id, c.customer_id, c.order_id, c.amount, c.country, c.ts, p.category, p.unit_price
FROM clean_orders c JOIN products p ON p.product_id = c.product_id
WHERE c.ts >= TIMESTAMP '2025-01-01 00:00:00'""")

CACHED_REVENUE_BY_CATEGORY_SQL = with_cleaning("""
SELECT p.category, SUM(c.amount) AS revenue
FROM clean_orders c JOIN products p ON p.product_id = c.product_id
WHERE c.ts >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY p.category""")

CACHED_ORDERS_BY_MONTH_SQL = with_cleaning("""
SELECT CAST(month(c.ts) AS INTEGER) AS month, COUNT(*) AS count
FROM clean_orders c JOIN products p ON p.product_id = c.product_id
WHERE c.ts >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1""")

KEY_SKEW_PROFILE_SQL = with_cleaning("""
WITH k AS (SELECT CAST(country AS VARCHAR) AS key, COUNT(*) AS rows FROM clean_orders GROUP BY country)
SELECT COUNT(*) AS groups, CAST(median(rows) AS DOUBLE) AS median_rows, MAX(rows) AS max_rows,
  (SELECT key FROM k ORDER BY rows DESC, key ASC NULLS LAST LIMIT 1) AS max_key
FROM k""")

API_SQL_PARITY_SQL = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS DECIMAL(18,2)) AS revenue,
  CAST(NULL AS BIGINT) AS orders WHERE false"""
SIZE_BAND_PARITY_SQL = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS size, CAST(NULL AS BIGINT) AS count WHERE false"""

# Landed CSV text -----------------------------------------------------------------------

_FIELD = "NULLIF(regexp_replace(string_split(line, ',')[{i}], '^\"(.*)\"$', '\\1'), '')"
_LONG = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
_DOUBLE = ("CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST({f} AS DOUBLE) WHEN {f} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
           "WHEN {f} IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE) "
           "WHEN {f} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END")


def _f(i: int) -> str:
    return _FIELD.format(i=i)


CSV_TYPED_SCAN_SQL = f"""
SELECT file_name, line_no,
  {_LONG.format(f=_f(1))} AS order_id,
  {_LONG.format(f=_f(2))} AS customer_id,
  {_LONG.format(f=_f(3))} AS product_id,
  {_DOUBLE.format(f=_f(4))} AS amount,
  {_f(5)} AS ts,
  {_f(6)} AS country
FROM order_csv_lines WHERE line_no <> 1 AND trim(line) <> ''"""

CSV_HEADER_VALIDATION_SQL = """
SELECT file_name,
  MAX(line) FILTER (WHERE line_no = 1) AS header,
  COALESCE(list_transform(string_split(MAX(line) FILTER (WHERE line_no = 1), ','), lambda x: lower(trim(x)))
    = ['order_id', 'customer_id', 'product_id', 'amount', 'ts', 'country'], false) AS header_ok,
  COUNT(*) FILTER (WHERE line_no <> 1 AND trim(line) <> '') AS data_lines
FROM order_csv_lines GROUP BY file_name"""

MALFORMED_CSV_LINES_SQL = f"""
WITH h AS ({CSV_HEADER_VALIDATION_SQL}),
d AS (SELECT l.*, h.header_ok FROM order_csv_lines l LEFT JOIN h USING (file_name)
      WHERE l.line_no <> 1 AND trim(l.line) <> ''),
r AS (
  SELECT file_name, line_no, line,
    CASE WHEN NOT COALESCE(header_ok, false) THEN 'header'
         WHEN len(string_split(line, ',')) <> 6 THEN 'field_count'
         WHEN ({_f(1)} IS NOT NULL AND ({_LONG.format(f=_f(1))}) IS NULL)
           OR ({_f(2)} IS NOT NULL AND ({_LONG.format(f=_f(2))}) IS NULL)
           OR ({_f(3)} IS NOT NULL AND ({_LONG.format(f=_f(3))}) IS NULL)
           OR ({_f(4)} IS NOT NULL AND ({_DOUBLE.format(f=_f(4))}) IS NULL) THEN 'bad_number'
    END AS reason
  FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""

CSV_ORDERS_CLEAN_SQL = with_cleaning(f"""
WITH scanned AS ({CSV_TYPED_SCAN_SQL}),
landed_dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS rn
                 FROM scanned) WHERE rn = 1)
SELECT customer_id, order_id, product_id, amount, country, {_parsed_ts('ts')} AS ts
FROM landed_dedup d
WHERE {_amount_ok('amount')} AND {_parsed_ts('ts')} IS NOT NULL
  AND EXISTS (SELECT 1 FROM latest_customers c WHERE c.customer_id = d.customer_id)""")

NEXT_RUN_SQL = with_cleaning(f"""
WITH scanned AS ({CSV_TYPED_SCAN_SQL}),
known AS (SELECT customer_id FROM customer_versions UNION SELECT customer_id FROM customer_versions_later),
landed AS (SELECT * FROM scanned QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1)
SELECT customer_id, order_id, product_id, amount, country, {_parsed_ts('ts')} AS ts, 'landed' AS origin
FROM landed l
WHERE {_amount_ok('amount')} AND {_parsed_ts('ts')} IS NOT NULL AND EXISTS (SELECT 1 FROM known k WHERE k.customer_id = l.customer_id)
  AND NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id IS NOT DISTINCT FROM l.order_id)
UNION ALL
SELECT customer_id, order_id, product_id, amount, country, ts, 'recovered' FROM orphan_orders o
WHERE EXISTS (SELECT 1 FROM customer_versions_later c WHERE c.customer_id = o.customer_id)""")

# Queries with a fixed result, by name.

ORDERS_WITH_CUSTOMER_AT_ORDER_TIME_SQL = with_cleaning(f"""
WITH dated AS (
  SELECT DISTINCT customer_id, {_parsed_day('signup_date')} AS day, name, country FROM customer_versions WHERE customer_id IS NOT NULL),
firsts AS (
  SELECT customer_id, day, name, country FROM dated WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY name ASC NULLS LAST, country ASC NULLS LAST) = 1)
SELECT o.customer_id, o.order_id, o.product_id, o.amount, o.country, o.ts, v.name AS customer_name, v.country AS customer_country, v.day AS valid_from
FROM clean_orders o ASOF LEFT JOIN firsts v ON o.customer_id = v.customer_id AND CAST(o.ts AS DATE) >= v.day
""")

SALES_CUBE_SQL = with_cleaning(f"""
WITH sold AS (
  SELECT o.country, p.category, CAST(date_trunc('month', o.ts) AS DATE) AS month, o.customer_id, o.amount
  FROM clean_orders o JOIN products p USING (product_id))
SELECT GROUPING(country) = 0 AS by_country, GROUPING(category) = 0 AS by_category, GROUPING(month) = 0 AS by_month, country, category, month,
  COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers, {MONEY} AS revenue
FROM sold GROUP BY CUBE (country, category, month) HAVING COUNT(*) > 0
""")

PRODUCTS_BOUGHT_NEXT_SQL = with_cleaning("""
WITH follows AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(DISTINCT a.customer_id) AS customers
  FROM clean_orders a JOIN clean_orders b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 720 HOURS
  GROUP BY ALL),
buyers AS (SELECT product_id AS product_a, COUNT(DISTINCT customer_id) AS customers_a FROM clean_orders GROUP BY ALL)
SELECT product_a, product_b, customers, customers_a, customers / customers_a AS share FROM follows JOIN buyers USING (product_a)
""")

TIME_TO_NEXT_ORDER_SQL = with_cleaning("""
WITH days AS (SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day FROM clean_orders),
waits AS (
  SELECT c.country, lead(day) OVER (PARTITION BY d.customer_id ORDER BY day) AS next, day, (SELECT MAX(day) FROM days) AS today
  FROM days d JOIN latest_customers c USING (customer_id)),
lengths AS (SELECT country, COALESCE(next, today) - day AS days, next IS NOT NULL AS over FROM waits),
counted AS (
  SELECT l.country, l.days, COUNT(*) FILTER (over) AS ended,
    (SELECT COUNT(*) FROM lengths r WHERE r.country = l.country AND r.days >= l.days) AS at_risk
  FROM lengths l GROUP BY ALL HAVING COUNT(*) FILTER (over) > 0)
SELECT country AS customer_country, CAST(days AS INTEGER) AS days, at_risk, ended,
  (SELECT product(1 - s.ended / s.at_risk) FROM counted s WHERE s.country = c.country AND s.days <= c.days) AS still_waiting
FROM counted c
""")

UPDATE_CUSTOMER_TABLE_SQL = with_cleaning(f"""
WITH old AS (SELECT * FROM latest_customers WHERE customer_id IS NOT NULL),
new AS (
  SELECT customer_id, name, country, signup_date FROM customer_versions_later WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_parsed_day('signup_date')} DESC NULLS LAST,
    name ASC NULLS LAST, country ASC NULLS LAST, signup_date ASC NULLS LAST) = 1)
SELECT COALESCE(o.customer_id, n.customer_id) AS customer_id,
  CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'left' ELSE 'changed' END AS change,
  o.name AS old_name, n.name AS new_name, o.country AS old_country, n.country AS new_country,
  o.signup_date AS old_signup_date, n.signup_date AS new_signup_date
FROM old o FULL JOIN new n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL OR o.name IS DISTINCT FROM n.name
  OR o.country IS DISTINCT FROM n.country OR o.signup_date IS DISTINCT FROM n.signup_date
""")

ORDERS_AWAITING_CUSTOMERS_SQL = with_cleaning("""
SELECT customer_id, order_id, product_id, amount, country, ts_parsed AS ts,
  known_customer OR EXISTS (SELECT 1 FROM customer_versions_later c WHERE c.customer_id = s.customer_id) AS released
FROM staged s WHERE amount_ok AND ts_parsed IS NOT NULL
""")


ORACLE_SQL = {
    "clean_orders": CLEAN_ORDERS_SQL,
    "latest_customers": LATEST_CUSTOMERS_SQL,
    "customer_projection": CUSTOMER_PROJECTION_SQL,
    "dedup_orders": DEDUP_ORDERS_SQL,
    "valid_amounts": VALID_AMOUNTS_SQL,
    "bad_amounts": BAD_AMOUNTS_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "bad_timestamps": BAD_TIMESTAMPS_SQL,
    "matched_orders": MATCHED_ORDERS_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "quality_ledger": QUALITY_LEDGER_SQL,
    "reconciliation": RECONCILIATION_SQL,
    "multi_defect_orders": MULTI_DEFECT_ORDERS_SQL,
    "duplicate_order_conflicts": DUPLICATE_ORDER_CONFLICTS_SQL,
    "customer_version_audit": CUSTOMER_VERSION_AUDIT_SQL,
    "quality_ledger_by_load_day": QUALITY_LEDGER_BY_LOAD_DAY_SQL,
    "daily_revenue_on_time": DAILY_REVENUE_ON_TIME_SQL,
    "late_orders_by_delay": LATE_ORDERS_BY_DELAY_SQL,
    "customer_country_changes": CUSTOMER_COUNTRY_CHANGES_SQL,
    "restated_revenue": RESTATED_REVENUE_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_by_country_sql": REVENUE_BY_COUNTRY_AS_DOUBLE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "aov_by_signup_year": AOV_BY_SIGNUP_YEAR_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "best_category_per_country": BEST_CATEGORY_PER_COUNTRY_SQL,
    "revenue_by_country_category": REVENUE_BY_COUNTRY_CATEGORY_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "monthly_revenue_by_category": MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "cohort_revenue": COHORT_REVENUE_SQL,
    "unknown_product_orders": UNKNOWN_PRODUCT_ORDERS_SQL,
    "orders_with_customer_at_order_time": ORDERS_WITH_CUSTOMER_AT_ORDER_TIME_SQL,
    "update_customer_table": UPDATE_CUSTOMER_TABLE_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "products_bought_next": PRODUCTS_BOUGHT_NEXT_SQL,
    "time_to_next_order": TIME_TO_NEXT_ORDER_SQL,
    "size_band_counts": SIZE_BAND_COUNTS_SQL,
    "size_band_counts_udf": SIZE_BAND_COUNTS_SQL,
    "size_band_by_country": SIZE_BAND_BY_COUNTRY_SQL,
    "size_band_parity": SIZE_BAND_PARITY_SQL,
    "api_sql_parity": API_SQL_PARITY_SQL,
    "revenue_by_customer_country": REVENUE_BY_CUSTOMER_COUNTRY_SQL,
    "customer_country_revenue_merge": REVENUE_BY_CUSTOMER_COUNTRY_SQL,
    "customer_country_revenue_broadcast": REVENUE_BY_CUSTOMER_COUNTRY_SQL,
    "customer_country_revenue_sized": REVENUE_BY_CUSTOMER_COUNTRY_SQL,
    "skewed_revenue": SKEWED_REVENUE_SQL,
    "recent_orders_with_category": RECENT_ORDERS_WITH_CATEGORY_SQL,
    "cached_revenue_by_category": CACHED_REVENUE_BY_CATEGORY_SQL,
    "cached_orders_by_month": CACHED_ORDERS_BY_MONTH_SQL,
    "key_skew_profile": KEY_SKEW_PROFILE_SQL,
    "csv_typed_scan": CSV_TYPED_SCAN_SQL,
    "csv_header_validation": CSV_HEADER_VALIDATION_SQL,
    "malformed_csv_lines": MALFORMED_CSV_LINES_SQL,
    "csv_orders_clean": CSV_ORDERS_CLEAN_SQL,
    "csv_sink_roundtrip": REVENUE_BY_COUNTRY_SQL,
    "quarantine_roundtrip": ORPHAN_ORDERS_SQL,
    "clean_and_report": QUALITY_LEDGER_SQL,
    "clean_and_report_next_run": NEXT_RUN_SQL,
    "orphan_recovery": ORPHAN_RECOVERY_SQL,
    "apply_order_corrections": ORDER_CORRECTIONS_SQL,
    "category_revenue_anomalies": CATEGORY_REVENUE_ANOMALIES_SQL,
    "streaming_orders_await_customers": ORDERS_AWAITING_CUSTOMERS_SQL,
    "streaming_clean_orders": CLEAN_ORDERS_SQL,
    "streaming_orphan_quarantine": ORPHAN_ORDERS_SQL,
    "streaming_revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "streaming_quality_ledger": QUALITY_LEDGER_SQL,
}

"""Reference SQL (DuckDB dialect) for result tables that plain SQL can state.

Each query reads the landing tables registered as views under their own names
(``landing_files``, ``customer_feed``, ``product_feed``, ``sale_feed``,
``customer_versions``, ``audit_records``). The SQL is written independently of
the Spark operators (string-aggregated file contents instead of hash lanes,
``QUALIFY`` instead of window-group limits, ``EXISTS`` instead of flag joins),
so agreement between the two is a meaningful check. Tests compare them.
"""

from __future__ import annotations

from medallo.functions.values import MISSING_TOKENS


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _cleaned(col: str) -> str:
    return f"CASE WHEN {col} IN ({_tokens()}) THEN NULL ELSE {col} END"


def _clean(col: str) -> str:
    return f"{_cleaned(col)} AS {col}"


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END"
    )


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({col} AS DECIMAL(18,4)) END"


CUSTOMER_COLS = ("customer_id", "customer_name", "email", "state", "signup_date")
PRODUCT_COLS = ("product_id", "product_name", "category", "unit_price")
SALE_COLS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price")


def _feed(table: str, cols: tuple[str, ...]) -> str:
    return f"SELECT file_id, line_no, {', '.join(_clean(c) for c in cols)} FROM {table}"


def _content(table: str, cols: tuple[str, ...], key: str) -> str:
    arr = ", ".join(cols)
    return (
        f"SELECT file_id, count(*) AS row_count, "
        f"count(*) FILTER (WHERE ({_cleaned(key)}) IS NULL) AS null_key_rows, "
        f"string_agg(to_json([line_no::VARCHAR, {arr}])::VARCHAR, chr(10) ORDER BY line_no) AS body "
        f"FROM {table} GROUP BY file_id"
    )


# File outcomes: contract verdict, then SKIPPED when the content equals the feed's
# most recent earlier passing file.
FILE_OUTCOMES_CTES = f"""
required AS (
  SELECT 'customers' AS dataset, {list(CUSTOMER_COLS)} AS cols
  UNION ALL SELECT 'products', {list(PRODUCT_COLS)}
  UNION ALL SELECT 'sales', {list(SALE_COLS)}
),
contents AS (
  {_content('customer_feed', CUSTOMER_COLS, 'customer_id')}
  UNION ALL {_content('product_feed', PRODUCT_COLS, 'product_id')}
  UNION ALL {_content('sale_feed', SALE_COLS, 'order_id')}
),
checked AS (
  SELECT f.*, coalesce(c.row_count, 0) AS row_count, coalesce(c.null_key_rows, 0) AS null_key_rows,
         list_sort(list_filter(r.cols, lambda x: NOT list_contains(f.header, x))) AS missing,
         to_json(f.header)::VARCHAR || '|' || coalesce(c.body, '') AS content
  FROM landing_files f JOIN required r USING (dataset) LEFT JOIN contents c USING (file_id)
),
verdicts AS (
  SELECT *, len(missing) = 0 AND null_key_rows = 0 AS passes FROM checked
),
outcomes AS (
  SELECT *,
    last_value(CASE WHEN passes THEN content END IGNORE NULLS) OVER (
      PARTITION BY feed ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS recorded,
    CASE WHEN NOT passes THEN 'FAILED'
         WHEN content = (last_value(CASE WHEN passes THEN content END IGNORE NULLS) OVER (
           PARTITION BY feed ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
         THEN 'SKIPPED' ELSE 'INGESTED' END AS outcome
  FROM verdicts
)"""

# Strict silver: rows of the last ingested file per snapshot feed and of every
# ingested sales file, first row per key, then the validity rules.
STRICT_SILVER_CTES = f"""{FILE_OUTCOMES_CTES},
last_ingested AS (
  SELECT * FROM outcomes WHERE outcome = 'INGESTED'
  QUALIFY row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) = 1
),
c_in AS (
  SELECT r.*, f.landed_at FROM ({_feed('customer_feed', CUSTOMER_COLS)}) r
  JOIN last_ingested f USING (file_id) WHERE f.dataset = 'customers'
),
p_in AS (
  SELECT r.*, f.landed_at FROM ({_feed('product_feed', PRODUCT_COLS)}) r
  JOIN last_ingested f USING (file_id) WHERE f.dataset = 'products'
),
s_in AS (
  SELECT r.*, f.landed_at FROM ({_feed('sale_feed', SALE_COLS)}) r
  JOIN outcomes f USING (file_id) WHERE f.dataset = 'sales' AND f.outcome = 'INGESTED'
),
c_kept AS (
  SELECT * FROM c_in QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, file_id, line_no) = 1
),
p_kept AS (
  SELECT * FROM p_in QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at, file_id, line_no) = 1
),
s_kept AS (
  SELECT * FROM s_in QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_id, line_no) = 1
),
c_valid AS (
  SELECT customer_id, customer_name, email, state, {_date('signup_date')} AS signup_date
  FROM c_kept WHERE customer_id IS NOT NULL AND email IS NOT NULL AND {_date('signup_date')} IS NOT NULL
),
p_valid AS (
  SELECT product_id, product_name, category, {_num('unit_price')} AS unit_price
  FROM p_kept WHERE product_id IS NOT NULL AND {_num('unit_price')} > 0
),
s_valid AS (
  SELECT order_id, {_date('order_date')} AS order_date, customer_id, product_id,
         {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price
  FROM s_kept s
  WHERE order_id IS NOT NULL AND {_date('order_date')} IS NOT NULL
    AND {_num('quantity')} > 0 AND {_num('unit_price')} > 0
    AND EXISTS (SELECT 1 FROM c_valid c WHERE c.customer_id = s.customer_id)
    AND EXISTS (SELECT 1 FROM p_valid p WHERE p.product_id = s.product_id)
),
fact AS (
  SELECT s.*, c.customer_name, c.state, p.product_name, p.category, s.quantity * s.unit_price AS revenue
  FROM s_valid s JOIN c_valid c USING (customer_id) JOIN p_valid p USING (product_id)
),
counts AS (
  SELECT 'customers' AS dataset, (SELECT count(*) FROM c_in) AS input_rows, (SELECT count(*) FROM c_valid) AS output_rows,
         (SELECT count(*) FROM c_kept) AS kept_rows
  UNION ALL SELECT 'products', (SELECT count(*) FROM p_in), (SELECT count(*) FROM p_valid), (SELECT count(*) FROM p_kept)
  UNION ALL SELECT 'sales', (SELECT count(*) FROM s_in), (SELECT count(*) FROM s_valid), (SELECT count(*) FROM s_kept)
)"""

INCREMENTAL_INGEST_SQL = f"""WITH {FILE_OUTCOMES_CTES}
SELECT file_id, dataset, feed, outcome, row_count::BIGINT AS row_count FROM outcomes"""

CHANGED_DATASETS_SQL = f"""WITH {FILE_OUTCOMES_CTES}
SELECT file_id, feed, (recorded IS NULL OR content <> recorded) AS changed FROM outcomes"""

CONTRACT_MISSING_COLUMNS_SQL = f"""WITH {FILE_OUTCOMES_CTES}
SELECT file_id, dataset, missing,
       'missing_columns=[' || array_to_string(list_transform(missing, lambda x: '''' || x || ''''), ', ') || ']' AS error
FROM verdicts WHERE len(missing) > 0"""

CONTRACT_NULL_KEY_SQL = f"""WITH {FILE_OUTCOMES_CTES}
SELECT file_id, dataset, null_key_rows::BIGINT AS null_key_rows, 'null_primary_key' AS error
FROM verdicts WHERE len(missing) = 0 AND null_key_rows > 0"""

LATEST_BRONZE_BATCH_SQL = f"""WITH {FILE_OUTCOMES_CTES}
SELECT feed, dataset, file_id, landed_at FROM outcomes WHERE outcome = 'INGESTED'
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) = 1"""

SPLIT_CUSTOMERS_SQL = f"WITH {STRICT_SILVER_CTES} SELECT * FROM c_valid"
SPLIT_PRODUCTS_SQL = f"WITH {STRICT_SILVER_CTES} SELECT * FROM p_valid"
SPLIT_SALES_SQL = f"WITH {STRICT_SILVER_CTES} SELECT * FROM s_valid"

DEDUP_KEEP_FIRST_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT file_id, line_no, {', '.join(SALE_COLS)} FROM s_kept"""

DUPLICATE_ROWS_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT file_id, line_no, {', '.join(SALE_COLS)} FROM s_in
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_id, line_no) > 1"""

SILVER_RECONCILIATION_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT dataset, input_rows::BIGINT AS input_rows, output_rows::BIGINT AS output_rows,
       (kept_rows - output_rows)::BIGINT AS invalid_rows, (input_rows - kept_rows)::BIGINT AS duplicate_rows,
       (input_rows - output_rows)::BIGINT AS rejected_rows
FROM counts"""

KPI_TABLE_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT 'total_revenue' AS metric, round(coalesce(sum(revenue), 0), 2)::DOUBLE AS value FROM fact
UNION ALL SELECT 'total_orders', count(DISTINCT order_id)::DOUBLE FROM fact
UNION ALL SELECT 'rejected_rows', sum(input_rows - output_rows)::DOUBLE FROM counts"""

DAILY_REVENUE_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT order_date, sum(revenue)::DECIMAL(38,8) AS revenue FROM fact WHERE order_date IS NOT NULL GROUP BY order_date"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT category, sum(revenue)::DECIMAL(38,8) AS revenue FROM fact WHERE category IS NOT NULL GROUP BY category"""

FK_ORPHANS_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT order_id, customer_id, product_id,
       NOT EXISTS (SELECT 1 FROM c_valid c WHERE c.customer_id = s.customer_id) AS missing_customer,
       NOT EXISTS (SELECT 1 FROM p_valid p WHERE p.product_id = s.product_id) AS missing_product
FROM s_kept s
WHERE NOT EXISTS (SELECT 1 FROM c_valid c WHERE c.customer_id = s.customer_id)
   OR NOT EXISTS (SELECT 1 FROM p_valid p WHERE p.product_id = s.product_id)"""

# Lenient rules: latest file per snapshot feed and every sales file, no gate;
# last row per key; then the lenient filters.
LENIENT_CTES = f"""
latest AS (
  SELECT * FROM landing_files WHERE dataset IN ('customers', 'products')
  QUALIFY row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) = 1
),
lc AS (
  SELECT r.*, f.landed_at FROM ({_feed('customer_feed', CUSTOMER_COLS)}) r JOIN latest f USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY f.landed_at DESC, file_id DESC, line_no DESC) = 1
),
lp AS (
  SELECT r.*, f.landed_at FROM ({_feed('product_feed', PRODUCT_COLS)}) r JOIN latest f USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY f.landed_at DESC, file_id DESC, line_no DESC) = 1
),
ls AS (
  SELECT r.*, f.landed_at FROM ({_feed('sale_feed', SALE_COLS)}) r JOIN landing_files f USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY f.landed_at DESC, file_id DESC, line_no DESC) = 1
),
l_customers AS (
  SELECT customer_id, customer_name, email, state, {_date('signup_date')} AS signup_date FROM lc
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL
),
l_products AS (
  SELECT product_id, product_name, category, {_num('unit_price')} AS unit_price FROM lp
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND {_num('unit_price')} IS NOT NULL
),
l_sales AS (
  SELECT order_id, {_date('order_date')} AS order_date, customer_id, product_id,
         {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price
  FROM ls
  WHERE customer_id IN (SELECT customer_id FROM l_customers) AND product_id IN (SELECT product_id FROM l_products)
    AND {_num('unit_price')} IS NOT NULL AND {_num('quantity')} > 0
),
l_fact AS (
  SELECT s.*, s.quantity * s.unit_price AS revenue
  FROM l_sales s JOIN l_customers c USING (customer_id) JOIN l_products p USING (product_id)
)"""

DROP_INCOMPLETE_ROWS_SQL = f"WITH {LENIENT_CTES} SELECT * FROM l_customers"
FILTER_SALES_LENIENT_SQL = f"WITH {LENIENT_CTES} SELECT * FROM l_sales"
DEDUP_KEEP_LAST_SQL = f"WITH {LENIENT_CTES} SELECT file_id, line_no, {', '.join(SALE_COLS)} FROM ls"

LENIENT_KPIS_SQL = f"""WITH {LENIENT_CTES},
per_order AS (SELECT order_id, sum(revenue) AS revenue FROM l_fact WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'total_revenue' AS metric, round(coalesce((SELECT sum(revenue) FROM l_fact), 0), 2)::DOUBLE AS value
UNION ALL SELECT 'total_orders', (SELECT count(DISTINCT order_id) FROM l_fact)::DOUBLE
UNION ALL SELECT 'average_order_value', (SELECT round(avg(revenue), 2) FROM per_order)::DOUBLE"""

QUALITY_REPORT_SQL = f"""WITH {LENIENT_CTES},
tc AS (SELECT customer_id, customer_name, email FROM lc),
tp AS (SELECT product_id, product_name, {_num('unit_price')} AS unit_price FROM lp),
ts AS (SELECT order_id, customer_id, product_id, {_num('quantity')} AS quantity FROM ls),
checks AS (
  SELECT 'customers' AS dataset, 'not_null' AS check_name,
         (SELECT count(*) FROM tc WHERE customer_id IS NULL OR customer_name IS NULL OR email IS NULL) AS failed_rows,
         'columns=[''customer_id'', ''customer_name'', ''email'']' AS details
  UNION ALL SELECT 'customers', 'unique',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM tc GROUP BY customer_id HAVING count(*) > 1)),
         'columns=[''customer_id'']'
  UNION ALL SELECT 'products', 'not_null',
         (SELECT count(*) FROM tp WHERE product_id IS NULL OR product_name IS NULL OR unit_price IS NULL),
         'columns=[''product_id'', ''product_name'', ''unit_price'']'
  UNION ALL SELECT 'products', 'unique',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM tp GROUP BY product_id HAVING count(*) > 1)),
         'columns=[''product_id'']'
  UNION ALL SELECT 'sales', 'not_null',
         (SELECT count(*) FROM ts WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL),
         'columns=[''order_id'', ''customer_id'', ''product_id'', ''quantity'']'
  UNION ALL SELECT 'sales', 'unique',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM ts GROUP BY order_id HAVING count(*) > 1)),
         'columns=[''order_id'']'
  UNION ALL SELECT 'sales', 'positive', (SELECT count(*) FROM ts WHERE quantity <= 0), 'column=quantity'
  UNION ALL SELECT 'sales', 'referential_integrity',
         (SELECT count(*) FROM ts s WHERE NOT EXISTS (SELECT 1 FROM tc c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id)),
         'customer_id->customer_id'
  UNION ALL SELECT 'sales', 'referential_integrity',
         (SELECT count(*) FROM ts s WHERE NOT EXISTS (SELECT 1 FROM tp p WHERE p.product_id IS NOT DISTINCT FROM s.product_id)),
         'product_id->product_id'
)
SELECT dataset, check_name, failed_rows = 0 AS passed, failed_rows::BIGINT AS failed_rows, details FROM checks"""

COERCE_DATES_SQL = f"SELECT file_id, line_no, {_date('o')} AS order_date FROM (SELECT file_id, line_no, order_date AS o FROM sale_feed)"

COERCE_NUMBERS_SQL = (
    f"SELECT file_id, line_no, {_num('q')} AS quantity, {_num('p')} AS unit_price "
    "FROM (SELECT file_id, line_no, quantity AS q, unit_price AS p FROM sale_feed)"
)

AUDIT_RECONCILIATION_CHECK_SQL = """
SELECT batch_id, dataset, stage, status, input_rows, output_rows, rejected_rows,
       input_rows - output_rows - rejected_rows AS difference
FROM (SELECT DISTINCT * FROM audit_records)
WHERE input_rows <> output_rows + rejected_rows"""


LINE_REVENUE_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT order_id, quantity, unit_price, quantity * unit_price AS revenue FROM s_valid"""

VALID_COMPLEMENT_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT file_id, line_no, order_id FROM s_kept s
WHERE order_id IS NOT NULL AND {_date('order_date')} IS NOT NULL
  AND {_num('quantity')} > 0 AND {_num('unit_price')} > 0
  AND EXISTS (SELECT 1 FROM c_valid c WHERE c.customer_id = s.customer_id)
  AND EXISTS (SELECT 1 FROM p_valid p WHERE p.product_id = s.product_id)"""

KPI_TOTAL_REVENUE_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT round(coalesce(sum(revenue), 0), 2)::DOUBLE AS total_revenue FROM fact"""

KPI_TOTAL_ORDERS_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT count(DISTINCT order_id)::BIGINT AS total_orders FROM fact"""

KPI_REJECTED_ROWS_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT sum(input_rows - output_rows)::BIGINT AS rejected_rows FROM counts"""

REJECT_RATE_GATE_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT dataset, input_rows::BIGINT AS input_rows, (kept_rows - output_rows)::BIGINT AS invalid_rows,
       CASE WHEN input_rows > 0 THEN 100.0 * (kept_rows - output_rows) / input_rows END::DOUBLE AS invalid_pct,
       coalesce(100.0 * (kept_rows - output_rows) / nullif(input_rows, 0) <= 10, true) AS passed
FROM counts"""

REVENUE_ROLLUP_STATE_CUSTOMER_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT CASE grouping(state, customer_id) WHEN 0 THEN 'customer' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, customer_id, sum(revenue)::DECIMAL(38,8) AS revenue, count(DISTINCT order_id)::BIGINT AS orders
FROM fact GROUP BY ROLLUP (state, customer_id)"""

CONFLICTING_DUPLICATES_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT order_id, count(*)::BIGINT AS copies,
       count(DISTINCT to_json([order_date, customer_id, product_id, quantity, unit_price])::VARCHAR)::BIGINT AS variants
FROM s_in GROUP BY order_id
HAVING count(DISTINCT to_json([order_date, customer_id, product_id, quantity, unit_price])::VARCHAR) > 1"""

LATE_ARRIVING_SALES_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT s.order_id, v.order_date, s.file_id, s.landed_at, (CAST(s.landed_at AS DATE) - v.order_date)::INTEGER AS days_late
FROM s_kept s JOIN s_valid v USING (order_id)
WHERE (CAST(s.landed_at AS DATE) - v.order_date) > 7"""

SPLIT_SUMMARY_FOR_RULES = f"""WITH {STRICT_SILVER_CTES}, {LENIENT_CTES.strip()},
pairs AS (
  SELECT 'customers' AS dataset, s.k AS sk, l.k AS lk FROM (SELECT DISTINCT customer_id AS k FROM c_valid) s
    FULL JOIN (SELECT DISTINCT customer_id AS k FROM l_customers WHERE customer_id IS NOT NULL) l ON s.k = l.k
  UNION ALL SELECT 'products', s.k, l.k FROM (SELECT DISTINCT product_id AS k FROM p_valid) s
    FULL JOIN (SELECT DISTINCT product_id AS k FROM l_products WHERE product_id IS NOT NULL) l ON s.k = l.k
  UNION ALL SELECT 'sales', s.k, l.k FROM (SELECT DISTINCT order_id AS k FROM s_valid) s
    FULL JOIN (SELECT DISTINCT order_id AS k FROM l_sales WHERE order_id IS NOT NULL) l ON s.k = l.k
)
SELECT dataset, count(*) FILTER (WHERE sk IS NOT NULL AND lk IS NOT NULL)::BIGINT AS both,
       count(*) FILTER (WHERE lk IS NULL)::BIGINT AS strict_only, count(*) FILTER (WHERE sk IS NULL)::BIGINT AS lenient_only
FROM pairs GROUP BY dataset"""

FK_SEMI_JOIN_SQL = f"""WITH {LENIENT_CTES}
SELECT file_id, line_no, order_id FROM ls
WHERE customer_id IN (SELECT customer_id FROM l_customers) AND product_id IN (SELECT product_id FROM l_products)"""

CHECK_NOT_NULL_SQL = f"""WITH {LENIENT_CTES}
SELECT 'customers' AS dataset, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL OR email IS NULL) = 0 AS passed,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL OR email IS NULL)::BIGINT AS failed_rows,
       'columns=[''customer_id'', ''customer_name'', ''email'']' AS details FROM lc"""

CHECK_UNIQUE_SQL = f"""WITH raw AS ({_feed('sale_feed', SALE_COLS)}),
per_key AS (SELECT count(*) AS n FROM raw GROUP BY order_id HAVING count(*) > 1)
SELECT 'sales' AS dataset, 'unique' AS check_name, coalesce(sum(n), 0) = 0 AS passed,
       coalesce(sum(n), 0)::BIGINT AS failed_rows, 'columns=[''order_id'']' AS details FROM per_key"""

CHECK_POSITIVE_SQL = f"""WITH {LENIENT_CTES}
SELECT 'sales' AS dataset, 'positive' AS check_name, count(*) FILTER (WHERE {_num('quantity')} <= 0) = 0 AS passed,
       count(*) FILTER (WHERE {_num('quantity')} <= 0)::BIGINT AS failed_rows, 'column=quantity' AS details FROM ls"""

CHECK_REFERENTIAL_SQL = f"""WITH {LENIENT_CTES},
orphans AS (SELECT 1 FROM ls s WHERE NOT EXISTS (SELECT 1 FROM lc c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id))
SELECT 'sales' AS dataset, 'referential_integrity' AS check_name, count(*) = 0 AS passed, count(*)::BIGINT AS failed_rows,
       'customer_id->customer_id' AS details FROM orphans"""

FAILED_CHECK_COUNT_SQL = f"""WITH report AS ({QUALITY_REPORT_SQL.replace("WITH ", "WITH ", 1)})
SELECT count(*) FILTER (WHERE NOT passed)::BIGINT AS failed_checks FROM report"""

NULL_RATE_GATE_SQL = f"""WITH {LENIENT_CTES},
typed_c AS (SELECT customer_id, customer_name, email, state, {_date('signup_date')} AS signup_date FROM lc),
typed_p AS (SELECT product_id, product_name, category, {_num('unit_price')} AS unit_price FROM lp),
typed_s AS (SELECT order_id, {_date('order_date')} AS order_date, customer_id, product_id,
                   {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price FROM ls),
nulls AS (
  {" UNION ALL ".join(f"SELECT 'customers' AS dataset, '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM typed_c" if i == 0 else f"SELECT 'customers', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL) FROM typed_c" for i, c in enumerate(CUSTOMER_COLS))}
  UNION ALL {" UNION ALL ".join(f"SELECT 'products', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL) FROM typed_p" for c in PRODUCT_COLS)}
  UNION ALL {" UNION ALL ".join(f"SELECT 'sales', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL) FROM typed_s" for c in SALE_COLS)}
)
SELECT dataset, column_name, total_rows::BIGINT AS total_rows, null_rows::BIGINT AS null_rows,
       CASE WHEN total_rows > 0 THEN 100.0 * null_rows / total_rows END::DOUBLE AS null_pct,
       coalesce(100.0 * null_rows / nullif(total_rows, 0) <= 5, true) AS passed
FROM nulls"""

KPI_AVERAGE_ORDER_VALUE_SQL = f"""WITH {LENIENT_CTES},
per_order AS (SELECT order_id, sum(revenue) AS revenue FROM l_fact WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT round(avg(revenue), 2)::DOUBLE AS average_order_value FROM per_order"""

FULL_REFRESH_INGEST_SQL = f"""SELECT r.*, 'lenient-0000000000' AS _batch_id, TIMESTAMP '2026-08-01 00:00:00' AS _ingested_at_utc,
       regexp_extract(f.file_name, '[^/]*$') AS _source_file
FROM ({_feed('sale_feed', SALE_COLS)}) r JOIN landing_files f USING (file_id)"""

BRONZE_LINEAGE_SQL = """SELECT r.file_id, r.line_no, r.order_id, r.order_date, r.customer_id, r.product_id, r.quantity, r.unit_price,
       'batch-0000000000' AS _batch_id, TIMESTAMP '2026-08-01 00:00:00' AS _ingested_at_utc,
       regexp_extract(f.file_name, '[^/]*$') AS _source_file
FROM sale_feed r JOIN landing_files f USING (file_id)"""

DEAD_LETTER_BATCH_SQL = f"""WITH {FILE_OUTCOMES_CTES}
SELECT file_id, dataset,
       CASE WHEN len(missing) > 0
            THEN ['missing_columns=[' || array_to_string(list_transform(missing, lambda x: '''' || x || ''''), ', ') || ']']
            ELSE ['null_primary_key'] END AS errors,
       row_count::BIGINT AS row_count
FROM verdicts WHERE NOT passes"""

STAGE_METRICS_SQL = """WITH a AS (SELECT DISTINCT * FROM audit_records),
d AS (SELECT *, epoch_us(completed_at) - epoch_us(started_at) AS us FROM a)
SELECT dataset, stage, count(*)::BIGINT AS records, sum(output_rows)::BIGINT AS rows_processed,
       sum(rejected_rows)::BIGINT AS rows_rejected,
       [count(*) FILTER (WHERE us <= 5000), count(*) FILTER (WHERE us <= 10000), count(*) FILTER (WHERE us <= 25000),
        count(*) FILTER (WHERE us <= 50000), count(*) FILTER (WHERE us <= 75000), count(*) FILTER (WHERE us <= 100000),
        count(*) FILTER (WHERE us <= 250000), count(*) FILTER (WHERE us <= 500000), count(*) FILTER (WHERE us <= 750000),
        count(*) FILTER (WHERE us <= 1000000), count(*) FILTER (WHERE us <= 2500000), count(*) FILTER (WHERE us <= 5000000),
        count(*) FILTER (WHERE us <= 7500000), count(*) FILTER (WHERE us <= 10000000), count(us)]::BIGINT[] AS duration_buckets
FROM d GROUP BY dataset, stage"""

AUDIT_RUN_SUMMARY_SQL = """WITH a AS (SELECT DISTINCT * FROM audit_records)
SELECT batch_id, min(pipeline_name) AS pipeline_name, min(started_at) AS started_at, max(completed_at) AS completed_at,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE stage = 'bronze' AND status = 'SKIPPED')::BIGINT AS skipped_datasets,
       bool_or(status = 'FAILED') AS failed,
       count(DISTINCT CASE WHEN stage = 'silver' AND dataset IN ('customers', 'products', 'sales') THEN dataset END) = 3 AS complete
FROM a GROUP BY batch_id"""

_TS_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)'"


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, {_TS_TEXT}) "
        f"THEN try_strptime(replace(replace({col}, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END"
    )


SCD2_NORMALIZE_SQL = f"""SELECT customer_id, customer_name, email, state, {_date('signup_date')} AS signup_date,
       {_ts('effective_from')} AS effective_from, {_ts('effective_to')} AS effective_to,
       coalesce(lower(is_current) IN ('true', '1'), false) AS is_current
FROM (SELECT DISTINCT * FROM customer_versions)"""

SCD2_CLASSIFY_CHANGES_SQL = f"""WITH {STRICT_SILVER_CTES},
cur AS (SELECT * FROM ({SCD2_NORMALIZE_SQL}) WHERE is_current)
SELECT coalesce(c.customer_id, i.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'new' WHEN i.customer_id IS NULL THEN 'absent'
            WHEN c.customer_name IS DISTINCT FROM i.customer_name OR c.email IS DISTINCT FROM i.email
              OR c.state IS DISTINCT FROM i.state THEN 'changed' ELSE 'unchanged' END AS change
FROM cur c FULL JOIN c_valid i ON c.customer_id = i.customer_id"""

SCD2_INITIAL_LOAD_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT *, TIMESTAMP '2026-08-01 00:00:00' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current FROM c_valid"""

SCD2_ADOPT_SNAPSHOT_SQL = f"""WITH {LENIENT_CTES}
SELECT *, TIMESTAMP '2026-08-01 00:00:00' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current FROM l_customers"""

UNION_BY_NAME_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT * FROM ({SCD2_NORMALIZE_SQL})
UNION ALL SELECT *, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::BOOLEAN FROM c_valid"""

SCD2_MERGE_SQL = f"""WITH {STRICT_SILVER_CTES},
stored AS ({SCD2_NORMALIZE_SQL}),
cur AS (SELECT * FROM stored WHERE is_current),
pairs AS (
  SELECT c.customer_id AS s_id, c.customer_name AS s_name, c.email AS s_email, c.state AS s_state, c.signup_date AS s_signup,
         c.effective_from AS s_from, c.effective_to AS s_to, i.*,
         CASE WHEN c.customer_id IS NULL THEN 'new' WHEN i.customer_id IS NULL THEN 'absent'
              WHEN c.customer_name IS DISTINCT FROM i.customer_name OR c.email IS DISTINCT FROM i.email
                OR c.state IS DISTINCT FROM i.state THEN 'changed' ELSE 'unchanged' END AS change
  FROM cur c FULL JOIN c_valid i ON c.customer_id = i.customer_id
)
SELECT * FROM stored WHERE NOT is_current
UNION ALL SELECT s_id, s_name, s_email, s_state, s_signup, s_from, s_to, true FROM pairs WHERE change IN ('absent', 'unchanged')
UNION ALL SELECT s_id, s_name, s_email, s_state, s_signup, s_from, TIMESTAMP '2026-08-01 00:00:00', false FROM pairs WHERE change = 'changed'
UNION ALL SELECT customer_id, customer_name, email, state, signup_date, TIMESTAMP '2026-08-01 00:00:00', NULL::TIMESTAMP, true
  FROM pairs WHERE change IN ('new', 'changed')"""


SCD2_CURRENT_VIEW_SQL = f"""SELECT customer_id, customer_name, state FROM ({SCD2_MERGE_SQL}) WHERE is_current"""

_LINEAGE = "'batch-f' || file_id::VARCHAR AS _batch_id, TIMESTAMP '2026-08-01 00:00:00' AS _ingested_at_utc"

PROJECT_DIMENSIONS_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT product_id, product_name, category, {_num('unit_price')} AS unit_price, {_LINEAGE}
FROM p_kept WHERE product_id IS NOT NULL AND {_num('unit_price')} > 0"""

FACT_SALES_SQL = f"""WITH {STRICT_SILVER_CTES}
SELECT f.order_id, f.order_date, f.customer_id, f.product_id, f.quantity, f.unit_price,
       'batch-f' || k.file_id::VARCHAR AS _batch_id, TIMESTAMP '2026-08-01 00:00:00' AS _ingested_at_utc,
       f.customer_name, f.state, f.product_name, f.category, f.revenue
FROM fact f JOIN s_kept k USING (order_id)"""

SILVER_CDC_MERGE_SQL = f"""WITH {STRICT_SILVER_CTES},
s_last AS (
  SELECT * FROM s_in QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT order_id, {_date('order_date')} AS order_date, customer_id, product_id,
       {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price
FROM s_last s
WHERE order_id IS NOT NULL AND {_date('order_date')} IS NOT NULL
  AND {_num('quantity')} > 0 AND {_num('unit_price')} > 0
  AND EXISTS (SELECT 1 FROM c_valid c WHERE c.customer_id = s.customer_id)
  AND EXISTS (SELECT 1 FROM p_valid p WHERE p.product_id = s.product_id)"""

# Customer history over dated snapshots: per UTC landing date, the first row per
# key of that day's passing customer files, valid rows only; a new version opens
# on a key's first appearance and whenever a tracked value differs from the key's
# previous appearance.
SNAPSHOT_ONLY_CTES = f"""
day_files AS (
  SELECT file_id, landed_at, CAST(landed_at AS DATE) AS snapshot_date FROM verdicts WHERE dataset = 'customers' AND passes
),
day_t AS (
  SELECT CAST(landed_at AS DATE) AS snapshot_date, min(landed_at) AS t FROM landing_files WHERE dataset = 'customers' GROUP BY 1
),
day_rows AS (
  SELECT r.*, d.landed_at, d.snapshot_date FROM ({_feed('customer_feed', CUSTOMER_COLS)}) r JOIN day_files d USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY d.snapshot_date, r.customer_id ORDER BY d.landed_at, r.file_id, r.line_no) = 1
),
snap AS (
  SELECT r.snapshot_date, t.t, customer_id, customer_name, email, state, {_date('signup_date')} AS signup_date
  FROM day_rows r JOIN day_t t USING (snapshot_date)
  WHERE customer_id IS NOT NULL AND email IS NOT NULL AND {_date('signup_date')} IS NOT NULL
),
labelled AS (
  SELECT *,
    CASE WHEN lag(t) OVER w IS NULL THEN 'new'
         WHEN customer_name IS DISTINCT FROM lag(customer_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
           OR state IS DISTINCT FROM lag(state) OVER w THEN 'changed'
         ELSE 'unchanged' END AS change
  FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY t)
),
versions AS (
  SELECT customer_id, customer_name, email, state, signup_date, t AS effective_from,
         lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS effective_to
  FROM labelled WHERE change <> 'unchanged'
)"""
SNAPSHOT_CTES = f"{FILE_OUTCOMES_CTES},{SNAPSHOT_ONLY_CTES}"

SCD2_HISTORY_BUILD_SQL = f"""WITH {SNAPSHOT_CTES}
SELECT *, effective_to IS NULL AS is_current FROM versions"""

SCD2_CHANGE_SUMMARY_SQL = f"""WITH {SNAPSHOT_CTES},
per_day AS (
  SELECT d.snapshot_date,
         count(l.customer_id) FILTER (WHERE l.change = 'new') AS new_keys,
         count(l.customer_id) FILTER (WHERE l.change = 'changed') AS changed_keys,
         count(l.customer_id) FILTER (WHERE l.change = 'unchanged') AS unchanged_keys
  FROM day_t d LEFT JOIN labelled l USING (snapshot_date) GROUP BY d.snapshot_date
)
SELECT snapshot_date, new_keys::BIGINT AS new_keys, changed_keys::BIGINT AS changed_keys, unchanged_keys::BIGINT AS unchanged_keys,
       (coalesce(sum(new_keys) OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        - changed_keys - unchanged_keys)::BIGINT AS absent_keys
FROM per_day"""

FACT_SALES_AS_OF_VERSION_SQL = f"""WITH {STRICT_SILVER_CTES},{SNAPSHOT_ONLY_CTES}
SELECT s.order_id, s.order_date, s.customer_id, v.customer_name, v.state, v.effective_from AS version_from
FROM s_valid s LEFT JOIN versions v ON v.customer_id = s.customer_id
  AND v.effective_from <= CAST(s.order_date AS TIMESTAMP)
  AND (v.effective_to IS NULL OR CAST(s.order_date AS TIMESTAMP) < v.effective_to)"""

SALES_LOST_TO_PARENT_REJECTS_SQL = f"""WITH {STRICT_SILVER_CTES},
c_bad AS (SELECT customer_id FROM c_kept WHERE customer_id NOT IN (SELECT customer_id FROM c_valid)),
p_bad AS (SELECT product_id FROM p_kept WHERE product_id NOT IN (SELECT product_id FROM p_valid)),
own_ok AS (
  SELECT * FROM s_kept WHERE order_id IS NOT NULL AND {_date('order_date')} IS NOT NULL
    AND {_num('quantity')} > 0 AND {_num('unit_price')} > 0
)
SELECT order_id, customer_id, product_id,
       customer_id IN (SELECT customer_id FROM c_bad) AS lost_customer,
       product_id IN (SELECT product_id FROM p_bad) AS lost_product
FROM own_ok
WHERE customer_id IN (SELECT customer_id FROM c_bad) OR product_id IN (SELECT product_id FROM p_bad)"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by result-table name."""
    return {
        "incremental_ingest": INCREMENTAL_INGEST_SQL,
        "changed_datasets": CHANGED_DATASETS_SQL,
        "contract_missing_columns": CONTRACT_MISSING_COLUMNS_SQL,
        "contract_null_key": CONTRACT_NULL_KEY_SQL,
        "latest_bronze_batch": LATEST_BRONZE_BATCH_SQL,
        "split_customers": SPLIT_CUSTOMERS_SQL,
        "split_products": SPLIT_PRODUCTS_SQL,
        "split_sales": SPLIT_SALES_SQL,
        "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
        "duplicate_rows": DUPLICATE_ROWS_SQL,
        "silver_reconciliation": SILVER_RECONCILIATION_SQL,
        "kpi_table": KPI_TABLE_SQL,
        "strict_run": KPI_TABLE_SQL,
        "daily_revenue": DAILY_REVENUE_SQL,
        "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
        "fk_orphans": FK_ORPHANS_SQL,
        "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
        "filter_sales_lenient": FILTER_SALES_LENIENT_SQL,
        "dedup_keep_last": DEDUP_KEEP_LAST_SQL,
        "lenient_run": LENIENT_KPIS_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "coerce_dates": COERCE_DATES_SQL,
        "coerce_numbers": COERCE_NUMBERS_SQL,
        "audit_reconciliation_check": AUDIT_RECONCILIATION_CHECK_SQL,
        "line_revenue": LINE_REVENUE_SQL,
        "valid_complement": VALID_COMPLEMENT_SQL,
        "kpi_total_revenue": KPI_TOTAL_REVENUE_SQL,
        "kpi_total_orders": KPI_TOTAL_ORDERS_SQL,
        "kpi_rejected_rows": KPI_REJECTED_ROWS_SQL,
        "reject_rate_gate": REJECT_RATE_GATE_SQL,
        "revenue_rollup_state_customer": REVENUE_ROLLUP_STATE_CUSTOMER_SQL,
        "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
        "late_arriving_sales": LATE_ARRIVING_SALES_SQL,
        "rule_set_comparison": SPLIT_SUMMARY_FOR_RULES,
        "fk_semi_join": FK_SEMI_JOIN_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_positive": CHECK_POSITIVE_SQL,
        "check_referential": CHECK_REFERENTIAL_SQL,
        "failed_check_count": FAILED_CHECK_COUNT_SQL,
        "null_rate_gate": NULL_RATE_GATE_SQL,
        "kpi_average_order_value": KPI_AVERAGE_ORDER_VALUE_SQL,
        "full_refresh_ingest": FULL_REFRESH_INGEST_SQL,
        "bronze_lineage": BRONZE_LINEAGE_SQL,
        "dead_letter_batch": DEAD_LETTER_BATCH_SQL,
        "stage_metrics": STAGE_METRICS_SQL,
        "audit_run_summary": AUDIT_RUN_SUMMARY_SQL,
        "scd2_normalize": SCD2_NORMALIZE_SQL,
        "scd2_classify_changes": SCD2_CLASSIFY_CHANGES_SQL,
        "scd2_initial_load": SCD2_INITIAL_LOAD_SQL,
        "scd2_adopt_snapshot": SCD2_ADOPT_SNAPSHOT_SQL,
        "union_by_name": UNION_BY_NAME_SQL,
        "scd2_merge": SCD2_MERGE_SQL,
        "scd2_current_view": SCD2_CURRENT_VIEW_SQL,
        "project_dimensions": PROJECT_DIMENSIONS_SQL,
        "fact_sales": FACT_SALES_SQL,
        "silver_cdc_merge": SILVER_CDC_MERGE_SQL,
        "scd2_history_build": SCD2_HISTORY_BUILD_SQL,
        "scd2_change_summary": SCD2_CHANGE_SUMMARY_SQL,
        "sales_lost_to_parent_rejects": SALES_LOST_TO_PARENT_REJECTS_SQL,
        "fact_sales_as_of_version": FACT_SALES_AS_OF_VERSION_SQL,
    }

"""Independent statements, in DuckDB SQL, of what the jobs return.

Each constant is one query over the export tables registered as views under their own names
(``supply_orders``, ``order_batches``, ``load_audit``). The tests run the Spark job and the
statement side by side and compare the rows. The statements are written from the rules, not from
the Spark code: file position is DuckDB's insertion order, keep-first is ``QUALIFY``, numbering is
``row_number()`` over the whole table.
"""

from __future__ import annotations

from flakeline.functions.text import MISSING_TOKENS
from flakeline.model import EXPORT_COLUMNS, LOOKUPS, TABLES, TEXT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = (r"\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
_CASED = r"\p{Ll}\p{Lu}\p{Lt}"
_US = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})"
_ISO = r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})"


def _norm(col: str) -> str:
    stripped = f"regexp_replace(coalesce({col}, 'Nan'), '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    runs = f"regexp_extract_all({stripped}, '[{_CASED}]+|[^{_CASED}]+')"
    return f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def _ts(col: str) -> str:
    def g(pat: str, i: int) -> str:
        return f"CAST(regexp_extract({col}, '{pat}', {i}) AS BIGINT)"

    us = (f"CASE WHEN {g(_US, 4)} < 24 THEN try(make_timestamp({g(_US, 3)}, {g(_US, 1)}, "
          f"{g(_US, 2)}, {g(_US, 4)}, {g(_US, 5)}, 0)) END")
    iso = (f"CASE WHEN {g(_ISO, 4)} < 24 AND {g(_ISO, 6)} < 60 THEN try(make_timestamp("
           f"{g(_ISO, 1)}, {g(_ISO, 2)}, {g(_ISO, 3)}, {g(_ISO, 4)}, {g(_ISO, 5)}, {g(_ISO, 6)}))"
           f" END")
    return (f"CASE WHEN regexp_full_match({col}, '{_US}') THEN {us} "
            f"WHEN regexp_full_match({col}, '{_ISO}') THEN {iso} END")


def _export_cte(table: str = "supply_orders", extra: tuple[str, ...] = (),
                prefix: str = "") -> str:
    cols = []
    for c in [*extra, *[n for n, _ in EXPORT_COLUMNS]]:
        dtype = dict(EXPORT_COLUMNS).get(c)
        if dtype is not None and dtype.typeName() == "string":
            cols.append(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return (f"{prefix}raw AS (SELECT *, row_number() OVER () - 1 AS _seq FROM {table}),\n"
            f"{prefix}export AS (SELECT {', '.join(cols)}, _seq FROM {prefix}raw)")


def _clean_ctes(table: str = "supply_orders", extra: tuple[str, ...] = (),
                item_key: str = "order_item_id") -> str:
    names = [*extra, *[n for n, _ in EXPORT_COLUMNS]]
    out = []
    for c in names:
        if c in TEXT_COLUMNS:
            out.append(f"{_norm(c)} AS {c}")
        elif c in ("order_date_dateorders", "shipping_date_dateorders"):
            out.append(f"{_ts(c)} AS {c}")
        elif c == "product_status":
            out.append("product_status <> 0 AS product_status")
        else:
            out.append(c)
    return f"""{_export_cte(table, extra)},
keyed AS (SELECT * FROM export
          WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL),
firsts AS (SELECT * FROM keyed
           QUALIFY row_number() OVER (PARTITION BY {item_key} ORDER BY _seq) = 1),
ratio AS (SELECT *, CASE WHEN order_item_total IS NULL THEN NULL
                         WHEN order_item_total = 0 THEN 0.0
                         WHEN benefit_per_order IS NULL OR isnan(benefit_per_order) THEN NULL
                         ELSE benefit_per_order / order_item_total END AS profit_ratio_calc
          FROM firsts),
kept AS (SELECT * FROM ratio WHERE profit_ratio_calc IS NOT NULL
         AND NOT isnan(profit_ratio_calc) AND profit_ratio_calc >= -1.0),
clean AS (SELECT {', '.join(out)}, profit_ratio_calc, _seq FROM kept)"""


def _lookup_ctes() -> str:
    parts = []
    for table, src, id_col, name_col in LOOKUPS:
        parts.append(f"{table} AS (SELECT row_number() OVER (ORDER BY v) AS {id_col}, "
                     f"v AS {name_col} FROM (SELECT DISTINCT {src} AS v FROM clean))")
    return ",\n".join(parts)


_GEO = """paths AS (SELECT market, order_region, order_country, order_state, order_city,
                 min(_seq) AS first_seq FROM clean GROUP BY ALL),
dim_region AS (
  SELECT row_number() OVER (ORDER BY p.first_seq, m.market_id) AS region_id,
         p.order_region AS region_name, m.market_id
  FROM (SELECT order_region, market, min(first_seq) AS first_seq FROM paths GROUP BY ALL) p
  JOIN dim_market m ON p.market = m.market_name),
dim_country AS (
  SELECT row_number() OVER (ORDER BY p.first_seq, r.region_id) AS country_id,
         p.order_country AS country_name, r.region_id
  FROM (SELECT order_country, order_region, min(first_seq) AS first_seq FROM paths GROUP BY ALL) p
  JOIN dim_region r ON p.order_region = r.region_name),
dim_state AS (
  SELECT row_number() OVER (ORDER BY p.first_seq, c.country_id) AS state_id,
         p.order_state AS state_name, c.country_id
  FROM (SELECT order_state, order_country, min(first_seq) AS first_seq FROM paths GROUP BY ALL) p
  JOIN dim_country c ON p.order_country = c.country_name),
dim_city AS (
  SELECT row_number() OVER (ORDER BY p.first_seq, s.state_id) AS city_id,
         p.order_city AS city_name, s.state_id
  FROM (SELECT order_city, order_state, min(first_seq) AS first_seq FROM paths GROUP BY ALL) p
  JOIN dim_state s ON p.order_state = s.state_name),
bridge AS (SELECT c.city_name, s.state_name, min(c.city_id) AS city_id
           FROM dim_city c JOIN dim_state s ON c.state_id = s.state_id GROUP BY ALL)"""

_OTHER_DIMS = """dim_department AS (SELECT DISTINCT department_id, department_name FROM clean),
dim_category AS (SELECT DISTINCT category_id, category_name, department_id FROM clean),
dim_product AS (SELECT product_card_id AS product_id, category_id, product_name, product_price
                FROM clean QUALIFY row_number() OVER (PARTITION BY product_card_id
                                                      ORDER BY _seq) = 1),
dim_customer AS (
  SELECT f.customer_id, f.customer_fname, f.customer_lname, f.customer_email, f.customer_street,
         f.customer_zipcode, f.latitude, f.longitude, s.customer_segment_id
  FROM (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY customer_id
                                                       ORDER BY _seq) = 1) f
  LEFT JOIN dim_customer_segment s ON f.customer_segment = s.customer_segment_name)"""

_FACTS = """first_items AS (SELECT * FROM clean
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _seq) = 1),
fact_order AS (
  SELECT f.order_id, f.customer_id, b.city_id, f.order_date_dateorders,
         f.shipping_date_dateorders, t.type_id, os.order_status_id, ds.delivery_status_id,
         sm.shipping_mode_id, f.late_delivery_risk <> 0 AS late_delivery_risk
  FROM first_items f
  LEFT JOIN bridge b ON f.order_city = b.city_name AND f.order_state = b.state_name
  JOIN dim_type t ON f.type = t.type_name
  JOIN dim_order_status os ON f.order_status = os.order_status_name
  JOIN dim_delivery_status ds ON f.delivery_status = ds.delivery_status_name
  JOIN dim_shipping_mode sm ON f.shipping_mode = sm.shipping_mode_name),
fact_item_order AS (
  SELECT order_item_id, order_id, product_card_id AS product_id,
         CAST(order_item_quantity AS INTEGER) AS order_item_quantity, sales,
         order_item_discount_rate, order_item_discount, order_item_total, benefit_per_order,
         profit_ratio_calc FROM clean)"""


def _model_ctes() -> str:
    return ",\n".join([_clean_ctes(), _lookup_ctes(), _GEO, _OTHER_DIMS, _FACTS])


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


READ_ORDER_EXPORT_SQL = _with(_export_cte(), "SELECT * FROM export")

DROP_NULL_KEYS_SQL = _with(_export_cte(), """SELECT * FROM export
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL""")

DEDUPE_KEEP_FIRST_SQL = _with(_export_cte(), """SELECT * FROM export
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _seq) = 1""")

PROFIT_RATIO_SQL = _with(_export_cte(), """SELECT _seq, order_item_id, benefit_per_order,
  order_item_total,
  CASE WHEN order_item_total IS NULL THEN NULL WHEN order_item_total = 0 THEN 0.0
       WHEN benefit_per_order IS NULL OR isnan(benefit_per_order) THEN NULL
       ELSE benefit_per_order / order_item_total END AS profit_ratio_calc
FROM export""")

FILTER_OUTLIERS_SQL = f"""SELECT _seq, order_item_id, profit_ratio_calc FROM ({PROFIT_RATIO_SQL})
WHERE profit_ratio_calc IS NOT NULL AND NOT isnan(profit_ratio_calc)
  AND profit_ratio_calc >= -1.0"""

PARSE_TIMESTAMPS_SQL = _with(_export_cte(), f"""SELECT _seq,
  {_ts('order_date_dateorders')} AS order_date_dateorders,
  {_ts('shipping_date_dateorders')} AS shipping_date_dateorders FROM export""")

NORMALIZE_TEXT_SQL = _with(_export_cte(), "SELECT _seq, " + ", ".join(
    f"{_norm(c)} AS {c}" for c in TEXT_COLUMNS) + " FROM export")

CAST_FLAGS_SQL = _with(_export_cte(), """SELECT _seq, product_status <> 0 AS product_status,
  late_delivery_risk <> 0 AS late_delivery_risk FROM export""")

DATE_PARTITION_KEYS_SQL = f"""SELECT _seq, strftime(order_date_dateorders, '%Y') AS year,
  strftime(order_date_dateorders, '%m') AS month, strftime(order_date_dateorders, '%d') AS day
FROM ({PARSE_TIMESTAMPS_SQL})"""

REBASE_TIMESTAMPS_SQL = f"""SELECT _seq, TIMESTAMP '2024-07-15 00:00:00' AS order_date_dateorders,
  TIMESTAMP '2024-07-15 00:00:00' + (shipping_date_dateorders - order_date_dateorders)
    AS shipping_date_dateorders
FROM ({PARSE_TIMESTAMPS_SQL})"""

CLEAN_ORDERS_SQL = _with(_clean_ctes(), "SELECT * FROM clean")

QUARANTINE_BAD_ROWS_SQL = _with(_export_cte() + """,
firsts AS (
  SELECT order_item_id, min(_seq) AS first_seq FROM export
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL
  GROUP BY order_item_id),
r AS (SELECT e._seq, e.order_item_id, e.order_id, e.customer_id, f.first_seq,
        CASE WHEN order_item_total IS NULL THEN NULL WHEN order_item_total = 0 THEN 0.0
             WHEN benefit_per_order IS NULL OR isnan(benefit_per_order) THEN NULL
             ELSE benefit_per_order / order_item_total END AS ratio
      FROM export e LEFT JOIN firsts f USING (order_item_id))""", """SELECT _seq, order_item_id,
  CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_item_id IS NULL THEN 'null_key'
       WHEN first_seq < _seq THEN 'duplicate_item'
       WHEN ratio IS NULL OR isnan(ratio) OR ratio < -1.0 THEN 'outlier' END AS reason
FROM r""")

_MODEL = _model_ctes()

DIM_SQL = {t.name: _with(_MODEL, f"SELECT * FROM {t.name}") for t in TABLES}

SNOWFLAKE_FULL_SQL = _with(_MODEL, "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS row_count, "
    f"sum(CAST({t.key} AS BIGINT)) AS key_sum FROM {t.name}" for t in TABLES))

DISTINCT_PROJECTION_SQL = _with(_clean_ctes(), """SELECT order_country, order_region,
  min(_seq) AS first_seq FROM clean GROUP BY ALL""")

LOOKUP_DIMENSION_SQL = _with(_clean_ctes(), """SELECT row_number() OVER (ORDER BY v) AS value_id,
  v AS value_name FROM (SELECT DISTINCT order_status AS v FROM clean)""")

FIRST_SEEN_KEYS_SQL = _with(_clean_ctes(), """SELECT row_number() OVER (ORDER BY first_seq)
  AS seen_id, order_city, first_seq
FROM (SELECT order_city, min(_seq) AS first_seq FROM clean GROUP BY ALL)""")

HIERARCHY_LEVEL_JOIN_SQL = _with(_MODEL, """SELECT p.order_country AS country_name,
  p.order_region AS region_name, r.region_id
FROM (SELECT DISTINCT order_country, order_region FROM clean) p
JOIN dim_region r ON p.order_region = r.region_name""")

RESOLVE_KEY_LEFT_SQL = _with(_MODEL, """SELECT c._seq, s.customer_segment_id FROM clean c
LEFT JOIN dim_customer_segment s ON c.customer_segment = s.customer_segment_name""")

GEO_BRIDGE_SQL = _with(_MODEL, """SELECT c.city_id, c.city_name, c.state_id, s.state_name
FROM dim_city c JOIN dim_state s ON c.state_id = s.state_id""")

RESOLVE_COMPOSITE_KEY_SQL = _with(_MODEL, """SELECT c._seq, b.city_id FROM clean c
LEFT JOIN bridge b ON c.order_city = b.city_name AND c.order_state = b.state_name""")

RESOLVE_KEYS_INNER_SQL = _with(_MODEL, """SELECT c._seq, t.type_id, os.order_status_id,
  ds.delivery_status_id, sm.shipping_mode_id FROM clean c
JOIN dim_type t ON c.type = t.type_name
JOIN dim_order_status os ON c.order_status = os.order_status_name
JOIN dim_delivery_status ds ON c.delivery_status = ds.delivery_status_name
JOIN dim_shipping_mode sm ON c.shipping_mode = sm.shipping_mode_name""")

GEO_HIERARCHY_SQL = _with(_MODEL, """
SELECT 'market' AS level, market_id AS id, market_name AS name, NULL::INTEGER AS parent_id
FROM dim_market
UNION ALL SELECT 'region', region_id, region_name, market_id FROM dim_region
UNION ALL SELECT 'country', country_id, country_name, region_id FROM dim_country
UNION ALL SELECT 'state', state_id, state_name, country_id FROM dim_state
UNION ALL SELECT 'city', city_id, city_name, state_id FROM dim_city""")

PRODUCT_HIERARCHY_SQL = _with(_MODEL, """
SELECT 'department' AS level, department_id AS id, department_name AS name,
       NULL::BIGINT AS parent_id, NULL::DOUBLE AS price FROM dim_department
UNION ALL SELECT 'category', category_id, category_name, department_id, NULL FROM dim_category
UNION ALL SELECT 'product', product_id, product_name, category_id, product_price
FROM dim_product""")

LOAD_ROW_COUNT_SQL = _with(_MODEL, """SELECT 'GLOBAL' AS load_mode, count(*) AS rows_loaded
FROM fact_order""")

_HOURS = "date_diff('microsecond', order_date_dateorders, shipping_date_dateorders) / 3.6e9"

_CITY_MARKET = """city_market AS (
  SELECT c.city_id, m.market_name FROM dim_city c
  JOIN dim_state s ON c.state_id = s.state_id JOIN dim_country k ON s.country_id = k.country_id
  JOIN dim_region r ON k.region_id = r.region_id JOIN dim_market m ON r.market_id = m.market_id),
order_values AS (
  SELECT o.order_id, o.customer_id, o.order_date_dateorders, v.order_value FROM fact_order o
  LEFT JOIN (SELECT order_id, sum(order_item_total) AS order_value FROM fact_item_order
             GROUP BY order_id) v USING (order_id)
  WHERE o.order_date_dateorders IS NOT NULL)"""

_REPORT = _MODEL + ",\n" + _CITY_MARKET

MONTHLY_SALES_BY_MARKET_SQL = _with(_REPORT, """SELECT cm.market_name,
  strftime(o.order_date_dateorders, '%Y-%m') AS month, count(*) AS items,
  count(DISTINCT i.order_id) AS orders, sum(i.sales) AS sales, sum(i.order_item_total) AS total,
  sum(i.benefit_per_order) AS profit
FROM fact_item_order i JOIN fact_order o USING (order_id) JOIN city_market cm USING (city_id)
WHERE o.order_date_dateorders IS NOT NULL GROUP BY ALL""")

LATE_DELIVERY_RATE_BY_MODE_SQL = _with(_REPORT, """SELECT m.shipping_mode_name,
  count(*) AS orders, count(*) FILTER (WHERE o.late_delivery_risk) AS late_orders,
  count(*) FILTER (WHERE o.late_delivery_risk) / count(*) AS late_rate
FROM fact_order o JOIN dim_shipping_mode m USING (shipping_mode_id) GROUP BY ALL""")

CATEGORY_PROFIT_SQL = _with(_REPORT, """SELECT c.department_id, c.category_id, c.category_name,
  count(*) AS items, sum(i.order_item_total) AS total, sum(i.benefit_per_order) AS profit,
  CASE WHEN sum(i.order_item_total) <> 0
       THEN sum(i.benefit_per_order) / sum(i.order_item_total) END AS margin
FROM fact_item_order i JOIN dim_product p USING (product_id)
JOIN dim_category c ON p.category_id = c.category_id GROUP BY ALL""")

TOP_PRODUCTS_BY_SALES_SQL = _with(_REPORT, """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_sales DESC, product_id) AS rank, product_id,
         p.product_name, total_sales, items
  FROM (SELECT product_id, sum(order_item_total) AS total_sales, count(*) AS items
        FROM fact_item_order GROUP BY product_id) s
  LEFT JOIN dim_product p USING (product_id)) WHERE rank <= 10""")

CUSTOMER_RFM_SQL = _with(_REPORT, """SELECT customer_id, max(order_date_dateorders) AS last_order,
  count(DISTINCT order_id) AS orders, sum(order_value) AS monetary,
  date_diff('microsecond', max(order_date_dateorders),
            (SELECT max(order_date_dateorders) FROM order_values)) / 8.64e10 AS recency_days
FROM order_values GROUP BY customer_id""")

SHIPPING_DELAY_STATS_SQL = _with(_REPORT, f"""SELECT m.shipping_mode_name, count(*) AS orders,
  min({_HOURS}) AS min_hours, avg({_HOURS}) AS avg_hours, max({_HOURS}) AS max_hours
FROM fact_order o JOIN dim_shipping_mode m USING (shipping_mode_id)
WHERE order_date_dateorders IS NOT NULL AND shipping_date_dateorders IS NOT NULL GROUP BY ALL""")

ORDER_VALUE_RUNNING_TOTAL_SQL = _with(_REPORT, """SELECT order_id, customer_id,
  order_date_dateorders, order_value,
  row_number() OVER w AS order_number,
  sum(order_value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_value
FROM order_values
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date_dateorders, order_id)""")

GEO_PATH_CONFLICTS_SQL = _with(_REPORT, """SELECT f.order_id, f.order_country,
  k.country_name AS resolved_country
FROM first_items f
JOIN bridge b ON f.order_city = b.city_name AND f.order_state = b.state_name
JOIN dim_city c ON b.city_id = c.city_id JOIN dim_state s ON c.state_id = s.state_id
JOIN dim_country k ON s.country_id = k.country_id
WHERE k.country_name <> f.order_country""")

CHECK_PRIMARY_KEYS_SQL = _with(_MODEL, "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, CAST({t.key} AS VARCHAR) AS key_value, "
    f"count(*) AS occurrences FROM {t.name} GROUP BY {t.key} "
    f"HAVING {t.key} IS NULL OR count(*) > 1" for t in TABLES))

CHECK_FOREIGN_KEYS_SQL = _with(_MODEL, "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{fk.column}' AS column_name, "
    f"CAST(c.{fk.column} AS VARCHAR) AS key_value, count(*) AS child_rows "
    f"FROM {t.name} c WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN "
    f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL) "
    f"GROUP BY c.{fk.column}" for t in TABLES for fk in t.foreign_keys))

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM supply_orders" for c, _ in EXPORT_COLUMNS)

DUPLICATE_ITEM_REPORT_SQL = _with(
    "raw AS (SELECT *, row_number() OVER () - 1 AS _seq FROM supply_orders)",
    f"""SELECT order_item_id, sum(n) AS copies, count(*) AS versions, min(f) AS first_seq,
  max(l) AS last_seq
FROM (SELECT {', '.join(c for c, _ in EXPORT_COLUMNS)}, count(*) AS n, min(_seq) AS f,
             max(_seq) AS l
      FROM raw WHERE order_item_id IS NOT NULL GROUP BY ALL)
GROUP BY order_item_id HAVING sum(n) > 1""")

LOAD_HISTORY_SUMMARY_SQL = """SELECT run_id, count(*) AS attempts,
  count(*) FILTER (WHERE upper(estado) = 'FAILED') AS failures,
  min(fecha_ejecucion) AS first_attempt, max(fecha_ejecucion) AS last_attempt,
  bool_or(upper(estado) = 'SUCCESS') AS loaded
FROM load_audit WHERE run_id IS NOT NULL GROUP BY run_id"""

BATCH_LATE_ARRIVALS_SQL = f"""WITH b AS (
  SELECT run_id, landed_at, {_ts("CASE WHEN order_date_dateorders IN (" + _TOKENS
                                 + ") THEN NULL ELSE order_date_dateorders END")} AS t,
         CAST(date_trunc('day', landed_at) AS TIMESTAMP) AS day0 FROM order_batches)
SELECT run_id, min(landed_at) AS landed_at, count(*) AS rows,
  count(*) FILTER (WHERE t < day0) AS late_rows,
  max(CASE WHEN t < day0 THEN date_diff('microsecond', t, day0) / 8.64e10 END) AS max_late_days
FROM b GROUP BY run_id"""

CUSTOMER_HISTORY_SQL = _with(_clean_ctes() + """,
flagged AS (
  SELECT customer_id, order_date_dateorders AS t, _seq, customer_street, customer_zipcode,
         customer_city, customer_state, customer_country, customer_segment,
         CASE WHEN lag(_seq) OVER w IS NULL
              OR (customer_street, customer_zipcode, customer_city, customer_state,
                  customer_country, customer_segment) IS DISTINCT FROM
                 (lag(customer_street) OVER w, lag(customer_zipcode) OVER w,
                  lag(customer_city) OVER w, lag(customer_state) OVER w,
                  lag(customer_country) OVER w, lag(customer_segment) OVER w)
              THEN 1 ELSE 0 END AS change
  FROM clean WHERE order_date_dateorders IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date_dateorders, _seq)),
numbered AS (SELECT *, sum(change) OVER (PARTITION BY customer_id ORDER BY t, _seq
                                         ROWS UNBOUNDED PRECEDING) AS version FROM flagged)""",
    """SELECT customer_id, version, customer_street, customer_zipcode, customer_city,
  customer_state, customer_country, customer_segment, t AS valid_from,
  lead(t) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
  lead(version) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM numbered WHERE change = 1""")

# The export, then every landed run in landing order, as one long file.
_LANDED_FILE = f"""(SELECT {", ".join(n for n, _ in EXPORT_COLUMNS)} FROM (
  SELECT *, NULL AS run_id, NULL AS first_landed, row_number() OVER () AS place FROM supply_orders
  UNION ALL BY NAME
  SELECT *, min(landed_at) OVER (PARTITION BY run_id) AS first_landed
  FROM (SELECT *, row_number() OVER () AS place FROM order_batches))
  ORDER BY first_landed NULLS FIRST, run_id, place)"""


def _over_all_landed(sql: str) -> str:
    return sql.replace("FROM supply_orders)", f"FROM {_LANDED_FILE})")


REBUILD_FROM_BRONZE_SQL = _over_all_landed(SNOWFLAKE_FULL_SQL)
CUSTOMER_HISTORY_LOAD_SQL = _over_all_landed(CUSTOMER_HISTORY_SQL)
PUBLISH_WAREHOUSE_SQL = f"""
SELECT unnest([1, 2, 4]) AS step, table_name, 1 AS version, row_count, key_sum FROM ({SNOWFLAKE_FULL_SQL})
UNION ALL SELECT 3, table_name, 2, row_count, key_sum FROM ({REBUILD_FROM_BRONZE_SQL})"""

RUN_SCOPED_KEYS_SQL = _with(_export_cte("order_batches", ("run_id", "batch_file", "landed_at")),
                            """SELECT _seq, run_id,
  CAST('25010203605' || CAST(order_id AS VARCHAR) AS BIGINT) AS order_id,
  CAST('25010203605' || CAST(order_item_id AS VARCHAR) AS BIGINT) AS order_item_id
FROM export""")

_BATCH_EXTRA = ("run_id", "batch_file", "landed_at")

STREAM_LATE_DELIVERY_BY_WINDOW_SQL = _with(_export_cte("order_batches", _BATCH_EXTRA), f"""
SELECT date_trunc('day', landed_at) AS window_start,
  date_trunc('day', landed_at) + INTERVAL 1 DAY AS window_end,
  {_norm('shipping_mode')} AS shipping_mode, count(*) AS items,
  count(*) FILTER (WHERE late_delivery_risk <> 0) AS late_items
FROM export GROUP BY ALL""")

STREAM_SALES_BY_MARKET_HOUR_SQL = _with(_export_cte("order_batches", _BATCH_EXTRA), f"""
SELECT date_trunc('hour', landed_at) AS window_start,
  date_trunc('hour', landed_at) + INTERVAL 1 HOUR AS window_end,
  {_norm('market')} AS market, count(*) AS items, sum(order_item_total) AS total
FROM export
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY ALL""")

INCREMENTAL_UPSERT_ITEMS_SQL = _with(
    _MODEL + ",\n" + _export_cte("order_batches", _BATCH_EXTRA, prefix="b_") + """,
b_kept AS (
  SELECT *, CASE WHEN order_item_total IS NULL THEN NULL WHEN order_item_total = 0 THEN 0.0
                 WHEN benefit_per_order IS NULL OR isnan(benefit_per_order) THEN NULL
                 ELSE benefit_per_order / order_item_total END AS ratio
  FROM b_export
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_item_id IS NOT NULL),
versions AS (
  SELECT order_item_id, order_id, product_id, order_item_quantity, sales,
         order_item_discount_rate, order_item_discount, order_item_total, benefit_per_order,
         profit_ratio_calc, NULL::BIGINT AS last_run_id, 0 AS src, NULL::TIMESTAMP AS landed,
         NULL::BIGINT AS run, NULL::BIGINT AS pos
  FROM fact_item_order
  UNION ALL
  SELECT order_item_id, order_id, product_card_id, CAST(order_item_quantity AS INTEGER), sales,
         order_item_discount_rate, order_item_discount, order_item_total, benefit_per_order,
         ratio, run_id, 1, landed_at, run_id, _seq
  FROM b_kept WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND ratio >= -1.0)""",
    """SELECT order_item_id, order_id, product_id, order_item_quantity, sales,
  order_item_discount_rate, order_item_discount, order_item_total, benefit_per_order,
  profit_ratio_calc, last_run_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY order_item_id
                           ORDER BY src DESC, landed DESC, run DESC, pos DESC) = 1""")

AUDIT_RECONCILIATION_SQL = _with(_clean_ctes("order_batches", _BATCH_EXTRA, "run_id, order_item_id"), """
SELECT run_id, landed_orders, coalesce(successes, 0) AS successes, coalesce(reported, 0) AS reported_orders,
  CASE WHEN landed_orders IS NULL THEN 'not_landed' WHEN coalesce(successes, 0) = 0 THEN 'not_loaded'
       WHEN successes > 1 THEN 'loaded_again' WHEN coalesce(reported, 0) <> landed_orders THEN 'count_differs'
       ELSE 'ok' END AS finding
FROM (SELECT b.run_id, count(DISTINCT c.order_id) AS landed_orders
      FROM (SELECT DISTINCT run_id FROM order_batches) b LEFT JOIN clean c USING (run_id) GROUP BY b.run_id)
FULL JOIN (SELECT run_id, count(*) FILTER (WHERE upper(estado) = 'SUCCESS') AS successes,
                  sum(filas_insertadas) FILTER (WHERE upper(estado) = 'SUCCESS') AS reported
           FROM load_audit WHERE run_id IS NOT NULL GROUP BY run_id) USING (run_id)""")

_PATH = ["market", "order_region", "order_country", "order_state", "order_city"]
ORDER_PLACES_BY_PATH_SQL = _with(_clean_ctes(), f"""
SELECT order_id, {", ".join(f"dense_rank() OVER (ORDER BY first_{n}) AS id_{n}" for n in range(1, 6))}
FROM (SELECT order_id, _seq, market AS first_1,
      {", ".join(f"min(_seq) OVER (PARTITION BY {', '.join(_PATH[:n])}) AS first_{n}" for n in range(2, 6))} FROM clean)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _seq) = 1""")

_FORMS = [(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})", "%m/%d/%Y %H:%M:%S"),
          (r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", "%m/%d/%Y %H:%M"),
          (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", "%Y-%m-%d %H:%M:%S")]
UNREADABLE_DATES_SQL = _with(_export_cte(), f"""
SELECT _seq, column_name, date_text FROM (
  SELECT _seq, 'order_date_dateorders' AS column_name, order_date_dateorders AS date_text FROM export
  UNION ALL SELECT _seq, 'shipping_date_dateorders', shipping_date_dateorders FROM export)
WHERE date_text IS NOT NULL AND NOT ({" OR ".join(
    f"coalesce(regexp_full_match(date_text, '{p}') AND try_strptime(date_text, '{f}') IS NOT NULL, false)" for p, f in _FORMS)})""")


# Places by whole path number by first appearance, stored or new; the other names number in code-point
# order if the export has them, and by first appearance after those if a run brought them.
_LEVELS = [("dim_region", 2), ("dim_country", 3), ("dim_state", 4), ("dim_city", 5)]
_BY_ID = [("dim_department", "department_id", "department_name", "NULL"), ("dim_category", "category_id", "category_name", "department_id"),
          ("dim_product", "product_card_id", "product_name", "category_id"), ("dim_customer", "customer_id", "NULL", "customer_segment")]
GROWN_MEMBERS_SQL = f"""WITH
stored AS (WITH {_clean_ctes()} SELECT * FROM clean),
landed AS (WITH {_clean_ctes("order_batches", _BATCH_EXTRA, "run_id, order_item_id")} SELECT * FROM clean),
runs AS (SELECT run_id, min(landed_at) AS first_landed FROM order_batches GROUP BY ALL),
items AS (SELECT *, row_number() OVER (ORDER BY first_landed NULLS FIRST, run_id, _seq) AS place
          FROM (SELECT *, NULL AS run_id, NULL AS first_landed FROM stored
                UNION ALL BY NAME SELECT landed.*, first_landed FROM landed JOIN runs USING (run_id))),
lookups AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_id IS NOT NULL, CASE WHEN run_id IS NULL THEN name END, place) AS id
            FROM ({" UNION ALL ".join(
                f"SELECT '{t}' AS table_name, {src} AS name, min(place) AS place, arg_min(coalesce(run_id, -1), place) AS run, nullif(run, -1) AS run_id "
                f"FROM items GROUP BY {src}" for t, src, _, _ in LOOKUPS)})),
{", ".join(f"""{t} AS (SELECT {", ".join(_PATH[:n])}, row_number() OVER (ORDER BY min(place)) AS id, nullif(arg_min(coalesce(run_id, -1), place), -1) AS run_id
  FROM items GROUP BY {", ".join(_PATH[:n])})""" for t, n in _LEVELS)}
SELECT table_name, id AS member_id, name AS member_name, NULL AS parent_id, run_id AS first_run_id FROM lookups
UNION ALL SELECT 'dim_region', r.id, order_region, m.id, r.run_id FROM dim_region r JOIN lookups m ON m.table_name = 'dim_market' AND m.name = r.market
{"".join(f"""UNION ALL SELECT '{t}', c.id, c.{_PATH[n - 1]}, p.id, c.run_id FROM {t} c JOIN {above} p USING ({", ".join(_PATH[:n - 1])})
""" for (above, _), (t, n) in zip(_LEVELS, _LEVELS[1:]))}
{"".join(f"""UNION ALL (SELECT DISTINCT '{t}', {key}, {name}, {parent}, NULL FROM stored)
UNION ALL (SELECT '{t}', {key}, {name}, {parent}, run_id FROM items WHERE run_id IS NOT NULL AND {key} IS NOT NULL
  AND {key} NOT IN (SELECT {key} FROM stored WHERE {key} IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY place) = 1)
""" for t, key, name, parent in _BY_ID[:2])}
{"".join(f"""UNION ALL (SELECT '{t}', {key}, {name}, {parent}, i.run_id FROM items i {join} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY i.place) = 1)
""" for (t, key, name, _), parent, join in zip(_BY_ID[2:], ["category_id", "s.id"],
        ["", "JOIN lookups s ON s.table_name = 'dim_customer_segment' AND s.name = customer_segment"]))}"""

SALES_CUBE_SQL = _with(_clean_ctes() + f""",
places AS (SELECT order_id, {", ".join(_PATH)} FROM clean QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _seq) = 1)""", f"""
SELECT 5 - {" - ".join(f"grouping({c})" for c in _PATH)} AS place_level, 2 - grouping(department_id) - grouping(category_id) AS product_level,
  {", ".join(_PATH)}, department_id, category_id, count(DISTINCT order_id) AS orders, count(*) AS items,
  sum(coalesce(order_item_total, 0)) AS total, sum(coalesce(benefit_per_order, 0)) AS profit
FROM (SELECT p.*, department_id, category_id, order_item_total, benefit_per_order FROM clean JOIN places p USING (order_id))
GROUP BY ROLLUP ({", ".join(_PATH)}), ROLLUP (department_id, category_id)""")

"""Reference SQL (DuckDB dialect) for the batch jobs, used to test them.

Each constant is one statement over the raw tables registered as views under
their table names.  The statements restate each job independently of the
Spark code: JSON is checked with DuckDB's own parser, repeated keys keep the
value with the highest position, and ordered scans are plain window
functions.  Money leaves as DOUBLE and times as epoch milliseconds, so results
compare across engines.  Jobs with parameters use the example values of their
plans.
"""

from __future__ import annotations

# Types DuckDB's JSON parser reports for integers without fraction or exponent.
_INT = "t IN ('UBIGINT', 'BIGINT')"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# --- decoding: one CTE chain per topic ------------------------------------------------

_PURCHASES = [
    """purchase_raw AS (
  SELECT DISTINCT "partition" AS part, "offset" AS off, "timestamp" AS ts,
         decode(key) AS shop_id, value IS NULL AS is_null, decode(value) AS txt
  FROM purchase_records)""",
    """purchase_obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM purchase_raw)""",
    """purchase_kv AS (
  SELECT o.part, o.off, j.key AS k, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM purchase_obj o, json_each(CASE WHEN o.is_object THEN o.txt ELSE '{}' END) j
  GROUP BY ALL)""",
    """purchase_top AS (
  SELECT part, off, bool_or(k NOT IN ('shopId', 'products')) AS has_unknown,
         any_value(v) FILTER (WHERE k = 'shopId') AS shop_v, any_value(t) FILTER (WHERE k = 'shopId') AS shop_t,
         any_value(v) FILTER (WHERE k = 'products') AS products_v,
         any_value(t) FILTER (WHERE k = 'products') AS products_t
  FROM purchase_kv GROUP BY ALL)""",
    """purchase_entries AS (
  SELECT p.part, p.off, j.key AS product_id, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM purchase_top p, json_each(CASE WHEN p.products_t = 'OBJECT' THEN p.products_v ELSE '{}' END) j
  GROUP BY ALL)""",
    f"""purchase_entry_check AS (
  SELECT part, off, bool_and({_INT} AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS ints_ok
  FROM purchase_entries GROUP BY ALL)""",
    """purchases_decoded AS (
  SELECT r.part, r.off, r.ts, r.shop_id, json_extract_string(p.shop_v, '$') AS shop_field,
    CASE WHEN r.is_null THEN 'null_value'
         WHEN NOT r.is_object THEN 'bad_json'
         WHEN coalesce(p.has_unknown, false) THEN 'unknown_field'
         WHEN coalesce(p.shop_t, 'NULL') = 'NULL' OR coalesce(p.products_t, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN p.shop_t <> 'VARCHAR' OR p.products_t <> 'OBJECT' OR NOT coalesce(c.ints_ok, true) THEN 'bad_type'
    END AS reason
  FROM purchase_obj r LEFT JOIN purchase_top p USING (part, off) LEFT JOIN purchase_entry_check c USING (part, off))""",
    """lines AS (
  SELECT d.part AS source_partition, d.off AS source_offset, d.shop_id, e.product_id,
         CAST(e.v AS INTEGER) AS amount, d.ts
  FROM purchases_decoded d JOIN purchase_entries e USING (part, off) WHERE d.reason IS NULL)""",
]

_CATALOG = [
    """catalog_raw AS (
  SELECT DISTINCT "partition" AS part, "offset" AS off, "timestamp" AS ts,
         decode(key) AS product_id, value IS NULL AS is_null, decode(value) AS txt
  FROM catalog_records)""",
    """catalog_obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM catalog_raw)""",
    """catalog_kv AS (
  SELECT o.part, o.off, j.key AS k, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM catalog_obj o, json_each(CASE WHEN o.is_object THEN o.txt ELSE '{}' END) j
  GROUP BY ALL)""",
    """catalog_top AS (
  SELECT part, off, bool_or(k NOT IN ('id', 'name', 'buyingPrice', 'sellingPrice')) AS has_unknown,
         any_value(v) FILTER (WHERE k = 'id') AS id_v, any_value(t) FILTER (WHERE k = 'id') AS id_t,
         any_value(v) FILTER (WHERE k = 'name') AS name_v, any_value(t) FILTER (WHERE k = 'name') AS name_t,
         any_value(v) FILTER (WHERE k = 'buyingPrice') AS buy_v, any_value(t) FILTER (WHERE k = 'buyingPrice') AS buy_t,
         any_value(v) FILTER (WHERE k = 'sellingPrice') AS sell_v, any_value(t) FILTER (WHERE k = 'sellingPrice') AS sell_t
  FROM catalog_kv GROUP BY ALL)""",
    """catalog_decoded AS (
  SELECT r.part, r.off, r.ts, r.product_id, r.is_null AS is_deletion,
         json_extract_string(p.name_v, '$') AS product_name,
         TRY_CAST(p.buy_v AS DECIMAL(14,4)) AS buying_price, TRY_CAST(p.sell_v AS DECIMAL(14,4)) AS selling_price,
    CASE WHEN r.is_null THEN NULL
         WHEN NOT r.is_object THEN 'bad_json'
         WHEN coalesce(p.has_unknown, false) THEN 'unknown_field'
         WHEN coalesce(p.id_t, 'NULL') = 'NULL' OR coalesce(p.name_t, 'NULL') = 'NULL'
              OR coalesce(p.buy_t, 'NULL') = 'NULL' OR coalesce(p.sell_t, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN p.id_t <> 'VARCHAR' OR p.name_t <> 'VARCHAR'
              OR p.buy_t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR p.sell_t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR TRY_CAST(p.buy_v AS DECIMAL(14,4)) IS NULL OR TRY_CAST(p.sell_v AS DECIMAL(14,4)) IS NULL THEN 'bad_type'
         WHEN json_extract_string(p.id_v, '$') <> r.product_id THEN 'bad_value'
    END AS reason
  FROM catalog_obj r LEFT JOIN catalog_top p USING (part, off))""",
    """catalog_changes AS (
  SELECT product_id, ts, part, off, is_deletion, product_name, buying_price, selling_price
  FROM catalog_decoded WHERE reason IS NULL)""",
    """current_catalog AS (
  SELECT product_id, r.product_name, r.buying_price, r.selling_price, r.ts AS updated_at
  FROM (SELECT product_id, arg_max(c, (off, part)) AS r FROM catalog_changes c GROUP BY product_id)
  WHERE NOT r.is_deletion)""",
    """catalog_points AS (
  SELECT *, lag(is_deletion) OVER w AS prev_del, lag(product_name) OVER w AS prev_name,
         lag(buying_price) OVER w AS prev_buy, lag(selling_price) OVER w AS prev_sell,
         row_number() OVER w AS rn
  FROM catalog_changes WINDOW w AS (PARTITION BY product_id ORDER BY ts, off, part))""",
    """catalog_versions AS (
  SELECT product_id, product_name, buying_price, selling_price, valid_from, valid_to FROM (
    SELECT product_id, is_deletion, product_name, buying_price, selling_price, ts AS valid_from,
           lead(ts) OVER (PARTITION BY product_id ORDER BY ts, off, part) AS valid_to
    FROM catalog_points
    WHERE CASE WHEN is_deletion THEN rn > 1 AND NOT prev_del
               ELSE rn = 1 OR prev_del OR prev_name IS DISTINCT FROM product_name
                    OR prev_buy <> buying_price OR prev_sell <> selling_price END)
  WHERE NOT is_deletion AND (valid_to IS NULL OR valid_to <> valid_from))""",
]

_HISTORY = [
    """history_raw AS (
  SELECT DISTINCT "partition" AS part, "offset" AS off, "timestamp" AS ts,
         decode(key) AS id, value IS NULL AS is_null, decode(value) AS txt
  FROM profit_history_records)""",
    """history_obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM history_raw)""",
    """history_kv AS (
  SELECT o.part, o.off, j.key AS k, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM history_obj o, json_each(CASE WHEN o.is_object THEN o.txt ELSE '{}' END) j
  GROUP BY ALL)""",
    """history_top AS (
  SELECT part, off,
    bool_or(k NOT IN ('id', 'productId', 'productName', 'amountSold', 'profit', 'timeFrom', 'timeTo')) AS has_unknown,
    any_value(v) FILTER (WHERE k = 'id') AS id_v, any_value(t) FILTER (WHERE k = 'id') AS id_t,
    any_value(v) FILTER (WHERE k = 'productId') AS pid_v, any_value(t) FILTER (WHERE k = 'productId') AS pid_t,
    any_value(v) FILTER (WHERE k = 'productName') AS name_v, any_value(t) FILTER (WHERE k = 'productName') AS name_t,
    any_value(v) FILTER (WHERE k = 'amountSold') AS amt_v, any_value(t) FILTER (WHERE k = 'amountSold') AS amt_t,
    any_value(v) FILTER (WHERE k = 'profit') AS profit_v, any_value(t) FILTER (WHERE k = 'profit') AS profit_t,
    any_value(v) FILTER (WHERE k = 'timeFrom') AS from_v, any_value(t) FILTER (WHERE k = 'timeFrom') AS from_t,
    any_value(v) FILTER (WHERE k = 'timeTo') AS to_v, any_value(t) FILTER (WHERE k = 'timeTo') AS to_t
  FROM history_kv GROUP BY ALL)""",
    """history_decoded AS (
  SELECT r.part, r.off, r.ts, r.id, json_extract_string(p.pid_v, '$') AS product_id,
         json_extract_string(p.name_v, '$') AS product_name, TRY_CAST(p.amt_v AS INTEGER) AS amount_sold,
         TRY_CAST(p.profit_v AS DECIMAL(36,4)) AS profit, TRY_CAST(p.from_v AS BIGINT) AS time_from,
         TRY_CAST(p.to_v AS BIGINT) AS time_to,
    CASE WHEN r.is_null THEN 'null_value'
         WHEN NOT r.is_object THEN 'bad_json'
         WHEN coalesce(p.has_unknown, false) THEN 'unknown_field'
         WHEN coalesce(p.id_t, 'NULL') = 'NULL' OR coalesce(p.pid_t, 'NULL') = 'NULL'
              OR coalesce(p.name_t, 'NULL') = 'NULL' OR coalesce(p.amt_t, 'NULL') = 'NULL'
              OR coalesce(p.profit_t, 'NULL') = 'NULL' OR coalesce(p.from_t, 'NULL') = 'NULL'
              OR coalesce(p.to_t, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN p.id_t <> 'VARCHAR' OR p.pid_t <> 'VARCHAR' OR p.name_t <> 'VARCHAR'
              OR p.amt_t NOT IN ('UBIGINT', 'BIGINT') OR TRY_CAST(p.amt_v AS INTEGER) IS NULL
              OR p.profit_t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR TRY_CAST(p.profit_v AS DECIMAL(36,4)) IS NULL
              OR p.from_t NOT IN ('UBIGINT', 'BIGINT') OR TRY_CAST(p.from_v AS BIGINT) IS NULL
              OR p.to_t NOT IN ('UBIGINT', 'BIGINT') OR TRY_CAST(p.to_v AS BIGINT) IS NULL THEN 'bad_type'
         WHEN json_extract_string(p.id_v, '$') <> r.id OR length(json_extract_string(p.id_v, '$')) > 128
              OR length(json_extract_string(p.pid_v, '$')) > 128
              OR length(json_extract_string(p.name_v, '$')) > 128 THEN 'bad_value'
    END AS reason
  FROM history_obj r LEFT JOIN history_top p USING (part, off))""",
    """stored_history AS (
  SELECT id, r.product_id, r.product_name, CAST(r.amount_sold AS BIGINT) AS amount_sold, r.profit,
         r.time_from, r.time_to
  FROM (SELECT id, arg_max(h, (off, part)) AS r FROM history_decoded h WHERE reason IS NULL GROUP BY id))""",
]

_STOCK_EVENTS = [
    """event_raw AS (
  SELECT DISTINCT "partition" AS part, "offset" AS off, "timestamp" AS ts,
         decode(key) AS shop_id, value IS NULL AS is_null, decode(value) AS txt
  FROM stock_event_records)""",
    """event_obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM event_raw)""",
    """event_kv AS (
  SELECT o.part, o.off, j.key AS k, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM event_obj o, json_each(CASE WHEN o.is_object THEN o.txt ELSE '{}' END) j
  GROUP BY ALL)""",
    """event_top AS (
  SELECT part, off, bool_or(k NOT IN ('eventType', 'productId', 'amount')) AS has_unknown,
         any_value(v) FILTER (WHERE k = 'eventType') AS type_v, any_value(t) FILTER (WHERE k = 'eventType') AS type_t,
         any_value(v) FILTER (WHERE k = 'productId') AS pid_v, any_value(t) FILTER (WHERE k = 'productId') AS pid_t,
         any_value(v) FILTER (WHERE k = 'amount') AS amt_v, any_value(t) FILTER (WHERE k = 'amount') AS amt_t
  FROM event_kv GROUP BY ALL)""",
    """events_decoded AS (
  SELECT r.part, r.off, r.ts, r.shop_id, json_extract_string(p.type_v, '$') AS event_type,
         json_extract_string(p.pid_v, '$') AS product_id, TRY_CAST(p.amt_v AS INTEGER) AS amount,
    CASE WHEN r.is_null THEN 'null_value'
         WHEN NOT r.is_object THEN 'bad_json'
         WHEN coalesce(p.has_unknown, false) THEN 'unknown_field'
         WHEN coalesce(p.type_t, 'NULL') = 'NULL' OR coalesce(p.pid_t, 'NULL') = 'NULL'
              OR coalesce(p.amt_t, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN p.type_t <> 'VARCHAR' OR p.pid_t <> 'VARCHAR' OR p.amt_t NOT IN ('UBIGINT', 'BIGINT')
              OR TRY_CAST(p.amt_v AS INTEGER) IS NULL THEN 'bad_type'
         WHEN json_extract_string(p.type_v, '$') NOT IN ('ITEM_ADDED', 'ITEM_REMOVED') THEN 'bad_value'
    END AS reason
  FROM event_obj r LEFT JOIN event_top p USING (part, off))""",
]

_MOVEMENTS = [
    """movements AS (
  SELECT 'stock_event' AS source, part AS source_partition, off AS source_offset, shop_id, event_type,
         product_id, amount, ts
  FROM events_decoded WHERE reason IS NULL AND shop_id IS NOT NULL
  UNION ALL
  SELECT 'purchase', source_partition, source_offset, shop_id, 'ITEM_REMOVED', product_id, amount, ts
  FROM lines WHERE shop_id IS NOT NULL)""",
    """stock_levels AS (
  SELECT shop_id, product_id,
         CAST(sum(CASE WHEN event_type = 'ITEM_ADDED' THEN amount ELSE 0 END) AS BIGINT) AS added,
         CAST(sum(CASE WHEN event_type = 'ITEM_REMOVED' THEN amount ELSE 0 END) AS BIGINT) AS removed
  FROM movements GROUP BY shop_id, product_id)""",
]

_STOCK_STATE = [
    """state_raw AS (
  SELECT DISTINCT "partition" AS part, "offset" AS off, "timestamp" AS ts,
         decode(key) AS shop_id, value IS NULL AS is_null, decode(value) AS txt
  FROM stock_state_records)""",
    """state_obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM state_raw)""",
    """state_kv AS (
  SELECT o.part, o.off, j.key AS k, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM state_obj o, json_each(CASE WHEN o.is_object THEN o.txt ELSE '{}' END) j
  GROUP BY ALL)""",
    """state_top AS (
  SELECT part, off, bool_or(k <> 'productState') AS has_unknown,
         any_value(v) FILTER (WHERE k = 'productState') AS map_v, any_value(t) FILTER (WHERE k = 'productState') AS map_t
  FROM state_kv GROUP BY ALL)""",
    """state_entries AS (
  SELECT p.part, p.off, j.key AS product_id, arg_max(j.value, j.id) AS v, arg_max(j.type, j.id) AS t
  FROM state_top p, json_each(CASE WHEN p.map_t = 'OBJECT' THEN p.map_v ELSE '{}' END) j
  GROUP BY ALL)""",
    f"""state_entry_check AS (
  SELECT part, off, bool_and({_INT} AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS ints_ok
  FROM state_entries GROUP BY ALL)""",
    """state_decoded AS (
  SELECT r.part, r.off, r.ts, r.shop_id, r.is_null AS is_tombstone,
    CASE WHEN r.is_null THEN NULL
         WHEN NOT r.is_object THEN 'bad_json'
         WHEN coalesce(p.has_unknown, false) THEN 'unknown_field'
         WHEN coalesce(p.map_t, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN p.map_t <> 'OBJECT' OR NOT coalesce(c.ints_ok, true) THEN 'bad_type'
    END AS reason
  FROM state_obj r LEFT JOIN state_top p USING (part, off) LEFT JOIN state_entry_check c USING (part, off))""",
    """current_state AS (
  SELECT shop_id, r.part AS part, r.off AS off FROM (
    SELECT shop_id, arg_max(s, (off, part)) AS r FROM state_decoded s WHERE reason IS NULL GROUP BY shop_id)
  WHERE NOT r.is_tombstone)""",
    """current_levels AS (
  SELECT c.shop_id, e.product_id, CAST(e.v AS BIGINT) AS level
  FROM current_state c JOIN state_entries e USING (part, off))""",
]

_MS = "epoch_ms"

# --- statements -------------------------------------------------------------------------

DECODE_PURCHASE_RECORDS = _with(*_PURCHASES) + """
SELECT d.part AS "partition", d.off AS "offset", d.ts, d.shop_id,
       CASE WHEN d.reason IS NULL THEN d.shop_field END AS shop_field,
       CASE WHEN d.reason IS NULL THEN coalesce((
         SELECT map_from_entries(list(struct_pack(k := e.product_id, v := CAST(e.v AS INTEGER))))
         FROM purchase_entries e WHERE e.part = d.part AND e.off = d.off), MAP {}) END AS products,
       d.reason IS NULL AS valid, d.reason
FROM purchases_decoded d"""

DECODE_CATALOG_RECORDS = _with(*_CATALOG[:5]) + """
SELECT part AS "partition", off AS "offset", ts, product_id,
       CASE WHEN reason IS NULL AND NOT is_deletion THEN product_name END AS product_name,
       CASE WHEN reason IS NULL AND NOT is_deletion THEN CAST(buying_price AS DOUBLE) END AS buying_price,
       CASE WHEN reason IS NULL AND NOT is_deletion THEN CAST(selling_price AS DOUBLE) END AS selling_price,
       is_deletion, reason IS NULL AS valid, reason
FROM catalog_decoded"""

DECODE_HISTORY_RECORDS = _with(*_HISTORY[:5]) + """
SELECT part AS "partition", off AS "offset", ts, id,
       CASE WHEN reason IS NULL THEN product_id END AS product_id,
       CASE WHEN reason IS NULL THEN product_name END AS product_name,
       CASE WHEN reason IS NULL THEN amount_sold END AS amount_sold,
       CASE WHEN reason IS NULL THEN CAST(profit AS DOUBLE) END AS profit,
       CASE WHEN reason IS NULL THEN time_from END AS time_from,
       CASE WHEN reason IS NULL THEN time_to END AS time_to,
       reason IS NULL AS valid, reason
FROM history_decoded"""

DECODE_STOCK_EVENT_RECORDS = _with(*_STOCK_EVENTS) + """
SELECT part AS "partition", off AS "offset", ts, shop_id,
       CASE WHEN reason IS NULL THEN event_type END AS event_type,
       CASE WHEN reason IS NULL THEN product_id END AS product_id,
       CASE WHEN reason IS NULL THEN amount END AS amount,
       reason IS NULL AS valid, reason
FROM events_decoded"""

DECODE_STOCK_STATE_RECORDS = _with(*_STOCK_STATE[:7]) + """
SELECT d.part AS "partition", d.off AS "offset", d.ts, d.shop_id,
       CASE WHEN d.reason IS NULL AND NOT d.is_tombstone THEN coalesce((
         SELECT map_from_entries(list(struct_pack(k := e.product_id, v := CAST(e.v AS INTEGER))))
         FROM state_entries e WHERE e.part = d.part AND e.off = d.off), MAP {}) END AS product_state,
       d.is_tombstone, d.reason IS NULL AS valid, d.reason
FROM state_decoded d"""

QUARANTINE_SUMMARY = _with(*_PURCHASES[:7], *_CATALOG[:5], *_HISTORY[:5], *_STOCK_EVENTS, *_STOCK_STATE[:7]) + """
SELECT 'purchase_records' AS table_name, reason, count(*) AS records FROM purchases_decoded
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'catalog_records', reason, count(*) FROM catalog_decoded WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'profit_history_records', reason, count(*) FROM history_decoded WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'stock_event_records', reason, count(*) FROM events_decoded WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'stock_state_records', reason, count(*) FROM state_decoded WHERE reason IS NOT NULL GROUP BY reason"""

LATEST_CATALOG = _with(*_CATALOG[:7]) + """
SELECT product_id, product_name, CAST(buying_price AS DOUBLE) AS buying_price,
       CAST(selling_price AS DOUBLE) AS selling_price, updated_at
FROM current_catalog"""

CATALOG_AS_OF = _with(*_CATALOG[:6]) + """
SELECT product_id, r.product_name, CAST(r.buying_price AS DOUBLE) AS buying_price,
       CAST(r.selling_price AS DOUBLE) AS selling_price, r.ts AS valid_from
FROM (SELECT product_id, arg_max(c, (ts, off, part)) AS r FROM catalog_changes c
      WHERE ts <= TIMESTAMPTZ '2024-03-07 12:00:00+00' GROUP BY product_id)
WHERE NOT r.is_deletion"""

CATALOG_PRICE_VERSIONS = _with(*_CATALOG) + """
SELECT product_id, product_name, CAST(buying_price AS DOUBLE) AS buying_price,
       CAST(selling_price AS DOUBLE) AS selling_price, valid_from, valid_to
FROM catalog_versions"""

PURCHASE_LINES = _with(*_PURCHASES) + """
SELECT source_partition, source_offset, shop_id, product_id, amount, ts FROM lines"""

UNITS_BY_PRODUCT = _with(*_PURCHASES) + """
SELECT product_id, CAST(sum(amount) AS BIGINT) AS amount_sold FROM lines GROUP BY product_id"""

FREQUENTLY_BOUGHT_TOGETHER = _with(*_PURCHASES) + """,
sold AS (SELECT product_id, count(*) AS baskets FROM lines GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS baskets_together
          FROM lines a JOIN lines b USING (source_partition, source_offset)
          WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY baskets_together DESC, companion_id) AS rank,
       companion_id, baskets_together, baskets_together / baskets AS confidence
FROM pairs JOIN sold USING (product_id) QUALIFY rank <= 10"""

UNITS_BY_SHOP_PRODUCT = _with(*_PURCHASES) + """
SELECT shop_id, product_id, count(*) AS baskets, CAST(sum(amount) AS BIGINT) AS units
FROM lines WHERE shop_id IS NOT NULL GROUP BY shop_id, product_id"""

UNITS_BY_WINDOW = _with(*_PURCHASES) + """
SELECT product_id, make_timestamptz(w * 5000 * 1000) AS window_start,
       make_timestamptz((w + 1) * 5000 * 1000) AS window_end, CAST(sum(amount) AS BIGINT) AS amount_sold
FROM (SELECT *, floor(epoch_ms(ts) / 5000)::BIGINT AS w FROM lines) GROUP BY product_id, w"""

PROFIT_BY_PRODUCT = _with(*_PURCHASES, *_CATALOG[:7]) + """
SELECT c.product_id, c.product_name, u.amount_sold,
       CAST((c.selling_price - c.buying_price) * u.amount_sold AS DOUBLE) AS profit
FROM (SELECT product_id, CAST(sum(amount) AS BIGINT) AS amount_sold FROM lines GROUP BY product_id) u
JOIN current_catalog c USING (product_id)"""

PROFIT_BY_WINDOW = _with(*_PURCHASES, *_CATALOG[:7]) + """
SELECT c.product_id, c.product_name, make_timestamptz(u.w * 5000 * 1000) AS window_start,
       make_timestamptz((u.w + 1) * 5000 * 1000) AS window_end, u.amount_sold,
       CAST((c.selling_price - c.buying_price) * u.amount_sold AS DOUBLE) AS profit
FROM (SELECT product_id, floor(epoch_ms(ts) / 5000)::BIGINT AS w, CAST(sum(amount) AS BIGINT) AS amount_sold
      FROM lines GROUP BY ALL) u
JOIN current_catalog c USING (product_id)"""

UNKNOWN_PRODUCT_UNITS = _with(*_PURCHASES, *_CATALOG[:7]) + """
SELECT product_id, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS amount_sold
FROM lines WHERE product_id NOT IN (SELECT product_id FROM current_catalog) GROUP BY product_id"""

PROFIT_AS_OF_LAST_SALE = _with(*_PURCHASES, *_CATALOG[:6]) + """
SELECT product_id, r.product_name, amount_sold,
       CAST((r.selling_price - r.buying_price) * amount_sold AS DOUBLE) AS profit
FROM (
  SELECT u.product_id, u.amount_sold, arg_max(c, (c.ts, c.off, c.part)) AS r
  FROM (SELECT product_id, CAST(sum(amount) AS BIGINT) AS amount_sold, max(ts) AS last_sale
        FROM lines GROUP BY product_id) u
  JOIN catalog_changes c ON c.product_id = u.product_id AND c.ts <= u.last_sale
  GROUP BY u.product_id, u.amount_sold)
WHERE NOT r.is_deletion"""

RUNNING_UNITS = _with(*_PURCHASES) + """
SELECT source_partition, source_offset, product_id, ts, amount,
       CAST(sum(amount) OVER (PARTITION BY product_id ORDER BY ts, source_partition, source_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS amount_sold
FROM lines"""

RUNNING_UNITS_IN_WINDOW = _with(*_PURCHASES) + """
SELECT source_partition, source_offset, product_id, ts,
       make_timestamptz(floor(epoch_ms(ts) / 5000)::BIGINT * 5000 * 1000) AS window_start, amount,
       CAST(sum(amount) OVER (PARTITION BY product_id, floor(epoch_ms(ts) / 5000)
                              ORDER BY ts, source_partition, source_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS amount_sold
FROM lines"""

_CLASSIFIED = """classified AS (
  SELECT l.*, (floor(epoch_ms(l.ts) / 5000)::BIGINT + 1) * 5000 AS window_end_ms, s.stream_time
  FROM lines l JOIN (
    SELECT part, off, max(ts) OVER (PARTITION BY part ORDER BY off
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM purchases_decoded d
    WHERE reason IS NULL AND EXISTS (SELECT 1 FROM purchase_entries e WHERE e.part = d.part AND e.off = d.off)
  ) s ON s.part = l.source_partition AND s.off = l.source_offset)"""

_LATE = "(epoch_us(stream_time) >= (window_end_ms + 5000) * 1000)"

CLASSIFY_LATE_LINES = _with(*_PURCHASES, _CLASSIFIED) + f"""
SELECT source_partition, source_offset, product_id, ts, make_timestamptz(window_end_ms * 1000) AS window_end,
       stream_time, {_LATE} AS is_late
FROM classified"""

LATENESS_LOSS_BY_PRODUCT = _with(*_PURCHASES, _CLASSIFIED) + f"""
SELECT product_id, CAST(sum(amount) AS BIGINT) AS total_units,
       CAST(sum(CASE WHEN NOT {_LATE} THEN amount ELSE 0 END) AS BIGINT) AS counted_units,
       CAST(sum(CASE WHEN {_LATE} THEN amount ELSE 0 END) AS BIGINT) AS late_units,
       count(*) FILTER (WHERE {_LATE}) AS late_lines
FROM classified GROUP BY product_id"""

REBUILD_PROFIT_HISTORY = _with(*_PURCHASES, _CLASSIFIED, *_CATALOG[:6]) + f"""
SELECT product_id || '-' || time_from || '-' || time_to AS id, product_id, r.product_name, amount_sold,
       CAST((r.selling_price - r.buying_price) * amount_sold AS DOUBLE) AS profit, time_from, time_to
FROM (
  SELECT w.product_id, w.time_from, w.time_to, w.amount_sold, arg_max(c, (c.ts, c.off, c.part)) AS r
  FROM (SELECT product_id, window_end_ms - 5000 AS time_from, window_end_ms AS time_to,
               CAST(sum(amount) AS BIGINT) AS amount_sold, max(ts) AS last_line
        FROM classified WHERE NOT {_LATE} GROUP BY ALL) w
  JOIN catalog_changes c ON c.product_id = w.product_id AND c.ts <= w.last_line
  GROUP BY ALL)
WHERE NOT r.is_deletion"""

RUNNING_PROFIT = _with(*_PURCHASES, *_CATALOG[:6]) + """
SELECT source_partition, source_offset, product_id, ts, amount_sold,
       CASE WHEN NOT r.is_deletion THEN r.product_name END AS product_name,
       CASE WHEN NOT r.is_deletion THEN CAST((r.selling_price - r.buying_price) * amount_sold AS DOUBLE) END AS profit
FROM (
  SELECT l.source_partition, l.source_offset, l.product_id, l.ts, l.amount_sold,
         arg_max(c, (c.ts, c.off, c.part)) AS r
  FROM (SELECT *, CAST(sum(amount) OVER (PARTITION BY product_id ORDER BY ts, source_partition, source_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS amount_sold
        FROM lines) l
  LEFT JOIN catalog_changes c ON c.product_id = l.product_id AND c.ts <= l.ts
  GROUP BY ALL)"""

HISTORY_IN_RANGE = _with(*_HISTORY) + """
SELECT id, product_id, product_name, amount_sold, CAST(profit AS DOUBLE) AS profit, time_from, time_to
FROM stored_history WHERE time_from >= 1709683200000 AND time_to <= 1709856000000"""

PROFIT_IN_RANGE = _with(*_HISTORY) + """
SELECT product_id, count(*) AS windows, CAST(sum(amount_sold) AS BIGINT) AS amount_sold,
       CAST(sum(profit) AS DOUBLE) AS profit
FROM stored_history WHERE time_from >= 1709683200000 AND time_to <= 1709856000000 GROUP BY product_id"""

PROFIT_BY_DAY = _with(*_HISTORY) + """
SELECT product_id, CAST(make_timestamp(floor(time_from / 86400000)::BIGINT * 86400000 * 1000) AS DATE) AS day,
       count(*) AS windows, CAST(sum(amount_sold) AS BIGINT) AS amount_sold, CAST(sum(profit) AS DOUBLE) AS profit
FROM stored_history GROUP BY ALL"""

PROFIT_RANGE_REPORT = _with(*_HISTORY, *_CATALOG[:7]) + """
SELECT CAST(row_number() OVER (ORDER BY c.product_id) AS INTEGER) AS position, c.product_id, c.product_name,
       CAST(coalesce(s.profit, 0) AS DOUBLE) AS profit
FROM current_catalog c LEFT JOIN (
  SELECT product_id, sum(profit) AS profit FROM stored_history
  WHERE time_from >= 1709683200000 AND time_to <= 1709856000000 GROUP BY product_id) s USING (product_id)"""

PROFIT_REPORT = _with(*_PURCHASES, *_CATALOG[:7]) + """
SELECT CAST(row_number() OVER (ORDER BY c.product_id) AS INTEGER) AS position, c.product_id, c.product_name,
       CAST(coalesce(p.profit, 0) AS DOUBLE) AS profit
FROM current_catalog c LEFT JOIN (
  SELECT product_id, CASE WHEN NOT r.is_deletion THEN (r.selling_price - r.buying_price) * amount_sold END AS profit
  FROM (
    SELECT u.product_id, u.amount_sold, arg_max(v, (v.ts, v.off, v.part)) AS r
    FROM (SELECT product_id, CAST(sum(amount) AS BIGINT) AS amount_sold, max(ts) AS last_sale
          FROM lines GROUP BY product_id) u
    JOIN catalog_changes v ON v.product_id = u.product_id AND v.ts <= u.last_sale
    GROUP BY ALL)) p USING (product_id)"""

UNION_STOCK_EVENTS = _with(*_PURCHASES, *_STOCK_EVENTS, _MOVEMENTS[0]) + """
SELECT source, source_partition, source_offset, shop_id, event_type, product_id, amount, ts FROM movements"""

STOCK_BY_SHOP = _with(*_PURCHASES, *_STOCK_EVENTS, *_MOVEMENTS) + """
SELECT shop_id, product_id, added, removed, added - removed AS stock FROM stock_levels"""

RUNNING_STOCK = _with(*_PURCHASES, *_STOCK_EVENTS, _MOVEMENTS[0]) + """
SELECT source, source_partition, source_offset, shop_id, product_id, ts,
       CAST(CASE WHEN event_type = 'ITEM_ADDED' THEN amount ELSE -amount END AS BIGINT) AS delta,
       CAST(sum(CASE WHEN event_type = 'ITEM_ADDED' THEN amount ELSE -amount END) OVER (
         PARTITION BY shop_id, product_id
         ORDER BY ts, CASE WHEN event_type = 'ITEM_ADDED' THEN 0 ELSE 1 END,
                  CASE WHEN source = 'stock_event' THEN 0 ELSE 1 END, source_partition, source_offset
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stock
FROM movements"""

GENERATE_STOCK_EVENTS = _with(*_PURCHASES) + """
SELECT source_partition, source_offset, shop_id, 'ITEM_REMOVED' AS event_type, product_id, amount, ts FROM lines"""

REPLAY_STOCK_STATE_CACHE = _with(*_STOCK_STATE) + """
SELECT c.shop_id, (SELECT map_from_entries(list(struct_pack(k := l.product_id, v := l.level)))
                   FROM current_levels l WHERE l.shop_id = c.shop_id) AS product_state
FROM current_state c"""

LOOKUP_PRODUCT_STOCK = _with(*_STOCK_STATE) + """
SELECT p.pick_id, p.shop_id, p.product_id, coalesce(l.level, 0) AS available
FROM basket_picks p LEFT JOIN current_levels l ON l.shop_id = p.shop_id AND l.product_id = p.product_id"""

RECONCILE_STOCK_STATE = _with(*_PURCHASES, *_STOCK_EVENTS, *_MOVEMENTS, *_STOCK_STATE) + """
SELECT coalesce(p.shop_id, c.shop_id) AS shop_id, coalesce(p.product_id, c.product_id) AS product_id,
       p.level AS published, c.added - c.removed AS computed
FROM current_levels p FULL OUTER JOIN stock_levels c ON p.shop_id = c.shop_id AND p.product_id = c.product_id
WHERE p.level IS DISTINCT FROM c.added - c.removed"""

SHOP_STOCK_REPORT = _with(*_CATALOG[:7], *_STOCK_STATE) + """
SELECT CAST(row_number() OVER (ORDER BY c.product_id) AS INTEGER) AS position, c.product_id, c.product_name,
       coalesce(l.level, 0) AS stock
FROM current_catalog c LEFT JOIN current_levels l ON l.product_id = c.product_id AND l.shop_id = '001'"""

_PICK_AVAILABLE = """pick_available AS (
  SELECT p.*, coalesce(CASE WHEN NOT r.is_tombstone THEN TRY_CAST(e.v AS BIGINT) END, 0) AS available
  FROM basket_picks p
  LEFT JOIN (
    SELECT p2.pick_id, arg_max(s, (s.ts, s.off, s.part)) AS r
    FROM basket_picks p2 JOIN state_decoded s
      ON s.shop_id = p2.shop_id AND s.ts <= p2.picked_at AND s.reason IS NULL
    GROUP BY p2.pick_id) m USING (pick_id)
  LEFT JOIN state_entries e ON e.part = m.r.part AND e.off = m.r.off AND e.product_id = p.product_id)"""

DETECT_STOCKOUTS = _with(*_STOCK_STATE, _PICK_AVAILABLE) + """
SELECT pick_id, shop_id, product_id, picked_at, available
FROM pick_available WHERE shop_id IS NOT NULL AND available <= 0"""

BUILD_BASKETS = _with(*_STOCK_STATE, _PICK_AVAILABLE) + """
SELECT b.basket_id, b.shop_id,
       coalesce((SELECT map_from_entries(list(struct_pack(k := k.product_id, v := k.units)))
                 FROM (SELECT product_id, arg_max(units, pick_order) AS units FROM (
                         SELECT product_id, pick_order,
                                CAST(least(wanted, available, 8) AS INTEGER) AS units
                         FROM pick_available a
                         WHERE a.basket_id = b.basket_id AND a.shop_id IS NOT NULL AND a.wanted IS NOT NULL
                           AND a.available > 0)
                       GROUP BY product_id) k), MAP {}) AS products,
       b.picked_at
FROM (SELECT basket_id, min(shop_id) AS shop_id, max(picked_at) AS picked_at FROM basket_picks GROUP BY basket_id) b"""

RESTOCK_WITH_COOLDOWN = "WITH RECURSIVE " + _with(*_STOCK_STATE, _PICK_AVAILABLE)[len("WITH "):] + """,
stockouts AS (
  SELECT shop_id, product_id, pick_id, picked_at,
         row_number() OVER (PARTITION BY shop_id, product_id ORDER BY picked_at, pick_id) AS n
  FROM pick_available WHERE shop_id IS NOT NULL AND available <= 0),
chain AS (
  SELECT shop_id, product_id, n, picked_at AS last_restock, true AS restocked, pick_id
  FROM stockouts WHERE n = 1
  UNION ALL
  SELECT s.shop_id, s.product_id, s.n,
         CASE WHEN epoch_us(s.picked_at) - epoch_us(c.last_restock) > 10000000 THEN s.picked_at ELSE c.last_restock END,
         epoch_us(s.picked_at) - epoch_us(c.last_restock) > 10000000, s.pick_id
  FROM chain c JOIN stockouts s ON s.shop_id = c.shop_id AND s.product_id = c.product_id AND s.n = c.n + 1)
SELECT shop_id, product_id, pick_id, last_restock AS restock_at, 1000 AS amount FROM chain WHERE restocked"""

STOCK_STATE_AS_OF = _with(*_STOCK_STATE) + """
SELECT shop_id, (SELECT map_from_entries(list(struct_pack(k := e.product_id, v := CAST(e.v AS BIGINT))))
                 FROM state_entries e WHERE e.part = r.part AND e.off = r.off) AS product_state,
       r.ts AS as_of
FROM (SELECT shop_id, arg_max(s, (ts, off, part)) AS r FROM state_decoded s
      WHERE reason IS NULL AND ts <= TIMESTAMPTZ '2024-03-07 12:00:00+00' GROUP BY shop_id)
WHERE NOT r.is_tombstone"""

LOOKUP_SHOP_STOCK = _with(*_STOCK_STATE) + """
SELECT s.shop_id, (SELECT map_from_entries(list(struct_pack(k := l.product_id, v := l.level)))
                   FROM current_levels l WHERE l.shop_id = s.shop_id) AS product_state
FROM shops s"""

MAINTAIN_STOCK_STATE = _with(*_PURCHASES, *_STOCK_EVENTS, *_MOVEMENTS) + """
SELECT shop_id, map_from_entries(list(struct_pack(k := product_id, v := added - removed))) AS product_state
FROM stock_levels GROUP BY shop_id"""

EXPORT_PROFIT_HISTORY = _with(*_HISTORY) + """
SELECT id, product_id, product_name, amount_sold, CAST(profit AS DOUBLE) AS profit, time_from, time_to
FROM stored_history"""

RESTOCK_STOCKOUTS = RESTOCK_WITH_COOLDOWN.replace(
    "SELECT shop_id, product_id, pick_id, last_restock AS restock_at, 1000 AS amount FROM chain WHERE restocked",
    "SELECT pick_id, shop_id, 'ITEM_ADDED' AS event_type, product_id, 1000 AS amount, last_restock AS ts "
    "FROM chain WHERE restocked")

# Continuous jobs end with the rows of their batch counterparts.
MAINTAIN_PROFIT_TABLE = PROFIT_AS_OF_LAST_SALE
PUBLISH_PROFIT_HISTORY = REBUILD_PROFIT_HISTORY

"""Reference SQL (DuckDB dialect) stating what the jobs compute, used to test them.

Each constant is a complete query over the raw tables registered as views under
their own names.  The unify texts are written independently of the Spark plans:
window functions over the raw rows, as a warehouse would run them.  Column lists
come from the feed specs, since both sides must agree on the report schemas.
"""

from __future__ import annotations

from opsfold.feeds import FEEDS, RAW_TABLES

TS_OK = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
STORE = "string_split(source_table, '_')[2]"
BRAND = "string_split(source_table, '_')[1]"
OFFSET_MINUTES = (
    f"CASE upper({STORE}) WHEN 'US' THEN -420 WHEN 'IN' THEN 330 WHEN 'CA' THEN -300 WHEN 'AE' THEN 240 ELSE 0 END"
)


def _parsed(c: str) -> str:
    return f"(CASE WHEN {TS_OK.format(c=c)} THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"


def _shifted(c: str) -> str:
    return f"({_parsed(c)} + to_minutes({OFFSET_MINUTES}))"


def _loader(feed: str) -> str:
    if FEEDS[feed].loader_prefix == "":
        return "loader_user_id AS _loader_user_id, loader_batch_runtime AS _loader_batch_runtime, loader_batch_id AS _loader_batch_id"
    return "_loader_user_id, _loader_batch_runtime, _loader_batch_id"


def _source(feed: str) -> str:
    spec = FEEDS[feed]
    cond = f"lower(source_table) LIKE '{spec.pattern}'"
    if spec.not_pattern:
        cond += f" AND lower(source_table) NOT LIKE '{spec.not_pattern}'"
    return f"SELECT * EXCLUDE ({', '.join(_loader_raw(feed))}), {_loader(feed)} FROM {spec.raw_table} WHERE {cond}"


def _loader_raw(feed: str) -> list[str]:
    if FEEDS[feed].loader_prefix == "":
        return ["loader_user_id", "loader_batch_runtime", "loader_batch_id"]
    return ["_loader_user_id", "_loader_batch_runtime", "_loader_batch_id"]


def _project(feed: str, extra: str = "") -> str:
    spec = FEEDS[feed]
    cols = [f"{BRAND} AS brand", f"{STORE} AS store"]
    for n, _ in spec.columns:
        expr = _shifted(n) if n in spec.shifted else n
        cols.append(f"{expr} AS {spec.out_name(n)}")
        for const, after in spec.constants_after.items():
            if after == n:
                cols.append(f"'oms' AS {const}")
    if spec.exchange_rates:
        cols += ["exchange_currency_rate", "exchange_currency_code"]
    cols += ["_loader_user_id", "_loader_batch_runtime", "_loader_batch_id", "'manual' AS _run_id"]
    if spec.sequence_order:
        cols.append("_seq_id")
    cols.append("source_table AS _source_table")
    return ", ".join(cols)


def _partition(spec_keys: tuple[str, ...], extra: tuple[str, ...] = ()) -> str:
    return ", ".join(("source_table",) + extra + spec_keys)


def unified_sql(feed: str) -> str:
    """Current rows of a feed, deduplicated per source table (audit time left out)."""
    spec = FEEDS[feed]
    part = _partition(spec.keys)
    others = [n for n in spec.raw_names if n not in spec.keys] + ["_loader_user_id", "_loader_batch_id"]
    if spec.dedup == "latest_batch":
        rank = f"max(_loader_batch_runtime) OVER (PARTITION BY {part})"
        keep = "_loader_batch_runtime IS NOT DISTINCT FROM _best"
        body = f"SELECT * EXCLUDE (_best) FROM (SELECT *, {rank} AS _best FROM src) WHERE {keep}"
    elif spec.dedup == "latest_update":
        rank = f"dense_rank() OVER (PARTITION BY {part} ORDER BY {_parsed('Updated')} DESC NULLS LAST, _loader_batch_runtime DESC NULLS LAST)"
        body = f"SELECT * EXCLUDE (_r) FROM (SELECT *, {rank} AS _r FROM src) WHERE _r = 1"
    else:
        order = ", ".join(["_loader_batch_runtime DESC NULLS LAST"] + [f"{c} ASC NULLS FIRST" for c in others])
        body = f"SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _r FROM src) WHERE _r = 1"
    steps = [f"src AS ({_source(feed)})", f"kept AS ({body})"]
    last = "kept"
    if spec.sequence_order:
        listed = list(spec.sequence_order)
        rest = [n for n in spec.raw_names if n not in listed] + ["_loader_user_id", "_loader_batch_id"]
        order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["_loader_batch_runtime"] + listed + rest)
        steps.append(f"seq AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _seq_id FROM kept)")
        last = "seq"
    if spec.exchange_rates:
        steps.append(
            f"rated AS (SELECT {last}.*, coalesce(r.value, 1)::DECIMAL(18,9) AS exchange_currency_rate, "
            f"coalesce(r.from_currency_code, {last}.Currency) AS exchange_currency_code FROM {last} "
            f"LEFT JOIN (SELECT * FROM exchange_rates WHERE from_currency_code = 'USD') r "
            f"ON r.date = CAST({_parsed('OrderDateasdd_mm_yyyyhh_MM_ss')} AS DATE) AND r.to_currency_code = {last}.Currency)"
        )
        last = "rated"
    return f"WITH {', '.join(steps)} SELECT {_project(feed)} FROM {last}"


UNIFIED = {feed: unified_sql(feed) for feed in (
    "sale_orders", "invoices", "shipping_packages", "return_invoices", "reverse_pickups",
    "inventory", "shelf_inventory", "item_master", "purchase_orders", "goods_receipts",
    "courier_returns", "putaways", "gatepasses", "vendor_items",
)}

def literal_unified_sql(feed: str) -> str:
    """The alternative-grain loads, written as window queries over the raw rows."""
    if feed == "invoices":
        spec = FEEDS[feed]
        part = _partition(spec.keys)
        rest = [n for n in spec.raw_names if n not in ("InvoiceTax", "InvoiceTotal")] + ["_loader_user_id", "_loader_batch_id"]
        order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["_loader_batch_runtime", "InvoiceTax", "InvoiceTotal"] + rest)
        return (
            f"WITH src AS ({_source(feed)}), "
            f"seq AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _seq_id FROM src), "
            f"kept AS (SELECT * EXCLUDE (_best) FROM (SELECT *, max(_loader_batch_runtime) OVER (PARTITION BY {part}) AS _best FROM seq) "
            f"WHERE _loader_batch_runtime IS NOT DISTINCT FROM _best) "
            f"SELECT {_project(feed)} FROM kept"
        )
    if feed == "inventory":
        rank = f"dense_rank() OVER (PARTITION BY source_table, ItemSkuCode ORDER BY {_parsed('Updated')} DESC NULLS LAST)"
        return (
            f"WITH src AS ({_source(feed)}), kept AS (SELECT * EXCLUDE (_r) FROM (SELECT *, {rank} AS _r FROM src) WHERE _r = 1) "
            f"SELECT {_project(feed)} FROM kept"
        )
    if feed == "reverse_pickups":
        part = "source_table, ReversePickupCreated, ItemSkuCode, ReversePickupNo"
        return (
            f"WITH src AS ({_source(feed)}), kept AS (SELECT * EXCLUDE (_best) FROM (SELECT *, max(_loader_batch_runtime) "
            f"OVER (PARTITION BY {part}) AS _best FROM src) WHERE _loader_batch_runtime IS NOT DISTINCT FROM _best) "
            f"SELECT {_project(feed)} FROM kept"
        )
    raise KeyError(feed)


LITERAL_UNIFIED = {f: literal_unified_sql(f) for f in ("invoices", "inventory", "reverse_pickups")}

RAW_TABLE_KEYS = {
    "raw_sale_orders": ("sale_orders", "_loader_batch_runtime"),
    "raw_invoices": ("invoices", "_loader_batch_runtime"),
    "raw_shipping_packages": ("shipping_packages", "_loader_batch_runtime"),
    "raw_return_invoices": ("return_invoices", "_loader_batch_runtime"),
    "raw_reverse_pickups": ("reverse_pickups", "_loader_batch_runtime"),
    "raw_inventory_snapshots": ("inventory", "_loader_batch_runtime"),
    "raw_shelf_inventory": ("shelf_inventory", "_loader_batch_runtime"),
    "raw_item_master": ("item_master", "_loader_batch_runtime"),
    "raw_purchase_orders": ("purchase_orders", "_loader_batch_runtime"),
    "raw_goods_receipts": ("goods_receipts", "loader_batch_runtime"),
}


def _per_table(template: str) -> str:
    return " UNION ALL ".join(
        template.format(table=t, rt=rt, feed=f, bid=rt.replace("runtime", "id"))
        for t, (f, rt) in RAW_TABLE_KEYS.items()
    )


FEED_FRESHNESS_BY_SOURCE_SQL = f"""
WITH per AS ({_per_table("SELECT '{table}' AS \"table\", source_table, count(*) AS rows, count(DISTINCT {rt}) AS batches, max({rt}) AS last_runtime FROM {table} GROUP BY source_table")})
SELECT per.*, (max(last_runtime) OVER (PARTITION BY "table")) - last_runtime AS lag_ms FROM per
"""

LATE_TIME = {
    "raw_sale_orders": "Updated", "raw_invoices": "InvoiceCreatedDate", "raw_shipping_packages": "Created",
    "raw_return_invoices": "ReturnDate", "raw_reverse_pickups": "ReversePickupCreated",
    "raw_inventory_snapshots": "Updated", "raw_item_master": "Updated", "raw_purchase_orders": "Updated",
    "raw_goods_receipts": "GRNDate",
}

LATE_ARRIVING_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", source_table, count(*) AS rows, "
    + (
        f"count(*) FILTER (WHERE {rt} - epoch_ms({_parsed(LATE_TIME[t])}) > 2592000000) AS late_rows"
        if t in LATE_TIME
        else "0 AS late_rows"
    )
    + f" FROM {t} GROUP BY source_table"
    for t, (f, rt) in RAW_TABLE_KEYS.items()
)


def _reasons(t: str, feed: str, rt: str) -> str:
    spec = FEEDS[feed]
    null_key = " OR ".join(f"({k} IS NULL OR regexp_full_match({k}, '\\s*'))" for k in spec.keys)
    ts = spec.timestamp_columns
    bad = " OR ".join(f"({c} IS NOT NULL AND {c} <> '' AND {_parsed(c)} IS NULL)" for c in ts) or "false"
    return (
        f"SELECT '{t}' AS \"table\", source_table, unnest(list_filter([CASE WHEN {null_key} THEN 'null_key' END, "
        f"CASE WHEN {bad} THEN 'bad_timestamp' END, CASE WHEN {rt} IS NULL THEN 'null_runtime' END], lambda x: x IS NOT NULL)) AS reason FROM {t}"
    )


QUARANTINE_INVALID_ROWS_SQL = (
    "SELECT \"table\", source_table, reason, count(*) AS rows FROM ("
    + " UNION ALL ".join(_reasons(t, f, rt) for t, (f, rt) in RAW_TABLE_KEYS.items())
    + ") GROUP BY ALL"
)

DUPLICATE_RATE_KEYS_SQL = """
SELECT date, to_currency_code, count(*) AS rates, list_sort(list_distinct(list(from_currency_code))) AS from_currencies
FROM exchange_rates GROUP BY ALL HAVING count(*) >= 2
"""

BATCH_RUNTIME_TIMESTAMPS_SQL = _per_table(
    "SELECT DISTINCT '{table}' AS \"table\", {bid} AS batch_id, {rt} AS runtime, make_timestamp({rt} * 1000) AS runtime_at FROM {table}"
)

DISCOVER_FEED_SOURCES_SQL = (
    "WITH names AS (SELECT source_table, sum(n) AS raw_rows FROM ("
    + _per_table("SELECT source_table, count(*) AS n FROM {table} GROUP BY source_table")
    + ") GROUP BY source_table), pats(feed, pat, notpat) AS (VALUES "
    + ", ".join(f"('{f}', '{s.pattern}', {repr(s.not_pattern) if s.not_pattern else 'NULL'})" for f, s in FEEDS.items())
    + ") SELECT feed, source_table, string_split(source_table, '_')[1] AS brand, string_split(source_table, '_')[2] AS store, raw_rows "
    "FROM names JOIN pats ON lower(source_table) LIKE pat AND (notpat IS NULL OR lower(source_table) NOT LIKE notpat)"
)

STORE_COUNTRY_LABELS_SQL = (
    "WITH labels AS (SELECT DISTINCT label FROM (SELECT Currency AS label FROM raw_sale_orders UNION ALL "
    + _per_table("SELECT string_split(source_table, '_')[2] AS label FROM {table}")
    + ")) SELECT label, CASE WHEN label IN ('Amazon.com', 'USD', 'US') THEN 'United States' "
    "WHEN label IN ('Amazon.ca', 'CAD') THEN 'Canada' WHEN label IN ('Amazon.co.uk', 'UK') THEN 'United Kingdom' "
    "WHEN label = 'Amazon.co.mx' THEN 'Mexico' WHEN label = 'INR' THEN 'India' ELSE label END AS store_name FROM labels"
)

ORDER_ITEM_STATUS_TRANSITIONS_SQL = """
WITH per AS (
  SELECT source_table, SaleOrderItemCode, DisplayOrderCode, _loader_batch_runtime AS rt, min(SaleOrderItemStatus) AS status
  FROM raw_sale_orders WHERE _loader_batch_runtime IS NOT NULL AND SaleOrderItemStatus IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT status, lag(status) OVER (PARTITION BY source_table, SaleOrderItemCode, DisplayOrderCode ORDER BY rt) AS prev FROM per
)
SELECT prev AS from_status, status AS to_status, count(*) AS transitions FROM steps
WHERE prev IS NOT NULL AND prev <> status GROUP BY ALL
"""

UNNEST_ORDER_ITEMS_SQL = """
SELECT order_id, created_at, CASE WHEN len(items) > 0 THEN i END AS item_pos, CASE WHEN len(items) > 0 THEN items[i].sku END AS sku
FROM nested_orders, LATERAL (SELECT unnest(CASE WHEN len(items) > 0 THEN range(1, len(items) + 1) ELSE [NULL] END) AS i)
"""

UNNEST_ITEM_TAXES_SQL = """
WITH items AS (
  SELECT order_id, CASE WHEN len(items) > 0 THEN i END AS item_pos, CASE WHEN len(items) > 0 THEN items[i] END AS item
  FROM nested_orders, LATERAL (SELECT unnest(CASE WHEN len(items) > 0 THEN range(1, len(items) + 1) ELSE [NULL] END) AS i)
)
SELECT order_id, item_pos, item.sku AS sku, CASE WHEN len(item.taxes) > 0 THEN j END AS tax_pos,
       CASE WHEN len(item.taxes) > 0 THEN item.taxes[j].code END AS code,
       CASE WHEN len(item.taxes) > 0 THEN item.taxes[j].amount END AS amount
FROM items, LATERAL (SELECT unnest(CASE WHEN len(item.taxes) > 0 THEN range(1, len(item.taxes) + 1) ELSE [NULL] END) AS j)
"""

FLATTEN_ORDER_ITEMS_JSON_SQL = """
SELECT order_id, i AS item_pos, json_extract_string(items_json, '$[' || (i - 1) || '].sku') AS sku
FROM nested_orders, LATERAL (SELECT unnest(range(1, CAST(json_array_length(items_json) AS BIGINT) + 1)) AS i)
WHERE items_json IS NOT NULL
"""

FLATTEN_ITEM_TAXES_JSON_SQL = """
WITH items AS (
  SELECT order_id, i AS item_pos, json_extract(items_json, '$[' || (i - 1) || ']') AS item
  FROM nested_orders, LATERAL (SELECT unnest(range(1, CAST(json_array_length(items_json) AS BIGINT) + 1)) AS i)
  WHERE items_json IS NOT NULL
)
SELECT order_id, item_pos, json_extract_string(item, '$.sku') AS sku, j AS tax_pos,
       json_extract_string(item, '$.taxes[' || (j - 1) || '].code') AS code,
       CAST(json_extract_string(item, '$.taxes[' || (j - 1) || '].amount') AS DECIMAL(18,4)) AS amount
FROM items, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(item, '$.taxes'), 0) AS BIGINT) + 1)) AS j)
"""

U = UNIFIED

DAILY_ORDER_VALUE_BY_CURRENCY_SQL = f"""
WITH so AS ({U['sale_orders']})
SELECT brand, store, CAST(order_date AS DATE) AS order_day, Currency AS currency, count(*) AS items,
       CAST(sum(SellingPrice) AS DECIMAL(28,4)) AS selling_value,
       count(*) FILTER (WHERE exchange_currency_code IS NULL OR exchange_currency_code <> 'USD') AS rate_days_missing
FROM so GROUP BY ALL
"""

MONTHLY_TAX_BY_STATE_SQL = f"""
WITH so AS ({U['sale_orders']})
SELECT brand, store, strftime(order_date, '%Y-%m') AS month, regexp_replace(ShippingAddressState, '^\\s+|\\s+$', '', 'g') AS state,
       count(*) AS items, CAST(sum(CGST) AS DECIMAL(28,4)) AS cgst, CAST(sum(SGST) AS DECIMAL(28,4)) AS sgst,
       CAST(sum(IGST) AS DECIMAL(28,4)) AS igst
FROM so GROUP BY ALL
"""

ORDER_VALUE_IN_BASE_CURRENCY_SQL = f"""
WITH so AS ({U['sale_orders']})
SELECT brand, store, strftime(order_date, '%Y-%m') AS month, count(*) AS items,
       sum(CASE WHEN exchange_currency_code = 'USD' AND exchange_currency_rate <> 0 AND (Currency = 'USD' OR exchange_currency_rate <> 1)
                THEN CAST(SellingPrice AS DOUBLE) / CAST(exchange_currency_rate AS DOUBLE) END) AS selling_value_base,
       count(*) FILTER (WHERE NOT coalesce(exchange_currency_code = 'USD' AND exchange_currency_rate <> 0 AND (Currency = 'USD' OR exchange_currency_rate <> 1), false)) AS unconverted_items
FROM so GROUP BY ALL
"""

RATE_COVERAGE_GAPS_SQL = f"""
WITH so AS ({U['sale_orders']}),
days AS (SELECT CAST(order_date - to_minutes({OFFSET_MINUTES.replace('source_table', '_source_table')}) AS DATE) AS order_day, Currency AS currency FROM so)
SELECT order_day, currency, count(*) AS items FROM days d
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.from_currency_code = 'USD' AND r.value IS NOT NULL
                  AND r.date = d.order_day AND r.to_currency_code = d.currency)
GROUP BY ALL
"""

ADD_CALENDAR_INTERVAL_SQL = f"""
WITH so AS ({U['sale_orders']})
SELECT _source_table, SaleOrderItemCode, DisplayOrderCode, order_date, order_date + INTERVAL 1 MONTH AS due_date FROM so
"""

RETURN_RATE_BY_SKU_SQL = f"""
WITH so AS ({U['sale_orders']}), ri AS (SELECT DISTINCT * FROM ({U['return_invoices']})),
sold AS (SELECT ItemSKUCode AS sku, count(*) AS sold_items FROM so WHERE ItemSKUCode IS NOT NULL GROUP BY 1),
ret AS (SELECT ItemSKUCode AS sku, sum(coalesce(Quantity, 0)) AS returned_qty FROM ri WHERE ItemSKUCode IS NOT NULL GROUP BY 1)
SELECT coalesce(sold.sku, ret.sku) AS sku, coalesce(sold_items, 0) AS sold_items, CAST(coalesce(returned_qty, 0) AS BIGINT) AS returned_qty,
       CASE WHEN coalesce(sold_items, 0) = 0 THEN NULL ELSE coalesce(returned_qty, 0) / sold_items END AS return_rate
FROM sold FULL OUTER JOIN ret ON sold.sku = ret.sku
"""

INVENTORY_POSITION_BY_SKU_SQL = f"""
WITH inv AS (SELECT DISTINCT * FROM ({U['inventory']}))
SELECT ItemSkuCode AS sku, count(DISTINCT Facility) AS facilities, sum(coalesce(Inventory, 0)) AS on_hand,
       sum(coalesce(InventoryBlocked, 0)) AS blocked, sum(coalesce(BadInventory, 0)) AS bad,
       sum(coalesce(Inventory, 0)) - sum(coalesce(InventoryBlocked, 0)) - sum(coalesce(BadInventory, 0)) AS sellable
FROM inv GROUP BY 1
"""

VENDOR_REJECTION_RATES_SQL = f"""
WITH gr AS (SELECT DISTINCT * FROM ({U['goods_receipts']})),
agg AS (SELECT VendorCode AS vendor_code, sum(coalesce(QuantityReceived, 0)) AS received, sum(coalesce(QuantityRejected, 0)) AS rejected FROM gr GROUP BY 1)
SELECT vendor_code, received, rejected, CASE WHEN received + rejected = 0 THEN NULL ELSE rejected / (received + rejected) END AS rejection_rate FROM agg
"""

SHIPMENT_STATUS_BY_PROVIDER_SQL = f"""
WITH sp AS (SELECT DISTINCT * FROM ({U['shipping_packages']}))
SELECT brand, store, ShippingProvider AS provider, Status AS status, count(DISTINCT ShippingPackageNo) AS packages,
       CAST(sum(CASE WHEN CashOnDelivery THEN coalesce(CollectableAmount, 0) ELSE 0 END) AS DECIMAL(28,4)) AS cod_value
FROM sp GROUP BY ALL
"""

RETURN_REASONS_BY_TENANT_SQL = f"""
WITH rp AS (SELECT DISTINCT * FROM ({U['reverse_pickups']})),
c AS (SELECT brand, store, nullif(regexp_replace(ReturnReason, '^\\s+|\\s+$', '', 'g'), '') AS reason, count(DISTINCT ReversePickupNo) AS pickups FROM rp GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY brand, store ORDER BY pickups DESC) AS INTEGER) AS rank FROM c
"""

SHELF_SNAPSHOT_DISCREPANCY_SQL = f"""
WITH sh AS ({U['shelf_inventory']}), inv AS (SELECT DISTINCT * FROM ({U['inventory']})),
a AS (SELECT Facility AS facility, ItemTypeSKUCode AS sku, sum(coalesce(Quantity, 0)) AS shelf_qty FROM sh WHERE Facility IS NOT NULL AND ItemTypeSKUCode IS NOT NULL GROUP BY ALL),
b AS (SELECT Facility AS facility, ItemSkuCode AS sku, sum(coalesce(Inventory, 0)) AS snapshot_qty FROM inv WHERE Facility IS NOT NULL AND ItemSkuCode IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.facility, b.facility) AS facility, coalesce(a.sku, b.sku) AS sku, coalesce(shelf_qty, 0) AS shelf_qty, coalesce(snapshot_qty, 0) AS snapshot_qty
FROM a FULL OUTER JOIN b ON a.facility = b.facility AND a.sku = b.sku WHERE coalesce(shelf_qty, 0) <> coalesce(snapshot_qty, 0)
"""

ORDER_FULFILMENT_FUNNEL_SQL = f"""
WITH so AS ({U['sale_orders']}), inv AS ({U['invoices']}), sp AS ({U['shipping_packages']}), ri AS ({U['return_invoices']}),
o AS (SELECT DISTINCT brand, store, DisplayOrderCode AS ord FROM so)
SELECT brand, store, count(ord) AS orders,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM inv WHERE inv.brand = o.brand AND inv.store = o.store AND inv.OrderNo = o.ord)) AS invoiced,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM so s JOIN sp ON sp.brand = s.brand AND sp.store = s.store AND sp.SaleOrderCode = s.SaleOrderCode
                                 WHERE s.brand = o.brand AND s.store = o.store AND s.DisplayOrderCode = o.ord)) AS packed,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ri WHERE ri.brand = o.brand AND ri.store = o.store AND ri.DisplayOrderCode = o.ord)) AS returned
FROM o GROUP BY ALL
"""

ORDER_INVOICE_RECONCILIATION_SQL = f"""
WITH so AS ({U['sale_orders']}), inv AS (SELECT DISTINCT * FROM ({U['invoices']})),
a AS (SELECT brand, store, DisplayOrderCode AS order_code, ItemSKUCode AS sku, count(*) AS ordered_items FROM so GROUP BY ALL),
b AS (SELECT brand, store, OrderNo AS order_code, SKUCode AS sku, sum(coalesce(Quantity, 0)) AS invoiced_qty FROM inv
      WHERE NOT coalesce(InvoiceCancelled, false) GROUP BY ALL)
SELECT CASE WHEN a.ordered_items IS NOT NULL THEN a.brand ELSE b.brand END AS brand,
       CASE WHEN a.ordered_items IS NOT NULL THEN a.store ELSE b.store END AS store,
       CASE WHEN a.ordered_items IS NOT NULL THEN a.order_code ELSE b.order_code END AS order_code,
       CASE WHEN a.ordered_items IS NOT NULL THEN a.sku ELSE b.sku END AS sku,
       coalesce(ordered_items, 0) AS ordered_items, CAST(coalesce(invoiced_qty, 0) AS BIGINT) AS invoiced_qty,
       CASE WHEN b.invoiced_qty IS NULL THEN 'not_invoiced' WHEN a.ordered_items IS NULL THEN 'invoice_only' ELSE 'quantity_mismatch' END AS status
FROM a FULL OUTER JOIN b ON a.brand = b.brand AND a.store = b.store AND a.order_code = b.order_code AND a.sku = b.sku
WHERE coalesce(ordered_items, 0) <> coalesce(invoiced_qty, 0)
"""

UNKNOWN_SKU_REFERENCES_SQL = f"""
WITH im AS ({U['item_master']}),
known AS (SELECT ProductCode AS k FROM im UNION SELECT ComponentProductCode FROM im WHERE ComponentProductCode IS NOT NULL),
refs AS (
  SELECT 'sale_orders' AS feed, ItemSKUCode AS sku FROM ({U['sale_orders']})
  UNION ALL SELECT 'invoices', SKUCode FROM ({U['invoices']})
  UNION ALL SELECT 'inventory', ItemSkuCode FROM ({U['inventory']})
  UNION ALL SELECT 'purchase_orders', ItemSkuCode FROM ({U['purchase_orders']})
)
SELECT feed, sku, count(*) AS rows FROM refs WHERE sku IS NOT NULL AND sku NOT IN (SELECT k FROM known WHERE k IS NOT NULL) GROUP BY ALL
"""

LOOKBACK_CUTOFFS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, max(_loader_batch_runtime) AS max_runtime, coalesce(max(_loader_batch_runtime) - 2592000000, 0) AS cutoff FROM ({sql})"
    for f, sql in UNIFIED.items()
    if f in RAW_TABLES
)

CROSS_TENANT_KEY_COLLISIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, key_parts, list_sort(list(_source_table)) AS source_tables FROM ("
    f"SELECT DISTINCT [{', '.join(f'CAST({FEEDS[f].out_name(k)} AS VARCHAR)' for k in FEEDS[f].keys)}] AS key_parts, _source_table FROM ({sql})"
    f") GROUP BY key_parts HAVING count(*) >= 2"
    for f, sql in UNIFIED.items()
    if f in RAW_TABLES
)

VERSION_CHURN_BY_SOURCE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", r.source_table, r.raw_rows, r.raw_rows - d.distinct_rows AS duplicate_rows, k.distinct_keys, coalesce(u.kept_rows, 0) AS kept_rows
FROM (SELECT source_table, count(*) AS raw_rows FROM {t} GROUP BY 1) r
JOIN (SELECT source_table, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) d USING (source_table)
LEFT JOIN (SELECT source_table, count(*) AS distinct_keys FROM (SELECT DISTINCT source_table, {', '.join(FEEDS[f].keys)} FROM {t}) GROUP BY 1) k USING (source_table)
LEFT JOIN (SELECT _source_table AS source_table, count(*) AS kept_rows FROM ({UNIFIED[f]}) GROUP BY 1) u USING (source_table)"""
    for t, (f, _) in RAW_TABLE_KEYS.items()
)

_PO_LINES = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table, POCode, ItemSkuCode ORDER BY {_parsed('Updated')} DESC NULLS LAST,
     _loader_batch_runtime DESC NULLS LAST, {', '.join(f'{c} ASC NULLS FIRST' for c in FEEDS['purchase_orders'].raw_names if c not in ('POCode', 'ItemSkuCode'))},
     _loader_user_id ASC NULLS FIRST, _loader_batch_id ASC NULLS FIRST) AS _r FROM raw_purchase_orders) WHERE _r = 1"""

PO_RECEIPT_FILL_RATE_SQL = f"""
WITH po AS ({_PO_LINES}), ordered AS (SELECT POCode AS po_code, ItemSkuCode AS sku, sum(OrderQuantity) AS ordered FROM po WHERE POCode IS NOT NULL AND ItemSkuCode IS NOT NULL GROUP BY ALL),
gr AS (SELECT DISTINCT * FROM ({U['goods_receipts']})),
received AS (SELECT POCode AS po_code, ItemSkuCode AS sku, sum(coalesce(QuantityReceived, 0)) AS received FROM gr GROUP BY ALL)
SELECT o.po_code, o.sku, CAST(o.ordered AS BIGINT) AS ordered, CAST(coalesce(r.received, 0) AS BIGINT) AS received,
       CASE WHEN o.ordered IS NULL OR o.ordered = 0 THEN NULL ELSE coalesce(r.received, 0) / o.ordered END AS fill_ratio
FROM ordered o LEFT JOIN received r ON o.po_code = r.po_code AND o.sku = r.sku
"""

# Queries whose whole output these texts state (no load-time column, no estimate).
ORACLES = {
    "feed_freshness_by_source": FEED_FRESHNESS_BY_SOURCE_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS_SQL,
    "duplicate_rate_keys": DUPLICATE_RATE_KEYS_SQL,
    "batch_runtime_timestamps": BATCH_RUNTIME_TIMESTAMPS_SQL,
    "discover_feed_sources": DISCOVER_FEED_SOURCES_SQL,
    "store_country_labels": STORE_COUNTRY_LABELS_SQL,
    "order_item_status_transitions": ORDER_ITEM_STATUS_TRANSITIONS_SQL,
    "unnest_order_items": UNNEST_ORDER_ITEMS_SQL,
    "unnest_item_taxes": UNNEST_ITEM_TAXES_SQL,
    "flatten_order_items_json": FLATTEN_ORDER_ITEMS_JSON_SQL,
    "flatten_item_taxes_json": FLATTEN_ITEM_TAXES_JSON_SQL,
    "daily_order_value_by_currency": DAILY_ORDER_VALUE_BY_CURRENCY_SQL,
    "monthly_tax_by_state": MONTHLY_TAX_BY_STATE_SQL,
    "order_value_in_base_currency": ORDER_VALUE_IN_BASE_CURRENCY_SQL,
    "rate_coverage_gaps": RATE_COVERAGE_GAPS_SQL,
    "add_calendar_interval": ADD_CALENDAR_INTERVAL_SQL,
    "return_rate_by_sku": RETURN_RATE_BY_SKU_SQL,
    "inventory_position_by_sku": INVENTORY_POSITION_BY_SKU_SQL,
    "vendor_rejection_rates": VENDOR_REJECTION_RATES_SQL,
    "shipment_status_by_provider": SHIPMENT_STATUS_BY_PROVIDER_SQL,
    "return_reasons_by_tenant": RETURN_REASONS_BY_TENANT_SQL,
    "shelf_snapshot_discrepancy": SHELF_SNAPSHOT_DISCREPANCY_SQL,
    "order_fulfilment_funnel": ORDER_FULFILMENT_FUNNEL_SQL,
    "order_invoice_reconciliation": ORDER_INVOICE_RECONCILIATION_SQL,
    "unknown_sku_references": UNKNOWN_SKU_REFERENCES_SQL,
    "lookback_cutoffs": LOOKBACK_CUTOFFS_SQL,
    "cross_tenant_key_collisions": CROSS_TENANT_KEY_COLLISIONS_SQL,
    "version_churn_by_source": VERSION_CHURN_BY_SOURCE_SQL,
    "po_receipt_fill_rate": PO_RECEIPT_FILL_RATE_SQL,
}


def _time(c: str) -> str:
    """A time in either of the two forms in which free text holds it."""
    text = f"regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
    day_first = f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({text}, '%d/%m/%Y %H:%M') END"
    return f"coalesce({_parsed(text)}, {day_first})"


def _blank(c: str) -> str:
    return f"regexp_full_match(coalesce({c}, ''), '\\s*')"


ORACLES["carrier_transit_times"] = f"""
WITH t AS (
    SELECT brand, store, Shippingprovider AS provider, {_time('DispatchDate')} AS sent, {_time('DeliveryTime')} AS came,
           (sent IS NULL AND NOT {_blank('DispatchDate')}) OR (came IS NULL AND NOT {_blank('DeliveryTime')}) AS bad
    FROM ({UNIFIED['sale_orders']}))
SELECT brand, store, provider, count(*) AS items, count(*) FILTER (came >= sent) AS delivered, count(*) FILTER (came < sent) AS reversed,
       count(*) FILTER (bad) AS unreadable, median(epoch(came - sent)) FILTER (came >= sent) / 3600 AS median_hours
FROM t GROUP BY ALL
"""

ORACLES["trace_returned_items"] = f"""
WITH o AS ({UNIFIED['sale_orders']}), c AS ({UNIFIED['courier_returns']}), p AS ({UNIFIED['reverse_pickups']}),
     s AS ({UNIFIED['putaways']}), n AS ({UNIFIED['return_invoices']}),
     b AS (SELECT brand, store, SaleOrderNo AS ord, SaleOrderItem AS item, PutawayNo AS put, 1 AS kind FROM c
           UNION ALL SELECT brand, store, NULL, SaleOrderItemCode, PutawayCode, 2 FROM p),
     f AS (SELECT _source_table, DisplayOrderCode AS order_code, SaleOrderItemCode AS item_code, ItemSKUCode AS sku,
        EXISTS (SELECT 1 FROM b WHERE kind = 1 AND b.brand = o.brand AND b.store = o.store AND item = SaleOrderItemCode AND ord = DisplayOrderCode) AS by_courier,
        EXISTS (SELECT 1 FROM b WHERE kind = 2 AND b.brand = o.brand AND b.store = o.store AND item = SaleOrderItemCode) AS by_pickup,
        EXISTS (SELECT 1 FROM b JOIN s ON s.brand = b.brand AND s.store = b.store AND s.PutawayCode = b.put
                WHERE b.brand = o.brand AND b.store = o.store AND item = SaleOrderItemCode AND (kind = 2 OR ord = DisplayOrderCode)
                  AND s.ItemTypeskuCode = o.ItemSKUCode) AS restocked,
        EXISTS (SELECT 1 FROM n WHERE n.brand = o.brand AND n.store = o.store AND n.DisplayOrderCode = o.DisplayOrderCode
                AND n.ItemSKUCode = o.ItemSKUCode) AS credited FROM o)
SELECT * FROM f WHERE by_courier OR by_pickup
"""

# One deduplication per month, over the rows that had arrived by its end.
ORACLES["month_end_stock_valuation"] = f"""
WITH raw AS (SELECT *, date_trunc('month', make_timestamp(_loader_batch_runtime * 1000)) AS came FROM ({_source('inventory')})),
     months AS (SELECT unnest(generate_series(min(came), max(came), INTERVAL 1 MONTH)) AS m FROM raw),
     ranked AS (SELECT *, dense_rank() OVER (PARTITION BY m, source_table, Facility, ItemSkuCode
                ORDER BY {_parsed('Updated')} DESC NULLS LAST, _loader_batch_runtime DESC) AS place FROM months JOIN raw ON came <= m),
     kept AS (SELECT DISTINCT * FROM ranked WHERE place = 1)
SELECT strftime(m, '%Y-%m') AS month, {BRAND} AS brand, {STORE} AS store, Facility AS facility, count(DISTINCT ItemSkuCode) AS skus,
       sum(coalesce(Inventory, 0)) AS units, coalesce(sum(Inventory * CostPrice), 0) AS stock_value,
       sum(CASE WHEN CostPrice IS NULL THEN coalesce(Inventory, 0) ELSE 0 END) AS unpriced_units
FROM kept GROUP BY ALL
"""

ORACLES["stock_movement_ledger"] = f"""
WITH p AS (SELECT DISTINCT * FROM ({UNIFIED['putaways']})), i AS (SELECT DISTINCT * EXCLUDE (_seq_id) FROM ({UNIFIED['invoices']})),
     g AS (SELECT DISTINCT * FROM ({UNIFIED['gatepasses']})),
     m AS (SELECT brand, store, Facility AS facility, ItemTypeskuCode AS sku, Created::DATE AS day, coalesce(PutawayQuantity, 0) AS a, 0 AS b, 0 AS c FROM p
           UNION ALL SELECT brand, store, Facility, SKUCode, InvoiceCreatedDate::DATE, 0, coalesce(Quantity, 0), 0 FROM i WHERE InvoiceCancelled IS DISTINCT FROM true
           UNION ALL SELECT brand, store, Facility, ItemSkuCode, GatepassCreatedAt::DATE, 0, 0, coalesce(Quantity, 0) FROM g),
     d AS (SELECT brand, store, facility, sku, day, sum(a) AS put_away, sum(b) AS sold, sum(c) AS moved_out FROM m
           WHERE facility IS NOT NULL AND sku IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT *, sum(put_away - sold - moved_out) OVER (PARTITION BY brand, store, facility, sku ORDER BY day) AS balance FROM d
"""

_ITEM = [n for n in FEEDS["item_master"].raw_names if n != "Updated"]
ORACLES["item_master_history"] = f"""
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table, ProductCode, ComponentProductCode, Updated
        ORDER BY _loader_batch_runtime DESC NULLS LAST, {', '.join(f'{c} ASC NULLS FIRST' for c in _ITEM)}) AS _r FROM ({_source('item_master')})) WHERE _r = 1),
     old AS (SELECT *, row({', '.join(_ITEM)}) AS content, lag(row({', '.join(_ITEM)})) OVER w AS before, row_number() OVER w AS place FROM one
        WINDOW w AS (PARTITION BY source_table, ProductCode, ComponentProductCode ORDER BY Updated ASC NULLS FIRST)),
     changed AS (SELECT *, {_shifted('Updated')} AS valid_from FROM old WHERE place = 1 OR content IS DISTINCT FROM before)
SELECT {BRAND} AS brand, {STORE} AS store, {', '.join('Brand AS brandname' if c == 'Brand' else c for c in _ITEM)},
       row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to, source_table AS _source_table
FROM changed WINDOW w AS (PARTITION BY source_table, ProductCode, ComponentProductCode ORDER BY Updated ASC NULLS FIRST)
"""

ORACLES["stock_ageing"] = f"""
WITH h AS (SELECT brand, store, ItemSkuCode AS sku, sum(coalesce(Inventory, 0)) AS held FROM (SELECT DISTINCT * FROM ({UNIFIED['inventory']}))
           WHERE ItemSkuCode IS NOT NULL GROUP BY ALL),
     p AS (SELECT brand, store, ItemTypeskuCode AS sku, Created::DATE AS day, sum(PutawayQuantity) AS came FROM (SELECT DISTINCT * FROM ({UNIFIED['putaways']}))
           WHERE Created IS NOT NULL AND PutawayQuantity >= 1 GROUP BY ALL
           UNION ALL SELECT brand, store, sku, NULL, held FROM h),
     t AS (SELECT *, sum(came) OVER (PARTITION BY brand, store, sku ORDER BY day DESC NULLS LAST) - came AS newer FROM p),
     n AS (SELECT make_timestamp(max(_loader_batch_runtime) * 1000)::DATE AS today FROM raw_inventory_snapshots)
SELECT brand, store, sku, day AS put_away_on, least(came, held - newer) AS units, today - day AS age_days
FROM t JOIN h USING (brand, store, sku), n WHERE least(came, held - newer) > 0
"""

ORACLES["stream_late_packing"] = f"""
WITH o AS (SELECT {BRAND} AS brand, {STORE} AS store, SaleOrderCode AS order_code, min({_shifted('OrderDateasdd_mm_yyyyhh_MM_ss')}) AS ordered_at
           FROM raw_sale_orders WHERE SaleOrderCode IS NOT NULL GROUP BY ALL HAVING ordered_at IS NOT NULL),
     p AS (SELECT {BRAND} AS brand, {STORE} AS store, SaleOrderCode AS order_code, min({_shifted('Created')}) AS packed_at FROM raw_shipping_packages GROUP BY ALL)
SELECT o.*, packed_at FROM o LEFT JOIN p USING (brand, store, order_code)
WHERE packed_at > ordered_at + INTERVAL 48 HOUR
   OR (packed_at IS NULL AND EXISTS (SELECT 1 FROM o y WHERE y.brand = o.brand AND y.store = o.store AND y.ordered_at > o.ordered_at + INTERVAL 48 HOUR))
"""

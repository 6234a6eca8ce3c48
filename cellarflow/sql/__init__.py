"""Reference SQL (DuckDB dialect) stating what each table contains.

Each ``<table>.sql`` file beside a module computes that table from the raw
source tables, written from the formulas rather than from the Spark plan, so
the two do not share mistakes.  Files may use the shared typed inputs below
(``typed_products``, ``current_lines``, ``clean_history`` and others) and the
placeholder ``{as_of}`` for the report date.
"""

from __future__ import annotations

from pathlib import Path

from cellarflow.config import MISSING_TOKENS

_PACKAGE = Path(__file__).resolve().parent.parent
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_HIST_TEXT = ["product_family", "size", "warehouse", "is_sample", "delivery_date", "cases_sold", "customer_name",
              "invoice_number", "item_description"]


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '{_DECIMAL}') THEN CAST(trim({expr}) AS DOUBLE) END"


def _date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE}') THEN TRY_CAST({expr} AS DATE) END"


_PRODUCT_COLUMNS = (
    "product_id, product_code, product_family, description, vintage, country, {size} AS size, units_per_case, "
    "cost_nj, cost_ca, cost_il, cost_va, on_hand_total, committed_total, inv_value_total, "
    "on_hand_nj, committed_nj, available_nj, inv_value_nj, on_hand_ca, committed_ca, available_ca, inv_value_ca, "
    "on_hand_il, committed_il, available_il, inv_value_il, on_hand_va, committed_va, available_va, inv_value_va, "
    "on_order_nj, on_order_ca, next_drop_cases, {drop} AS next_drop_date, is_active, modified_at"
)

SHARED_INPUTS = f"""
typed_products AS (
  SELECT {_PRODUCT_COLUMNS.format(size=_num('size'), drop=_date('next_drop_date'))} FROM products
),
active AS (SELECT * FROM typed_products WHERE is_active),
latest_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) AS rn FROM invoice_lines
  ) WHERE rn = 1
),
current_lines AS (
  SELECT l.line_id, l.product_id, p.product_code, l.item_name, l.warehouse, l.cases_sold, l.delivery_date, l.modified_at
  FROM latest_lines l LEFT JOIN products p ON p.product_id = l.product_id
  WHERE NOT l.is_deleted
),
hist_tokens AS (
  SELECT line_id, {", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _HIST_TEXT)}
  FROM sales_history
),
hist_complete AS (
  SELECT DISTINCT * FROM hist_tokens WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _HIST_TEXT)}
),
hist_parsed AS (
  SELECT *, {_num('size')} AS size_v, {_num('cases_sold')} AS cases_v, {_date('delivery_date')} AS date_v
  FROM hist_complete
),
clean_history AS (
  SELECT line_id, product_family, size_v AS size, warehouse, is_sample, date_v AS delivery_date, cases_v AS cases_sold,
         customer_name, invoice_number, item_description
  FROM hist_parsed WHERE size_v IS NOT NULL AND cases_v IS NOT NULL AND date_v IS NOT NULL
),
managed AS (SELECT * FROM clean_history WHERE is_sample = 'N' AND warehouse <> 'DSW'),
monthly_global AS (
  SELECT product_family, size, CAST(date_trunc('month', delivery_date) AS DATE) AS month, sum(cases_sold) AS cases
  FROM managed GROUP BY ALL
),
monthly_site AS (
  SELECT warehouse, product_family, size, CAST(date_trunc('month', delivery_date) AS DATE) AS month, sum(cases_sold) AS cases
  FROM managed WHERE warehouse IN ('SBC1', 'CAW1', 'ILL1', 'VAW1') GROUP BY ALL
),
site_monthly AS (
  SELECT 'Global' AS site, product_family, size, month, cases FROM monthly_global
  UNION ALL
  SELECT CASE warehouse WHEN 'SBC1' THEN 'NJ' WHEN 'CAW1' THEN 'CA' WHEN 'ILL1' THEN 'IL' ELSE 'VA' END,
         product_family, size, month, cases FROM monthly_site
),
hist_keys AS (SELECT DISTINCT site, product_family, size FROM site_monthly),
key_offsets AS (
  SELECT site, product_family, size, k,
         CAST(date_trunc('month', {{as_of}}) + to_months(CAST(k AS INTEGER)) AS DATE) AS month
  FROM (SELECT *, unnest(range(-15, 0)) AS k FROM hist_keys)
),
hist_offsets AS (
  SELECT h.site, h.product_family, h.size, h.k AS "offset", h.month, coalesce(m.cases, 0e0) AS cases
  FROM key_offsets h
  LEFT JOIN site_monthly m ON m.site = h.site AND m.product_family = h.product_family AND m.size = h.size
       AND m.month = h.month
),
hist_wide AS (
  SELECT site, product_family, size,
         {", ".join(f'max(cases) FILTER (WHERE "offset" = {k}) AS h{-k}' for k in range(-15, 0))}
  FROM hist_offsets GROUP BY ALL
),
yoy AS (
  SELECT *, h1 + h2 + h3 AS recent, h13 + h14 + h15 AS prior,
         CASE WHEN h13 + h14 + h15 = 0 THEN NULL
              ELSE least(1e0, greatest(-1e0,
                   round_even(((h1 + h2 + h3) - (h13 + h14 + h15)) / (h13 + h14 + h15) * 100e0, 0) / 100e0 + 0e0))
         END AS yoy_trend
  FROM hist_wide
)"""


def _round(expr: str, digits: int) -> str:
    scale = f"{10 ** digits}e0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0e0)"


def _velocity(grain: str) -> str:
    keys = "product_code" + (", warehouse" if grain == "site" else "")
    where = " AND warehouse IS NOT NULL" if grain == "site" else ""
    sums = ",\n".join(
        f"    coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {{as_of}} - {n} AND {{as_of}}), 0e0) AS t{n}"
        for n in (7, 30, 60, 90, 120)
    )
    return (
        f"SELECT {keys},\n{sums},\n"
        "    coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN CAST(date_trunc('month', {as_of}) AS DATE)"
        " AND last_day({as_of})), 0e0) AS mtd\n"
        f"  FROM current_lines WHERE product_code IS NOT NULL AND cases_sold > 0{where}\n"
        f"  GROUP BY {keys}\n"
        "  HAVING count(*) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}) > 0"
    )


def _site_select(site: str, sfx: str, available: str, cost: str, on_order: str, where: str) -> str:
    return (
        f"SELECT '{site}' AS site, product_id, product_code, product_family, description, vintage, country, size,"
        " units_per_case, next_drop_cases, next_drop_date, on_hand_nj AS p_on_hand_nj, on_hand_ca AS p_on_hand_ca,"
        f" {cost} AS item_cost, on_hand_{sfx} AS on_hand, committed_{sfx} AS committed, {available} AS available,"
        f" inv_value_{sfx} AS inv_value, {on_order} AS on_order FROM active{where}"
    )


def _openings(timing: str) -> str:
    def r(k: int) -> str:
        if timing == "month_number":
            hit = f"month(next_drop_date) = month(CAST({{as_of}} + to_months({k}) AS DATE))"
        else:
            hit = f"CAST(date_trunc('month', next_drop_date) AS DATE) = CAST(date_trunc('month', {{as_of}}) + to_months({k}) AS DATE)"
        return f"(CASE WHEN site IN ('Global', 'NJ') AND {hit} THEN next_drop_cases ELSE 0e0 END)"

    shift = 2 if timing == "month_number" else 1
    cols = [f"on_hand + {r(0)} - remaining AS opening_1"]
    for i in range(2, 7):
        cols.append(f"opening_{i - 1} + {r(i - shift)} - forecast_{i - 1} AS opening_{i}")
    return ",\n    ".join(cols)


def _report_rows(timing: str) -> str:
    sites = " UNION ALL\n  ".join(
        [
            _site_select("Global", "total", "on_hand_total - committed_total", "cost_nj", "on_order_nj", ""),
            _site_select("NJ", "nj", "available_nj", "cost_nj", "on_order_nj",
                         " WHERE coalesce(on_hand_nj > 0, false) OR coalesce(on_order_nj > 0, false)"),
            _site_select("CA", "ca", "available_ca", "cost_ca", "on_order_ca",
                         " WHERE coalesce(on_hand_ca > 0, false) OR coalesce(on_order_ca > 0, false)"),
            _site_select("IL", "il", "available_il", "cost_il", "NULL::DOUBLE", " WHERE on_hand_il > 0"),
            _site_select("VA", "va", "available_va", "cost_va", "NULL::DOUBLE", " WHERE on_hand_va > 0"),
        ]
    )
    b = "(t60 - t30)"
    e = "(t30 * (7e0 / 30e0))"
    forecasts = ",\n    ".join(
        f"CASE WHEN yoy_trend IS NOT NULL THEN {_round(f'yoy_trend * h{12 - i} + h{12 - i}', 2)} ELSE t30 END AS forecast_{i}"
        for i in range(1, 7)
    )
    return f"""
site_rows AS (
  {sites}
),
vel_global AS (
  {_velocity("global")}
),
vel_site AS (
  {_velocity("site")}
),
vel AS (
  SELECT 'Global' AS site, product_code, t7, t30, t60, t90, t120, mtd FROM vel_global
  UNION ALL
  SELECT CASE warehouse WHEN 'SBC1' THEN 'NJ' WHEN 'CAW1' THEN 'CA' WHEN 'ILL1' THEN 'IL' ELSE 'VA' END,
         product_code, t7, t30, t60, t90, t120, mtd
  FROM vel_site WHERE warehouse IN ('SBC1', 'CAW1', 'ILL1', 'VAW1')
),
with_vel AS (
  SELECT r.*, coalesce(v.t7, 0e0) AS t7, coalesce(v.t30, 0e0) AS t30, coalesce(v.t60, 0e0) AS t60,
         coalesce(v.t90, 0e0) AS t90, v.t120, coalesce(v.mtd, 0e0) AS mtd
  FROM site_rows r LEFT JOIN vel v ON v.site = r.site AND v.product_code = r.product_code
),
measured AS (
  SELECT *,
    t120 - t90 AS band_120_90, t90 - t60 AS band_90_60, t60 - t30 AS band_60_30,
    {_round(f"(t30 - {b}) / nullif({b}, 0e0)", 1)} AS trend_30d,
    {_round(f"(t7 - {e}) / nullif({e}, 0e0)", 1)} AS trend_7d,
    {_round("available / nullif(t30, 0e0)", 1)} AS months_of_cover,
    mtd / (dayofmonth({{as_of}}) / dayofmonth(last_day({{as_of}}))) AS current_month_forecast
  FROM with_vel
),
with_hist AS (
  SELECT m.*, m.current_month_forecast - m.mtd AS remaining,
         y.h13 AS hist_m13, y.h12 AS hist_m12, y.h11 AS hist_m11, y.h10 AS hist_m10,
         y.h6, y.h7, y.h8, y.h9, y.h10, y.h11, y.yoy_trend
  FROM measured m LEFT JOIN yoy y ON y.site = m.site AND y.product_family = m.product_family AND y.size = m.size
),
forecasted AS (
  SELECT *,
    {forecasts}
  FROM with_hist
),
report_rows AS (
  SELECT *,
    {_openings(timing)}
  FROM forecasted
)"""


#: Streaming jobs whose result is that of a batch job.
SAME_AS_BATCH = {"streaming_trailing_sales": "trailing_sales_by_site", "streaming_cash_flow": "cash_flow_report", "streaming_history_ingest": "load_sales_history"}


def _sql_files() -> dict[str, Path]:
    files = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        files[path.stem] = path
    return files | {stream: files[batch] for stream, batch in SAME_AS_BATCH.items()}


def reference_sql(name: str, as_of: str) -> str:
    """The reference SQL of table ``name`` for report date ``as_of``."""
    return render(_sql_files()[name].read_text(), as_of)


def render(body: str, as_of: str) -> str:
    """Complete a query body with the shared typed inputs and the report date."""
    body = body.strip().rstrip(";")
    shared = SHARED_INPUTS
    if "report_rows" in body:
        timing = "calendar" if "-- receipts: calendar" in body else "month_number"
        shared = shared + "," + _report_rows(timing)
    if body[:4].upper() == "WITH":
        text = "WITH" + shared + ",\n" + body[4:]
    else:
        text = "WITH" + shared + "\n" + body
    return text.replace("{as_of}", f"DATE '{as_of}'")


def reference_queries(as_of: str) -> dict[str, str]:
    """Reference SQL of every table that has a ``.sql`` file, keyed by table name."""
    return {name: reference_sql(name, as_of) for name in _sql_files()}

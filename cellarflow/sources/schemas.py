"""Declared schemas of the source exports.

The readers never infer a schema: a declared one keeps types stable across
files and lets the Parquet reader prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S, _D, _L, _I, _B = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_SITE_STOCK = []
for _s in ("nj", "ca", "il", "va"):
    _SITE_STOCK += [(f"on_hand_{_s}", _D), (f"committed_{_s}", _D), (f"available_{_s}", _D), (f"inv_value_{_s}", _D)]

# Product records as exported, record metadata included.
PRODUCTS_RAW = _struct(
    ("product_id", _L),
    ("attributes", _struct(("type", _S), ("url", _S))),
    ("product_code", _S),
    ("product_family", _S),
    ("description", _S),
    ("vintage", _S),
    ("country", _S),
    ("size", _S),
    ("units_per_case", _I),
    ("cost_nj", _D),
    ("cost_ca", _D),
    ("cost_il", _D),
    ("cost_va", _D),
    ("on_hand_total", _D),
    ("committed_total", _D),
    ("inv_value_total", _D),
    *_SITE_STOCK,
    ("on_order_nj", _D),
    ("on_order_ca", _D),
    ("next_drop_cases", _D),
    ("next_drop_date", _S),
    ("is_active", _B),
    ("modified_at", TimestampType()),
)

# Invoice-line export: one row per exported version of a line.
INVOICE_LINES = _struct(
    ("line_id", _L),
    ("product_id", _L),
    ("item_name", _S),
    ("warehouse", _S),
    ("cases_sold", _D),
    ("delivery_date", DateType()),
    ("modified_at", TimestampType()),
    ("is_deleted", _B),
)

# Sales-history export: landed with every field as text except the line number.
SALES_HISTORY_TEXT_COLUMNS = [
    "product_family",
    "size",
    "warehouse",
    "is_sample",
    "delivery_date",
    "cases_sold",
    "customer_name",
    "invoice_number",
    "item_description",
]
SALES_HISTORY_RAW = _struct(("line_id", _L), *[(c, _S) for c in SALES_HISTORY_TEXT_COLUMNS])

AP_INVOICES = _struct(
    ("ap_id", _L),
    ("account", _S),
    ("currency", _S),
    ("doc_type", _S),
    ("status", _S),
    ("total", _D),
    ("amount_paid", _D),
    ("doc_rate", _D),
    ("due_date", DateType()),
    ("aging_days", _I),
)

AR_INVOICES = _struct(
    ("ar_id", _L),
    ("account", _S),
    ("dba", _S),
    ("status", _S),
    ("external_id", _S),
    ("balance", _D),
    ("due_date", DateType()),
    ("aging_days", _I),
    ("doc_type", _S),
)

PO_LINES = _struct(
    ("po_line_id", _L),
    ("account", _S),
    ("po_number", _S),
    ("status", _S),
    ("total", _D),
    ("amount_paid", _D),
    ("doc_rate", _D),
    ("currency", _S),
    ("due_date", DateType()),
    ("product_family", _S),
    ("terms", _S),
    ("warehouse", _S),
    ("is_active_product", _B),
)

# Shipments under way to a warehouse.
OPEN_RECEIPTS = _struct(
    ("receipt_id", _L),
    ("product_id", _L),
    ("warehouse", _S),
    ("expected_date", DateType()),
    ("cases", _D),
)

SOURCES = {
    "products": PRODUCTS_RAW,
    "invoice_lines": INVOICE_LINES,
    "sales_history": SALES_HISTORY_RAW,
    "ap_invoices": AP_INVOICES,
    "ar_invoices": AR_INVOICES,
    "po_lines": PO_LINES,
    "open_receipts": OPEN_RECEIPTS,
}

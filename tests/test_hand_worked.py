"""Tables over a small snapshot, with every value worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cellarflow import jobs
from cellarflow.sources.schemas import SOURCES

D = dt.date
CHANGED = dt.datetime(2026, 11, 1)

PRODUCTS = [
    # 30 cases are 20 and 10; CA's 9 available are not 10 less 0
    dict(product_id=1, product_code="A", product_family="F1", size="0.75", description="D1", cost_nj=10.0, cost_ca=11.0, on_hand_total=30.0, committed_total=5.0,
         inv_value_total=300.0, on_hand_nj=20.0, committed_nj=5.0, available_nj=15.0, inv_value_nj=200.0, on_hand_ca=10.0, committed_ca=0.0, available_ca=9.0, inv_value_ca=110.0,
         on_hand_il=0.0, committed_il=0.0, available_il=0.0, on_hand_va=0.0, committed_va=0.0, on_order_nj=0.0, next_drop_cases=6.0, next_drop_date="2026-12-05"),
    dict(product_id=2, product_code="B", product_family="F2", cost_nj=2.0, on_hand_total=-1.0, on_hand_nj=-1.0, on_order_nj=4.0, next_drop_date="2026-10-01"),
    dict(product_id=3, product_code="C", product_family="F3", on_hand_total=5.0, on_hand_nj=5.0, is_active=False, next_drop_date="2026-12-05"),
    dict(product_id=4, product_code="A", product_family="F1", size=".750", description="D4", on_hand_il=3.0, inv_value_il=33.0, next_drop_cases=1.0, next_drop_date="2027-06-01"),
    dict(product_id=5, product_code="E", product_family="F5", size="0.75", cost_nj=3.0, next_drop_cases=2.0, next_drop_date="2027-05-31"),
    dict(product_id=6, product_code="G", product_family="F6", on_hand_va=5.0, available_va=6.0),
]
LINES = [
    dict(line_id=1, product_id=1, warehouse="SBC1", cases_sold=4.0, delivery_date=D(2026, 11, 10)),
    dict(line_id=2, product_id=1, warehouse="SBC1", cases_sold=2.0, delivery_date=D(2026, 10, 10)),
    dict(line_id=3, product_id=1, warehouse="CAW1", cases_sold=-2.0, delivery_date=D(2026, 11, 10)),  # a return is no sale
    dict(line_id=4, product_id=6, warehouse="VAW1", cases_sold=3.0, delivery_date=D(2026, 11, 18)),
]
HISTORY = [dict(line_id=1, product_family="F1", size="0.750", warehouse="SBC1", is_sample="N", delivery_date="2025-12-01", cases_sold="3", customer_name="c", invoice_number="i", item_description="d")]
ORDERS = [
    dict(po_line_id=1, po_number="000000001", product_family="F1", terms="Net 30", warehouse="SBC1"),
    dict(po_line_id=2, po_number="000000002", product_family="F1", terms="Net 60", status="P"),
    dict(po_line_id=3, po_number="000000002", product_family="F1", status="P"),
    dict(po_line_id=4, po_number="000000009", product_family="F1", terms="_Refer To Remarks Feild"),
    dict(po_line_id=5, po_number="000000009", product_family="F1", terms="Net 90", warehouse="DSW1"),
    dict(po_line_id=6, po_number="000000009", product_family="F1", terms="Net 90", is_active_product=None),
    dict(po_line_id=7, po_number="000000009", product_family="F1", terms="Net 90", status="C"),
    dict(po_line_id=8, po_number="000000009", product_family="F1", terms="Net 90", total=0.0),
    dict(po_line_id=9, po_number="000000003", terms="Net 10"),
    dict(po_line_id=10, po_number="000000000", product_family="F1", terms="Net 30"),
]
PAYABLES = [
    dict(ap_id=1, total=100.0, amount_paid=40.0),
    dict(ap_id=2, currency="EUR", total=110.0, doc_rate=1.1),
    dict(ap_id=3, currency="EUR", total=50.0, doc_rate=0.0),
    dict(ap_id=4, currency="EUR", total=20.0, doc_rate=None),
    dict(ap_id=5, total=None),
    dict(ap_id=6, total=1.0, amount_paid=None),
    dict(ap_id=7, currency=None, total=None, doc_rate=0.0),
    dict(ap_id=8, total=None, status="C"),
    dict(ap_id=9, total=7.0, due_date=D(2026, 8, 1)),
]
RECEIVABLES = [
    dict(ar_id=1, account="X", balance=10.0, due_date=D(2026, 11, 17)),
    dict(ar_id=2, account="X", balance=-4.0, due_date=D(2026, 1, 1)),
    dict(ar_id=3, account="X", balance=None, due_date=D(2026, 11, 1)),
    dict(ar_id=4, account="Y", balance=9.0, due_date=D(2026, 11, 18)),
    dict(ar_id=5, account="Z", balance=None, due_date=D(2025, 1, 1)),
    dict(ar_id=6, account="Y", balance=9.0, due_date=D(2026, 1, 1), dba="The SAMPLE bar"),
    dict(ar_id=7, account="Y", balance=0.0, due_date=D(2026, 1, 1)),
]
TABLES = {
    "products": (PRODUCTS, dict(is_active=True, modified_at=CHANGED)),
    "invoice_lines": (LINES, dict(item_name="x", modified_at=CHANGED, is_deleted=False)),
    "sales_history": (HISTORY, {}),
    "po_lines": (ORDERS, dict(account="V", status="O", total=5.0, amount_paid=0.0, currency="$", is_active_product=True)),
    "ap_invoices": (PAYABLES, dict(account="V", status="O", doc_type="IN", currency="$", amount_paid=0.0)),
    "ar_invoices": (RECEIVABLES, dict(status="O", external_id="FQZ1", doc_type="Invoice")),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("snapshot")
    for name, (rows, common) in TABLES.items():
        values = [tuple((common | row).get(f.name) for f in SOURCES[name]) for row in rows]
        spark.createDataFrame(values, SOURCES[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def expected(*values):
    return sorted(values, key=str)


def test_stock_tables(spark, root):
    stock = rows(jobs.site_stock(spark, root), "site", "product_id", "item_cost", "on_hand", "available", "on_order")
    assert stock == expected(
        ("Global", 1, 10.0, 30.0, 25.0, 0.0), ("Global", 2, 2.0, -1.0, None, 4.0), ("Global", 4, None, None, None, None), ("Global", 5, 3.0, None, None, None), ("Global", 6, None, None, None, None),
        ("NJ", 1, 10.0, 20.0, 15.0, 0.0), ("NJ", 2, 2.0, -1.0, None, 4.0), ("CA", 1, 11.0, 10.0, 9.0, None), ("IL", 4, None, 3.0, None, None), ("VA", 6, None, 5.0, 6.0, None),
    )
    assert rows(jobs.product_stock_validation(spark, root)) == expected(
        (1, "A", "available_ca", 10.0, 9.0), (1, "A", "duplicate_code", None, None), (4, "A", "duplicate_code", None, None), (2, "B", "negative_on_hand", None, None)
    )
    assert rows(jobs.unsold_stock(spark, root), "site", "product_id", "on_hand", "inv_value", "description") == expected(("CA", 1, 10.0, 110.0, "D1"), ("IL", 4, 3.0, 33.0, "D4"))
    assert rows(jobs.products_without_history(spark, root), "site", "product_id") == expected(("Global", 2), ("Global", 5), ("Global", 6), ("NJ", 2), ("CA", 1), ("IL", 4), ("VA", 6))
    receipts = rows(jobs.inbound_receipts_by_month(spark, root), "bucket_month", "products", "cases")
    assert receipts == expected((None, 1, 0.0), (D(2026, 12, 1), 1, 6.0), (D(2027, 5, 1), 1, 2.0))


def test_outlook_tables(spark, root):
    """VA sells 3 of 5 by the 18th: 5 this month, so 3 are left in December and none in January."""
    assert rows(jobs.stockout_risk(spark, root), "site", "product_id", "stockout_offset", "stockout_month", "opening_stock", "months_of_cover") == expected(
        ("Global", 2, 1, D(2026, 12, 1), -1.0, None), ("NJ", 2, 1, D(2026, 12, 1), -1.0, None), ("VA", 6, 2, D(2027, 1, 1), 0.0, 2.0)
    )
    # Both records of code A sold 4 after 2 at Global; the smaller id comes first in either list.
    assert rows(jobs.trend_movers(spark, root, k=1), "site", "direction", "rank", "product_id", "trend_30d") == expected(*((s, d, 1, 1, 1.0) for s in ("Global", "NJ") for d in ("up", "down")))


def test_terms_tables(spark, root):
    assert rows(jobs.terms_candidates(spark, root), "po_line_id") == expected((1,), (2,), (3,), (9,), (10,))
    assert rows(jobs.payment_terms(spark, root)) == expected(("F1", "Net 30"), ("F1", "Net 60"), ("F1", None), (None, "Net 10"))
    assert rows(jobs.payment_terms_latest(spark, root)) == expected(("F1", "000000002", "Net 60"), (None, "000000003", "Net 10"))
    assert rows(jobs.terms_coverage(spark, root)) == expected(("F1", 2, 2, True), ("F2", 1, 0, False), ("F5", 1, 0, False), ("F6", 1, 0, False))


def test_ledger_tables(spark, root):
    assert rows(jobs.ledger_exceptions(spark, root), "type", "entry_id", "reason") == expected(
        ("Accounts Payable", 3, "zero_doc_rate"), ("Accounts Payable", 4, "null_doc_rate"), ("Accounts Payable", 5, "null_total"), ("Accounts Payable", 6, "null_amount_paid"),
        ("Accounts Payable", 7, "null_total"), ("Accounts Receivable", 3, "null_balance"), ("Accounts Receivable", 5, "null_balance"),
    )
    assert rows(jobs.payables_currency_exposure(spark, root)) == expected(
        ("Accounts Payable", "$", 4, 67.0, Decimal("67.00")), ("Accounts Payable", "EUR", 3, 180.0, Decimal("122.00")), ("Accounts Payable", None, 1, None, Decimal("0.00")),
        ("Purchase Order", "$", 6, 30.0, Decimal("30.00")),
    )
    overdue = rows(jobs.overdue_receivables_by_account(spark, root))
    assert overdue == expected(("X", Decimal("6.00"), 3, D(2026, 1, 1), 321), ("Z", None, 1, D(2025, 1, 1), 686))
    old = "3+ Months Ago"
    assert rows(jobs.aging_by_account(spark, root)) == expected(
        ("Accounts Receivable", "X", "2026-11", Decimal("10.00")), ("Accounts Receivable", "X", old, Decimal("-4.00")), ("Accounts Receivable", "Y", "2026-11", Decimal("9.00")),
        ("Accounts Receivable", "Z", old, None), ("Accounts Payable", "V", old, Decimal("182.00")), ("Accounts Payable", "V", "2026-08", Decimal("7.00")), ("Purchase Order", "V", old, Decimal("30.00")),
    )

"""Cash-flow edges and the source readers, on rows and files built here (made-up values)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cellarflow.config import OVERDUE_LABEL
from cellarflow.functions.expressions import aging_bucket, as_date
from cellarflow.operators import ledger
from cellarflow.sources import history
from cellarflow.sources.history import load_sales_history, quarantine_sales_history
from cellarflow.sources.readers import read_entity, read_record_batches, read_sales_history_csv

D = dt.date
AP_SCHEMA = "ap_id bigint, account string, currency string, doc_type string, status string, total double, amount_paid double, doc_rate double, due_date date"


def test_payable_balances(spark):
    rows = [
        (1, "V1", "$", "IN", "O", 1000.0, 250.0, 1.0, D(2001, 6, 1)),
        (2, "V1", "EUR", "IN", "O", 1100.0, 0.0, 1.1, D(2001, 6, 1)),
        (3, "V1", None, "IN", "O", 1100.0, 0.0, 1.1, D(2001, 6, 1)),
        (4, "V1", "EUR", "IN", "O", 1100.0, 0.0, 0.0, D(2001, 6, 1)),
        (5, "V1", "$", "CM", "O", 10.0, 0.0, 1.0, D(2001, 6, 1)),  # credit memo: not an open payable
    ]
    got = {r.ap_id: r.balance for r in ledger.open_payables(spark.createDataFrame(rows, AP_SCHEMA)).collect()}
    assert got == {1: 750.0, 2: 1220.0, 3: 1220.0, 4: None}


@pytest.mark.parametrize(
    "due, months_back, bucket",
    [
        (D(2001, 3, 31), 2, OVERDUE_LABEL),
        (D(2001, 4, 1), 2, "2001-04"),
        (D(2001, 3, 31), 3, "2001-03"),
        (D(2001, 2, 28), 3, OVERDUE_LABEL),
        (None, 2, OVERDUE_LABEL),
        (D(2003, 1, 5), 2, "2003-01"),
    ],
)
def test_aging_bucket(spark, due, months_back, bucket):
    df = spark.createDataFrame([(due,)], "due date")
    assert df.select(aging_bucket(F.col("due"), as_date("2001-06-20"), months_back)).first()[0] == bucket


def test_aging_by_month_orders_overdue_first_and_zero_fills(spark):
    rows = [
        ("Accounts Payable", OVERDUE_LABEL, 5.0),
        ("Accounts Payable", "2001-07", 1.25),
        ("Accounts Payable", "2001-05", None),
        ("Accounts Payable", "2001-07", 2.5),
    ]
    buckets = spark.createDataFrame(rows, "type string, bucket string, balance double")
    got = [(r.bucket, r.bucket_order, float(r.balance)) for r in ledger.aging_by_month(buckets).orderBy("bucket_order").collect()]
    assert got == [(OVERDUE_LABEL, 0, 5.0), ("2001-05", 1, 0.0), ("2001-07", 2, 3.75)]


def test_open_receivables_filters(spark):
    schema = "ar_id bigint, account string, dba string, status string, external_id string, balance double, due_date date"
    rows = [
        (1, "C1", "Shop", "O", "FQZ1", 10.0, D(2001, 6, 1)),
        (2, "C1", "Trade SAMPLES", "O", "FQZ2", 10.0, D(2001, 6, 1)),
        (3, "C1", None, "O", "fqz3", -4.0, D(2001, 6, 1)),
        (4, "C1", "Shop", "O", "OLD4", 10.0, D(2001, 6, 1)),
        (5, "C1", "Shop", "O", None, 10.0, D(2001, 6, 1)),
        (6, "C1", "Shop", "O", "FQZ6", 0.0, D(2001, 6, 1)),
        (7, "C1", "Shop", "O", "FQZ7", None, D(2001, 6, 1)),
        (8, "C1", "Shop", "O", "FQZ8", 10.0, None),
        (9, "C1", "Shop", "C", "FQZ9", 10.0, D(2001, 6, 1)),
    ]
    kept = sorted(r.ar_id for r in ledger.open_receivables(spark.createDataFrame(rows, schema)).collect())
    assert kept == [1, 3, 7]


def write_history_csv(path: str) -> None:
    # Made-up export rows, including missing-value tokens and unparseable fields.
    header = "line_id,product_family,size,warehouse,is_sample,delivery_date,cases_sold,customer_name,invoice_number,item_description"
    rows = [
        "1,Fam A,.75,SBC1,N,2001-05-03,2 ,Cust,INV-1,Wine A",
        "1,Fam A,.75,SBC1,N,2001-05-03,2 ,Cust,INV-1,Wine A",  # exact repeat
        "2,Fam A,0.750,CAW1,N,2001-02-30,1,Cust,INV-2,Wine A",  # not a real date
        "3,Fam B,NA,SBC1,N,2001-05-03,1,Cust,INV-3,Wine B",  # missing token: incomplete
        "4,Fam B,1.5,SBC1,N,2001-05-04,abc,Cust,INV-4,Wine B",  # bad number
        "5,Fam B,1.5,SBC1,N,31/12/2000,x,Cust,INV-5,Wine B",  # two bad fields
        "6,Fam C,1.5,DSW,Y,2001-05-04,-1,Cust,INV-6,",  # empty string counts as missing
    ]
    with open(path, "w") as f:
        f.write(header + "\n" + "\n".join(rows) + "\n")


def test_history_csv_round_trip(spark, tmp_path):
    path = os.path.join(tmp_path, "history.csv")
    write_history_csv(path)
    raw = read_sales_history_csv(spark, path)
    clean = load_sales_history(raw).collect()
    assert [(r.line_id, r.size, r.cases_sold, r.delivery_date) for r in clean] == [(1, 0.75, 2.0, D(2001, 5, 3))]
    bad = sorted((r.line_id, r.field, r.raw_value) for r in quarantine_sales_history(raw).collect())
    assert bad == [(2, "delivery_date", "2001-02-30"), (4, "cases_sold", "abc"), (5, "cases_sold", "x"), (5, "delivery_date", "31/12/2000")]


def test_record_batches_are_flattened(spark, tmp_path):
    # A made-up response page of the CRM export, with record metadata first.
    page = {"records": [{"attributes": {"type": "AP_Invoice__c"}, "ap_id": 7, "account": "V1", "status": "O", "doc_type": "IN",
                         "currency": "$", "total": 5.0, "amount_paid": 1.0, "doc_rate": 1.0, "due_date": "2001-06-01"}]}
    path = os.path.join(tmp_path, "page.json")
    with open(path, "w") as f:
        json.dump(page, f)
    rows = read_record_batches(spark, path, "ap_invoices").collect()
    assert len(rows) == 1 and rows[0].ap_id == 7 and rows[0].due_date == D(2001, 6, 1)
    assert "attributes" not in rows[0].asDict()


def test_a_longer_export_is_dealt_into_more_parts(spark, monkeypatch):
    columns = ", ".join(f"{c} string" for c in history.HISTORY_COLUMNS[1:])
    own = {"size": "0.75", "warehouse": "SBC1", "is_sample": "N", "delivery_date": "2001-06-01", "cases_sold": "1"}
    rows = [(i % 20, *(own.get(c, "x") for c in history.HISTORY_COLUMNS[1:])) for i in range(40)]  # every line twice
    raw = spark.createDataFrame(rows, f"line_id long, {columns}")
    monkeypatch.setattr(history, "LINES_AT_ONCE", 10)
    for lines in (history.complete_lines(raw), history.demand_lines(raw)):
        assert "line_id" in lines.columns and lines.rdd.getNumPartitions() == 5
        assert sorted(r.line_id for r in lines.collect()) == list(range(20))

"""JSON query responses: none of their records is lost, however they are spread or broken."""

from __future__ import annotations

import json

from cellarflow.sources.readers import read_sales_history_csv
from cellarflow.sources.responses import read_responses


def record(i: int, **fields) -> dict:
    return {"attributes": {"type": "AP_Invoice__c", "url": f"/{i}"}, "Id": i, **fields}


def response(*records: dict, **more) -> str:
    return json.dumps({"totalSize": len(records), "done": True, "records": list(records), **more}, ensure_ascii=False)


def test_every_record_is_loaded_or_set_aside(spark, tmp_path):
    """All values are made up for the test."""
    name = 'Señor "Q", a {"records": [x'
    first = response(record(1, Account__c=name, Total__c=2.5, Due_Date__c="2026-11-18"), record(2, Total__c="unknown"), record(3, Other__r={"attributes": {}, "Id": 9}, Total__c=1))
    cut = response(record(4, Total__c=7), record(5, Account__c="gone"))[:-12]
    last = response({"Total__c": 8, "Id": 6, "attributes": None}, nextRecordsUrl="/x")
    (tmp_path / "a.json").write_text(first + cut + last + "\n\n" + response() + "\nno response\n")
    (tmp_path / "b.json").write_text(response(record(7)))
    read = read_responses(spark, str(tmp_path), "ap_invoices")
    rows = {r.ap_id: r for r in read.rows().collect()}
    assert sorted(rows) == [1, 3, 4, 6, 7]
    assert (rows[1].account, rows[1].total, str(rows[1].due_date)) == (name, 2.5, "2026-11-18")
    assert (rows[4].total, rows[6].total, rows[7].total) == (7.0, 8.0, None)
    aside = {(r.record_id, r.status): r.raw for r in read.quarantine().collect()}
    assert set(aside) == {(2, "wrong_type"), (5, "cut_off"), (None, "cut_off")}
    assert '"unknown"' in aside[2, "wrong_type"] and aside[None, "cut_off"] == "no response"


def test_responses_over_several_lines(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n".join(json.dumps(json.loads(response(record(i), record(i + 1))), indent=2) for i in (1, 3)))
    assert sorted(r.ap_id for r in read_responses(spark, str(tmp_path), "ap_invoices", multiline=True).rows().collect()) == [1, 2, 3, 4]


def test_history_under_the_reports_own_headers(spark, tmp_path):
    """Quoted line breaks, commas, quotes and outer blanks stay in the text."""
    name = ' Bar "Le Coq",\nNY '
    (tmp_path / "h.csv").write_text('Warehouse,Extra,Item Description: Size,Customer Name,Line Number\nSBC1,x,.75,"{}",7\n'.format(name.replace('"', '""')))
    row = read_sales_history_csv(spark, str(tmp_path / "h.csv")).first()
    assert (row.line_id, row.warehouse, row.size, row.customer_name, row.product_family) == (7, "SBC1", ".75", name, None)

"""Exports in the formats that the source systems write."""

from __future__ import annotations

import json

from cellarflow.sources.readers import read_entity, read_record_batches, read_sales_history_csv


def test_csv_quotes_and_header_order(spark, tmp_path):
    (tmp_path / "h.csv").write_text('customer_name,line_id,warehouse\n"Bar ""Le Coq"", NY",7,SBC1\n')
    row = read_sales_history_csv(spark, str(tmp_path / "h.csv")).first()
    assert (str(row.line_id), row.customer_name, row.warehouse, row.size) == ("7", 'Bar "Le Coq", NY', "SBC1", None)


def test_several_responses_in_one_file(spark, tmp_path):
    one, two = ({"records": [{"ap_id": i, "account": "a} {b"}, {"ap_id": i + 1}]} for i in (1, 3))
    (tmp_path / "r.json").write_text(json.dumps(one, indent=1) + "\n" + json.dumps(two))
    assert sorted(r.ap_id for r in read_record_batches(spark, str(tmp_path / "r.json"), "ap_invoices").collect()) == [1, 2, 3, 4]


def test_other_formats_read_their_own_table(spark, sf001, tmp_path):
    rows = read_entity(spark, sf001, "ap_invoices")
    rows.write.orc(str(tmp_path / "ap_invoices.orc"))
    assert read_entity(spark, str(tmp_path), "ap_invoices", "orc").count() == rows.count() > 0

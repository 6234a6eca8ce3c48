SELECT ap_id, account, currency, due_date,
       CASE WHEN currency = '$' THEN round_even((total - amount_paid) * 100e0, 0) / 100e0 + 0e0
            ELSE round_even((total - amount_paid) / nullif(doc_rate, 0e0) * 1.22e0 * 100e0, 0) / 100e0 + 0e0 END AS balance
FROM ap_invoices WHERE status = 'O' AND doc_type = 'IN'

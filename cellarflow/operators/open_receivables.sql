SELECT ar_id, account, dba, due_date, balance
FROM ar_invoices
WHERE status = 'O' AND NOT coalesce(dba ILIKE '%sample%', false) AND external_id ILIKE 'fqz%'
  AND due_date IS NOT NULL AND balance IS DISTINCT FROM 0e0

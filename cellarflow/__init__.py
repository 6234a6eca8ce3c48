"""Stock and cash-flow reporting for a multi-warehouse importer, on Spark.

From product records, invoice lines, sales history, supplier and customer
invoices and purchase orders, it computes trailing sales, trends, months of
cover, six-month forecasts and projected stock per site, and receivables,
payables and purchase commitments aged by due month.  Runnable jobs are in
:mod:`cellarflow.jobs`; publishing is in :mod:`cellarflow.plans.publish`.
"""

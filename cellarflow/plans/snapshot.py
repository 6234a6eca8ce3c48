"""One consistent reading of the six sources.

Every report of a run is built from the same :class:`Snapshot`, so all of
them see the same input rows; the derived tables (typed products, live
lines, clean history) are lazy and shared by the plans that use them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellarflow.operators.history import history_profile, managed_history, monthly_by_warehouse, site_monthly
from cellarflow.operators.lines import current_invoice_lines, live_lines
from cellarflow.operators.velocity import coded_partials
from cellarflow.sources.history import clean_history, complete_lines, complete_rows, demand_lines, line_parts
from cellarflow.sources.products import active_products, load_products
from cellarflow.sources.readers import read_entity, read_sales_history_csv, table_path
from cellarflow.sources.responses import load_responses


@dataclass
class Snapshot:
    """Raw source tables of one run; derived tables are built lazily on first use."""

    products_raw: DataFrame
    invoice_lines: DataFrame
    sales_history_raw: DataFrame
    ap_invoices: DataFrame
    ar_invoices: DataFrame
    po_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Snapshot":
        """Read every source of the snapshot folder ``root`` with its declared schema."""
        return cls(
            products_raw=read_entity(spark, root, "products", fmt),
            invoice_lines=read_entity(spark, root, "invoice_lines", fmt),
            sales_history_raw=read_entity(spark, root, "sales_history", fmt),
            ap_invoices=read_entity(spark, root, "ap_invoices", fmt),
            ar_invoices=read_entity(spark, root, "ar_invoices", fmt),
            po_lines=read_entity(spark, root, "po_lines", fmt),
        )

    @classmethod
    def from_exports(cls, spark: SparkSession, root: str, save: Callable[[str, DataFrame], DataFrame]) -> "Snapshot":
        """The sources from the exports in ``root``: ``sales_history.csv`` and JSON query responses.

        ``save`` stores a table under a name and returns it as stored, so each source is parsed once.
        """
        names = ("products", "invoice_lines", "ap_invoices", "ar_invoices", "po_lines")
        rows = {name: found.rows() for name, found in load_responses(spark, root, names, save).items()}
        history = save("sales_history_records", read_sales_history_csv(spark, table_path(root, "sales_history", "csv")))
        return cls(rows["products"], rows["invoice_lines"], history, rows["ap_invoices"], rows["ar_invoices"], rows["po_lines"])

    @cached_property
    def products(self) -> DataFrame:
        return load_products(self.products_raw)

    @cached_property
    def active(self) -> DataFrame:
        return active_products(self.products)

    @cached_property
    def line_versions(self) -> DataFrame:
        """The invoice lines dealt by line, into more parts the more there are: a task compares the versions of a bounded number."""
        return self.invoice_lines.repartition(line_parts(self.invoice_lines), "line_id")

    @cached_property
    def live_lines(self) -> DataFrame:
        return live_lines(self.line_versions)

    @cached_property
    def current_lines(self) -> DataFrame:
        return current_invoice_lines(self.line_versions, self.products)

    @cached_property
    def complete_history(self) -> DataFrame:
        return complete_lines(self.sales_history_raw)

    @cached_property
    def history(self) -> DataFrame:
        return clean_history(self.complete_history)

    @cached_property
    def managed_history(self) -> DataFrame:
        return managed_history(self.history)

    @cached_property
    def managed_rows(self) -> DataFrame:
        """Managed history with the export's repeats still in, for results that repeats do not change."""
        return managed_history(clean_history(complete_rows(self.sales_history_raw)))

    @cached_property
    def demand_lines(self) -> DataFrame:
        return demand_lines(self.sales_history_raw)

    @cached_property
    def history_parts(self) -> int:
        return line_parts(self.sales_history_raw)

    @cached_property
    def monthly_by_warehouse(self) -> DataFrame:
        return monthly_by_warehouse(self.demand_lines, self.history_parts)

    @cached_property
    def site_monthly(self) -> DataFrame:
        return site_monthly(self.monthly_by_warehouse)

    def history_profile(self, as_of) -> DataFrame:
        return history_profile(self.site_monthly, as_of)

    def coded_partials(self, as_of) -> DataFrame:
        return coded_partials(self.live_lines, self.products, as_of)

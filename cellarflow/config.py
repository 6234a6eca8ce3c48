"""Business constants and the site table.

Every constant here is a default that callers may override through the
function arguments that use it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Session conf that names the report date where the caller does not; without
# either, a job reports on the day it runs.
AS_OF_CONF = "spark.cellarflow.asOf"

# Warehouse codes of the four managed sites, in report order.
SITE_WAREHOUSES = {"NJ": "SBC1", "CA": "CAW1", "IL": "ILL1", "VA": "VAW1"}
GLOBAL = "Global"
SITE_ORDER = ["Global", "NJ", "CA", "IL", "VA"]

# Drop-shipped stock the business does not hold itself: the history code and
# the purchase-order code.
DROP_SHIP_HISTORY = "DSW"
DROP_SHIP_PO = "DSW1"

# Text that the history export uses for a missing value (compared exactly).
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "n/a", ""]

# Trailing sales windows in days.
WINDOWS = (7, 30, 60, 90, 120)

# Cash flow: the home currency symbol and the fixed rate applied to every other
# currency; the label of the folded overdue bucket.
HOME_CURRENCY = "$"
FX_RATE = 1.22
OVERDUE_LABEL = "3+ Months Ago"

# Ledger type names, in report order.
RECEIVABLE = "Accounts Receivable"
PAYABLE = "Accounts Payable"
PURCHASE_ORDER = "Purchase Order"
LEDGER_ORDER = [RECEIVABLE, PAYABLE, PURCHASE_ORDER]

# Payment-terms placeholder that carries no terms (spelled as in the source).
TERMS_PLACEHOLDER = "_Refer To Remarks Feild"

# Forecast horizon in months.
HORIZON = 6


@dataclass(frozen=True)
class Site:
    """One inventory report: which product columns feed it and how it lists rows."""

    name: str
    warehouse: str | None  # None: all warehouses together
    suffix: str  # product column suffix of its stock figures
    listed_by_on_order: bool  # list a product with stock on order even if none on hand
    takes_receipts: bool  # inbound receipts land here; others are supplied by transfer


SITES = [
    Site("Global", None, "total", False, True),
    Site("NJ", "SBC1", "nj", True, True),
    Site("CA", "CAW1", "ca", True, False),
    Site("IL", "ILL1", "il", False, False),
    Site("VA", "VAW1", "va", False, False),
]

REPORT_NAMES = ["Global", "NJ", "CA", "IL", "VA", "Cash Flow"]
CORE_REPORT_NAMES = ["Global", "NJ", "CA", "Cash Flow"]

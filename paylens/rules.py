"""Business rules of the marts, gathered in one immutable object.

Every literal the models depend on (merchant prefixes, cutoff dates, needles, rate
base, ledger scope) is a field here, so that a job can be re-run under other rules
without touching operator code. The four ``opt-in`` switches change behaviour that
the models show as written but that is probably not intended; they default off.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Ledger entry types that make up gross revenue, cost and the FX bucket. Each entry
# type owns one GBP bucket column named ``<type lower-case>_amount_gbp``.
ENTRY_TYPES = (
    "FEE",
    "NETWORK_FEE",
    "NETWORK_FEE_COVERAGE",
    "NETWORK_INTERNAL",
    "FEE_REFUND",
    "NETWORK_FEE_REFUND",
    "TRANSFER_EXTERNAL",
    "TOPUP_EXTERNAL",
    "FX",
)

# Types that add to gross revenue in GBP, and types that subtract from it.
GROSS_PLUS_GBP = ("FEE", "NETWORK_FEE", "NETWORK_FEE_COVERAGE", "TOPUP_EXTERNAL")
GROSS_MINUS_GBP = ("FEE_REFUND", "NETWORK_FEE_REFUND", "TRANSFER_EXTERNAL")
# Local-currency gross revenue leaves TOPUP_EXTERNAL out and counts FX by side.
GROSS_PLUS_LOCAL = ("FEE", "NETWORK_FEE", "NETWORK_FEE_COVERAGE")
GROSS_MINUS_LOCAL = ("FEE_REFUND", "NETWORK_FEE_REFUND", "TRANSFER_EXTERNAL")
COST_TYPES = ("NETWORK_INTERNAL",)
# Entry types that only count for revenue from the cutover on.
CUTOVER_TYPES = ("NETWORK_FEE", "NETWORK_INTERNAL")

# Payment methods of ledger entries that belong to the crypto business.
CRYPTO_METHODS = ("CRYPTO_DEPOSIT", "CRYPTO_PAYMENT", "CRYPTO", "CRYPTO_PAYOUT")

# Payment statuses that count the full source amount for invoices.
FULL_PAID_STATUSES = ("paid", "credit")
# Payment statuses that are not final yet.
OPEN_STATUSES = ("pending", "confirming")
# Statuses of payments that should have a confirmed chain transfer.
SETTLED_STATUSES = ("paid", "overpaid", "underpaid")


def bucket_column(entry_type: str) -> str:
    """Name of the GBP bucket column of an entry type."""
    return f"{entry_type.lower()}_amount_gbp"


@dataclass(frozen=True)
class Rules:
    """Parameters of the payments and revenue models."""

    merchant_prefix: str = "PM-00CR"
    legacy_until: dt.date = dt.date(2000, 1, 1)
    topup_needle: str = "topup"
    topup_label: str = "Topup"
    demo_needle: str = "demo"
    test_merchant_prefix: str = "xx"
    ledger_methods: tuple[str, ...] = CRYPTO_METHODS
    excluded_ids: tuple[str, ...] = field(default_factory=tuple)
    cutover: dt.datetime = dt.datetime(2020, 1, 1)
    remarks_delimiter: str = "#"
    client_source: str = "prd-merchants"
    base_currency: str = "GBP"
    confirmed_state: str = "confirmed"
    settlement_type: str = "settlement"
    adjustment_type: str = "adjustment"
    # Opt-in corrections of behaviour the models show as written.
    merge_topups: bool = False
    collapse_vendors: bool = False
    exit_fx: str = "source"
    recover_merchant: bool = False

    def __post_init__(self) -> None:
        if self.exit_fx not in ("source", "target"):
            raise ValueError("exit_fx must be 'source' or 'target'")


DEFAULT_RULES = Rules()

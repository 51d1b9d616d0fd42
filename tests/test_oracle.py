"""Each job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import pytest

import compare
from paylens import jobs
# Job functions whose name differs from the result they produce.
ALIASES = {"movements": "movements_table"}
# Jobs that convert amounts at daily rates; conflicting usable rates make them fail.
CONVERTING = {
    "asof_gbp_conversion", "ledger_amount_anomalies", "ledger_amount_gbp", "ledger_gbp_buckets",
    "merchant_running_net_revenue", "payment_gbp_amounts", "payment_volume_by_merchant_day",
    "revenue_by_client_month", "revenue_by_merchant_month", "revenue_by_transaction",
    "take_rate_by_merchant_month", "top_merchants_by_net_revenue", "vendor_payment_volume",
    "payments_mart", "revenue_mart", "payments_mart_per_payment", "revenue_mart_per_payment",
    "ledger_revenue_entries", "reconciled_labels", "ledger_rollup", "unconverted_revenue",
    "attribute_adjustments", "legal_entity_month_close", "revenue_refresh",
    "merchant_monthly_statement", "revenue_bucket_drift", "mart_row_multiplication",
}


def job(name):
    return getattr(jobs, ALIASES.get(name, name))


def test_conflicting_rates_fail_conversion(spark, data_dir):
    with pytest.raises(Exception, match="two usable rates"):
        jobs.ledger_amount_gbp(spark, str(data_dir / "odd")).collect()

"""paylens: payments and revenue analytics for a crypto-payments business, on Spark.

Raw replicated sources (payments, settlements, chain transfer documents, addresses,
ledger entries, merchants, daily rates) are turned into reporting tables: a payments
mart with standardised client names and daily GBP conversion, a revenue mart that
reconciles the profit-and-loss ledger with payments, and a set of reports, audits and
streaming jobs around them. Every step is a function from DataFrames to a DataFrame,
built from Spark's own operators so that Catalyst plans and distributes the work.
"""

from paylens.rules import Rules

__all__ = ["Rules"]

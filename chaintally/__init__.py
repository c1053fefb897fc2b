"""Ledger analytics on Spark: hourly balances, activity, valuation and flow monitors."""

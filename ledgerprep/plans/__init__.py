"""Queries and jobs over a ledger data folder."""

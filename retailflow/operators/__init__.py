"""Relational operators over sales DataFrames: harmonisation, upserts, facts, KPIs and reports."""

"""Reusable DataFrame operators: dedup, ordering, contracts, quality and profiles."""

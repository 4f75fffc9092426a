"""Whole jobs and queries of the lake, each a function of (spark, tables folder)."""

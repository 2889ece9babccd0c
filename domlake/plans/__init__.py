"""Whole jobs composed from the operators and sources: daily runs, backfills, merges."""

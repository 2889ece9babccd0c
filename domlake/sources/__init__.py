"""Readers and writers: inbox archives, the raw zone, staged CSV and the mart."""

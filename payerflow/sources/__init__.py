"""Readers for the claims snapshot tables."""

from payerflow.sources.tables import read_person_feed, read_table, Snapshot

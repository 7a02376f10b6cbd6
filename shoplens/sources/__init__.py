"""Readers and writers: raw feeds, the clean event store, marts and exports."""

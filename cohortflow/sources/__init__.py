"""Readers and writers: raw tables, CSV landing files, dated snapshots, catalog tables."""

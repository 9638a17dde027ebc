"""Readers and writers for raw tables, TSV files, snapshots and incrementally loaded tables."""

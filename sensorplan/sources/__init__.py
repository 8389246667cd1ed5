"""Readers, ingest and writers for the register, the catalog and potential snapshots."""

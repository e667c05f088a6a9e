"""Readers and writers: raw tables, landed payloads, the versioned table store."""

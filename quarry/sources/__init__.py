"""Readers and writers: explicit-schema tables, CSV, lookups, access logs, insert scripts
and dated snapshot folders."""

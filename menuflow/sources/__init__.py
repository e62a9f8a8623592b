"""Readers for the feed, extract files, lookups and audit logs."""

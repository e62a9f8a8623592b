"""Incremental intake and streaming reports over the inbox and the audit-log folder."""

"""menuflow: Spark jobs that turn nested restaurant-listing feeds into typed, partitioned tables.

Subpackages:

- ``functions``: column expressions (typing, keys, stamps, JSON text).
- ``operators``: DataFrame operators (flatten, latest-per-key, ordinals, ...).
- ``sources``: readers for the feed, extract files, lookups and audit logs.
- ``warehouse``: tables, partition overwrite, audit records.
- ``plans``: the queries and the extract/load jobs.
- ``streaming``: incremental intake and stream reports.
"""

__version__ = "0.1.0"

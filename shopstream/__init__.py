"""Storefront click-event analytics on Spark.

Subpackages: ``sources`` (landing zone, warehouse tables, catalog, stages),
``functions`` (column helpers), ``operators`` (parsing, validation, dedup,
marts, reports, quality checks, diagnostics), ``plans`` (load and rebuild
jobs), ``streaming`` (continuous ingest and incremental marts). Named
read-only analyses are in ``shopstream.analyses``; ``python -m shopstream``
runs the jobs from the command line.
"""

"""idweave: customer-identity analytics on Spark.

One person often shows up under several user IDs (guest IDs, renamed
accounts, merged customers).  idweave loads raw order, event and ID-swap
feeds, deduplicates them, resolves multi-hop ID swap chains to a single
unified customer, keeps that mapping's type-2 history across scheduled
refreshes, attributes activity to the current or the point-in-time
identity, and computes customer value, segments, active users, cohorts and
data-quality checks on top -- all as DataFrame functions that run on Spark.

Layout:
  sources/    reading raw tables, landing files and writing stored tables
  functions/  column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks (bronze, identity, ...)
  plans/      named jobs that read the raw tables and compose operators
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""batchmart: a PySpark engine for loading daily booking and customer feeds.

The library turns recurring CSV feed batches into analytics tables: it checks
each batch against declarative quality rules, aggregates bookings into a fact
table upserted by key, keeps a type 2 history of customers, records loaded
batches in a ledger, raises audit events and picks up new files as a stream.

Subpackages:

* ``functions``  column expressions shared by every job (batch labels, date
  parsing, blank tests, change predicates).
* ``sources``    readers and writers for feeds and stored tables.
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      whole jobs over a folder of tables, each returning a DataFrame.
* ``streaming``  Structured Streaming versions of the arrival-driven jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""medallo: a Spark-native retail ETL engine.

It turns delivered landing files (customer snapshots, a product catalogue and
weekly point-of-sale increments) into trustworthy analytics tables:

* ``sources``    read the landing zone, fingerprint files and decide what changed;
* ``functions``  column expressions for missing values, dates, numbers and flags;
* ``operators``  DataFrame -> DataFrame building blocks: file contracts,
                 deduplication, row validation, quality checks, type-2 history,
                 marts, KPIs and audit analytics;
* ``sinks``      immutable batch writes, append-only logs and atomic publication;
* ``plans``      the two jobs (strict incremental and lenient full refresh);
* ``streaming``  the strict sales path as a Structured Streaming query.

All times are UTC. Every operator is lazy and built from Spark built-ins.
"""

from medallo.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]

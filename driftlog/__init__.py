"""driftlog: land keyed message logs in a partitioned data lake with Spark.

The package reads a log of keyed messages (from Kafka or from tables of the
same shape), routes every message to a source system and table by its key,
lands the payloads as text, Avro or SequenceFile datasets, and keeps an
append-only offset ledger that supports resuming, replay, audits and lag
reports.  Everything is expressed with DataFrames, Spark SQL and Structured
Streaming so that Catalyst plans the work and it scales out with the cluster.

Layout:

* ``functions``  column expressions (routing, UTF-8 decoding, offset documents)
* ``sources``    readers for log tables, landed data, SequenceFiles and Kafka
* ``operators``  DataFrame-to-DataFrame building blocks and reports
* ``sinks``      writers for routed text, pair text, Avro, SequenceFile, rejects
* ``plans``      runnable jobs over a folder of tables: ingest, recovery, reports
* ``streaming``  Structured Streaming ingests and live counts
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

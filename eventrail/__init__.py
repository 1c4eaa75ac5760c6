"""eventrail: stateful event pipelines and their run logs, on Spark.

The library rebuilds a streaming benchmark job -- a numbered event source,
first-seen stamping, exact partition routing, bounded per-partition and
per-key buffers, and a latency record sink -- as DataFrame and Structured
Streaming operators, and analyses the logs such runs leave behind
(emissions, sink acks, ledger dumps, savepoints, consumed topics).

Layout:
  functions/  column expressions (record text, routing, config parsing)
  operators/  DataFrame -> DataFrame building blocks
  sources/    generators and log ingestion with explicit schemas
  sinks/      discard, Kafka and folder sinks
  plans/      the named jobs and reports, each a function of (spark, root)
  streaming/  the stateful streaming forms of the jobs
"""

__version__ = "0.1.0"

"""Explicit schemas of the run-log tables and the shared events table.

Reading with a fixed schema keeps jobs independent of what a writer happened
to infer, and lets streaming reads start without sampling files.
"""

from pyspark.sql import types as T

BENCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("rps", T.LongType()),
    T.StructField("statesize", T.LongType()),
    T.StructField("stateratio", T.StringType()),
    T.StructField("parallelism", T.IntegerType()),
    T.StructField("sg", T.IntegerType()),
    T.StructField("ledger", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("start_offset", T.LongType()),
])

EMISSIONS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("incarnation", T.IntegerType()),
    T.StructField("instance", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("clock_ms", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

SINK_ACKS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("incarnation", T.IntegerType()),
    T.StructField("sink_ms", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

LEDGER_DUMP = T.StructType([
    T.StructField("ledger", T.StringType()),
    T.StructField("offset_key", T.StringType()),
    T.StructField("first_value", T.StringType()),
])

SAVEPOINTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("stage", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("taken_at", T.TimestampType()),
])

CONSUMED_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

CONSUMER_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("read_ms", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLES = {
    "bench_runs": BENCH_RUNS,
    "emissions": EMISSIONS,
    "sink_acks": SINK_ACKS,
    "ledger_dump": LEDGER_DUMP,
    "savepoints": SAVEPOINTS,
    "consumed_records": CONSUMED_RECORDS,
    "consumer_log": CONSUMER_LOG,
    "events": EVENTS,
}

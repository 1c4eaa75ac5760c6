"""Record sinks: Kafka, a folder in the same frame, and the discarding sink.

The Kafka frame is ``topic STRING, key BINARY, value BINARY``. When broker
addresses are given and Spark's Kafka connector is on the classpath, the
frame goes to the brokers (at-least-once: Spark's Kafka sink may repeat
records after a failure). Otherwise the same frame is written to a folder,
partitioned by topic, so downstream checks read exactly what would have been
published.
"""

from __future__ import annotations

import warnings

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

KAFKA_FRAME = ["topic", "key", "value"]


def class_available(spark: SparkSession, name: str) -> bool:
    """True when the session can load a class, also from jars added by ``spark.jars``."""
    loader = spark.sparkContext._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    try:
        loader.loadClass(name)
        return True
    except Py4JJavaError:
        return False


def kafka_available(spark: SparkSession) -> bool:
    """True when Spark's Kafka data source can be loaded in this session."""
    return class_available(spark, "org.apache.spark.sql.kafka010.KafkaSourceProvider")


def kafka_frame(df: DataFrame) -> DataFrame:
    return df.select(F.col("topic").cast("string"), F.col("key").cast("binary"),
                     F.col("value").cast("binary"))


def publish(df: DataFrame, folder: str, bootstrap_servers: str | None = None,
            producer_options: dict[str, str] | None = None) -> str:
    """Publish the records of ``df`` (topic, key, value, ...) once; returns where they went.

    Returns ``"kafka"`` or the folder path. Producer settings are passed as
    ``kafka.*`` options.
    """
    frame = kafka_frame(df)
    spark = df.sparkSession
    if bootstrap_servers and kafka_available(spark):
        w = frame.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        for k, v in (producer_options or {}).items():
            w = w.option(f"kafka.{k}", v)
        w.save()
        return "kafka"
    if bootstrap_servers:
        warnings.warn(f"Spark's Kafka connector is missing: records for {bootstrap_servers} "
                      f"went to {folder}", stacklevel=2)
    frame.write.mode("append").partitionBy("topic").parquet(folder)
    return folder


def discard(df: DataFrame) -> int:
    """Consume every row of ``df`` and write nothing; returns the rows seen."""
    obs = Observation("discarded")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])

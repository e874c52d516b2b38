"""Topic sources: where the change-event records of a topic come from.

A topic log has the columns a Kafka reader gives: ``topic, partition, offset,
timestamp, timestampType, key, value``.  ``FileTopics`` reads logs stored as
Parquet (one table per topic, as a replay or archive of the bus);
``KafkaTopics`` reads the live bus with Spark's Kafka source.  Both give
batch and streaming DataFrames with the same columns, so every operator runs
unchanged on either.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Log table holding each topic's records in a data folder.
DEFAULT_TOPIC_TABLES = {
    "clients": "client_log",
    "companies": "company_log",
    "payments": "payment_log",
}


def spread(df: DataFrame, always: bool = False) -> DataFrame:
    """Spread a log that scans into fewer partitions than the cluster has
    cores (a small file with one row group) before CPU-heavy decoding.

    A large log already scans into many splits and is left alone, so this
    adds no shuffle at scale.  The session's shuffle partitions set the size of
    the parts: one for each core would grow with the log.  Hashing on the record
    position keeps the spread deterministic when a task is recomputed.  With
    ``always`` a log of many splits is spread too, as a file of one row group
    scans into one task whatever its size.
    """
    if not always and df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition("partition", "offset")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class FileTopics:
    """Topic logs stored as Parquet tables ``<data_dir>/<table>.parquet``."""

    data_dir: str
    tables: dict = field(default_factory=lambda: dict(DEFAULT_TOPIC_TABLES))

    def path(self, topic: str) -> str:
        return table_path(self.data_dir, self.tables[topic])

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spread(spark.read.schema(TOPIC_SCHEMA).parquet(self.path(topic)).select(*TOPIC_SCHEMA.fieldNames()))

    def write(self, records: DataFrame, topic: str, batch_id: int = 0) -> None:
        """Publish records with ``partition``, ``offset``, ``key`` and ``value`` to ``topic``.

        A batch published again replaces what it published before.
        """
        (records.select(F.lit(topic).alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"),
                        F.lit(1).alias("timestampType"), "key", "value")
         .write.mode("overwrite").parquet(f"{self.path(topic)}/batch_id={batch_id}"))

    def read_stream(self, spark: SparkSession, topic: str, limit: int | None = None) -> DataFrame:
        """The topic as a stream, with at most ``limit`` files a batch.  A topic stored as a folder streams every
        file that lands in it; a single file streams from its folder with a
        name filter (the file source watches folders, not files)."""
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if limit:
            reader = reader.option("maxFilesPerTrigger", limit)
        path = self.path(topic)
        jvm_fs = spark._jvm.org.apache.hadoop.fs
        p = jvm_fs.Path(path)
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            reader, path = reader.option("pathGlobFilter", p.getName()), p.getParent().toString()
        # A published topic has a folder for each batch, which would come as one more column.
        return reader.parquet(path).select(*TOPIC_SCHEMA.fieldNames())


@dataclass
class RoutedTopics:
    """Topics that lie in different places: ``places`` has the source of each one."""

    places: dict

    def read_stream(self, spark: SparkSession, topic: str, limit: int | None = None) -> DataFrame:
        return self.places[topic].read_stream(spark, topic, limit)


@dataclass
class KafkaTopics:
    """Topics on a Kafka cluster, read from the earliest offset.

    A stream takes at most ``records_per_batch`` records at a time, so that its first batch
    isn't the whole topic.  ``options`` go to Spark's Kafka source and ``sink_options``
    to its sink.  Needs the ``spark-sql-kafka`` package on the classpath.
    """

    bootstrap_servers: str
    options: dict = field(default_factory=dict)
    sink_options: dict = field(default_factory=dict)
    records_per_batch: int = 5_000_000

    def _reader(self, reader, topic: str):
        r = (reader.format("kafka")
             .option("kafka.bootstrap.servers", self.bootstrap_servers)
             .option("subscribe", topic)
             .option("startingOffsets", "earliest")
             .option("groupIdPrefix", f"{topic}-group"))
        for k, v in self.options.items():
            r = r.option(k, v)
        return r

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return (self._reader(spark.read, topic).option("endingOffsets", "latest").load()
                .select(*TOPIC_SCHEMA.fieldNames()))

    def read_stream(self, spark: SparkSession, topic: str, limit: int | None = None) -> DataFrame:
        """The topic as a stream, with at most ``limit`` records a batch (``records_per_batch`` if none is given)."""
        return (self._reader(spark.readStream, topic).option("maxOffsetsPerTrigger", limit or self.records_per_batch)
                .load().select(*TOPIC_SCHEMA.fieldNames()))

    def write(self, records: DataFrame, topic: str, batch_id: int = 0) -> None:
        """Publish ``key``/``value`` records to ``topic``; the message key decides the
        partition, so one key's records keep their order.  Each record arrives at least once."""
        (records.select("key", "value").write.format("kafka")
         .options(**{"kafka.bootstrap.servers": self.bootstrap_servers, "topic": topic, **self.sink_options}).save())

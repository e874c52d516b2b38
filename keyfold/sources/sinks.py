"""Sinks: keyed tables, topic-record files and the labelled console.

``write_keyed_table`` stores a snapshot bucketed and sorted by its key, so
later joins and aggregations on the key read it without a shuffle.
``upsert_keyed_table`` applies a batch of upserts and deletes to such a table
by rewriting only the hash buckets the batch touches; it is idempotent per
batch id, which makes streaming sinks exactly-once on replay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def default_buckets(spark: SparkSession) -> int:
    """One bucket per shuffle partition: the table then lines up with the
    shuffles that produce and read it (size shuffle partitions to the data)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS)))


def table_buckets(spark: SparkSession, path: str) -> int:
    """Bucket count of the table at ``path``.

    The first call settles it from the session and leaves it beside the table, as
    an empty folder ``_buckets=N``; later sessions may have other settings.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm_path(f"{path}/_buckets=*"))
    if found:
        return int(found[0].getPath().getName().split("=")[1])
    buckets = default_buckets(spark)
    fs.mkdirs(jvm_path(f"{path}/_buckets={buckets}"))
    return buckets


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _stage(path: str, batch_id: int) -> str:
    return f"{path}/_staging/batch={batch_id}"


def bucketed_rows(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """All rows of the bucketed table at ``path``; None while no bucket has been written.

    A replay of ``batch_id`` may follow a stop in the middle of its swap, when old buckets are
    gone and new ones are not yet in place.  Buckets that the batch staged are then read from there.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    data = spark.read.parquet(f"{path}/data") if fs.globStatus(jvm_path(f"{path}/data/_bucket=*/*.parquet")) else None
    if batch_id is None or not _exists(spark, f"{_stage(path, batch_id)}/_SUCCESS"):
        return data
    staged = spark.read.parquet(_stage(path, batch_id))
    if data is None:
        return staged
    buckets = [r["_bucket"] for r in staged.select("_bucket").distinct().collect()]
    return data.where(~F.col("_bucket").isin(buckets)).unionByName(staged)


def write_keyed_table(df: DataFrame, path: str, key: list[str] | tuple[str, ...],
                      buckets: int | None = None, name: str | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` and return it read back."""
    spark = df.sparkSession
    buckets = buckets or default_buckets(spark)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if key:
        df = df.repartition(buckets, *key)
        writer = df.write.mode("overwrite").format("parquet").option("path", path)
        writer = writer.bucketBy(buckets, *key).sortBy(*key)
    table = name or ("t_" + path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_"))
    writer.saveAsTable(table)
    return spark.table(table)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as plain Parquet and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def hash_bucket(key: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def upsert_keyed_table(spark: SparkSession, changes: DataFrame, path: str, key: list[str],
                       columns: list[str], batch_id: int, buckets: int | None = None) -> None:
    """Apply ``changes`` (``columns`` plus boolean ``_live``) to the table at
    ``path``: live rows are upserted, the others delete their key.

    The table is Parquet partitioned by ``_bucket`` (a hash of the key).  Only
    the touched buckets are rewritten: their new content is first staged under
    ``_staging/batch=<id>`` and then swapped in with a dynamic partition
    overwrite, so a replay of the same batch leaves the same table.  A deleted
    key stays as a row with ``_live`` false, so every touched bucket keeps at
    least one row and nothing has to be removed from the file system.
    """
    buckets = buckets or table_buckets(spark, path)
    if not _exists(spark, f"{_stage(path, batch_id)}/_SUCCESS"):
        upd = changes.select(*columns, "_live").withColumn("_bucket", hash_bucket(key, buckets))
        old = bucketed_rows(spark, path)
        if old is not None:
            touched = upd.select("_bucket").distinct()
            cur = old.join(touched, "_bucket", "left_semi")
            kept = cur.join(upd.select(*key), key, "left_anti")
            content = kept.select(*columns, "_live", "_bucket").unionByName(upd)
        else:
            content = upd
        content.write.mode("overwrite").parquet(_stage(path, batch_id))
    rows = spark.read.parquet(_stage(path, batch_id))
    (rows.repartition("_bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(f"{path}/data"))


def update_values(spark: SparkSession, changes: DataFrame, after: Column, value_type: str, path: str, key: list[str],
                  batch_id: int) -> DataFrame:
    """Change the stored value of each key in ``changes`` and return ``key``, ``before`` and ``after``.

    ``after`` computes the new value from the columns of ``changes`` and from ``before``, the
    value that the key had before this batch (null if none); both have ``value_type``.  Counts
    can thus be added up: a replay of the batch starts from the same values again.  The rows
    returned come from the staged files of the batch and hold when executors are lost.
    """
    if not _exists(spark, f"{_stage(path, batch_id)}/_SUCCESS"):
        stored = bucketed_rows(spark, path)
        if stored is None:
            joined = changes.withColumn("before", F.lit(None).cast(value_type))
        else:
            touched = changes.select(hash_bucket(key, table_buckets(spark, path)).alias("_bucket")).distinct()
            buckets = [r["_bucket"] for r in touched.collect()]
            was = F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.col("after"))
            joined = changes.join(stored.where(F.col("_bucket").isin(buckets)).select(*key, was.alias("before")), key, "left")
        changes = joined.select(*key, "before", after.cast(value_type).alias("after"), F.lit(batch_id).cast("long").alias("batch"),
                                F.lit(True).alias("_live"))
    upsert_keyed_table(spark, changes, path, key, [*key, "before", "after", "batch"], batch_id)
    return spark.read.parquet(_stage(path, batch_id)).where(F.col("batch") == batch_id).select(*key, "before", "after")


def read_keyed_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The live rows of a table kept by ``upsert_keyed_table`` (None if empty)."""
    rows = bucketed_rows(spark, path)
    return None if rows is None else rows.filter(F.col("_live")).select(*columns)


def console(df: DataFrame, label: str) -> DataFrame:
    """Prefix rows with a label column, as printed by the console sink."""
    return df.select(F.lit(label).alias("label"), "*")


def print_lines(lines: DataFrame) -> None:
    """Print the only column of ``lines`` on the consoles of the workers that hold its rows.

    No row passes through the driver.  In a local session the workers share its
    console (standard error).  A task that is run again prints its lines again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in batch.column(0).to_pylist():
                print(line, flush=True)
        yield from ()

    lines.mapInArrow(run, "printed boolean").write.format("noop").mode("overwrite").save()


def console_stream(df: DataFrame, label: str, checkpoint: str, output_mode: str = "append"):
    """Print a stream to the console under a label, batch by batch."""
    return (console(df, label).writeStream.format("console")
            .option("truncate", "false").option("numRows", 2**31 - 1).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).start())

"""Idempotent micro-batch storage for streaming jobs.

Structured Streaming may run a micro-batch twice after a failure (the batch
is replayed from the saved offsets with the same id). Every write here goes to
the partition ``batch_id=<id>`` of a Parquet folder with dynamic partition
overwrite, so a replay replaces exactly what the first attempt wrote. Readers
take, for each key, the rows of the newest batch that wrote that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.session import DEFAULT_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def key_bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, key: str | None = None, buckets: int = 16) -> None:
    """Store one micro-batch's rows under ``batch_id``, replacing an earlier attempt.

    With ``key`` the rows are also split into ``buckets`` folders by a hash of
    the key, so a later read of a few keys opens only their buckets.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    parts = ["batch_id"]
    if key is not None:
        out = out.withColumn("_bucket", key_bucket(key, buckets))
        parts.append("_bucket")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_keys(spark: SparkSession, path: str, touched: DataFrame, key: str, up_to: int, schema: StructType,
              buckets: int = 16, with_batch: bool = False) -> DataFrame:
    """Stored rows (batches <= ``up_to``) of the keys in ``touched``, reading only their buckets.

    The touched buckets are a list of at most ``buckets`` numbers, used as a
    partition filter so the scan skips every other bucket folder.
    """
    wanted = [r[0] for r in touched.select(key_bucket(key, buckets)).distinct().collect()]
    rows = _stored(spark, path, schema, ", _bucket int").where((F.col("batch_id") <= up_to) & F.col("_bucket").isin(wanted))
    return rows.join(touched.select(key).distinct(), key, "left_semi").drop("_bucket", *([] if with_batch else ["batch_id"]))


def _stored(spark: SparkSession, path: str, schema: StructType, more: str = "") -> DataFrame:
    """Rows of all batches. The schema is given, as a folder has none while all batches were empty."""
    parts = StructType.fromDDL(f"batch_id long{more}")
    return spark.read.schema(StructType([*schema.fields, *parts.fields])).option("basePath", path).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows with ``batch_id``; none before the first batch."""
    # A stream without any input runs no batch, so its folder may not exist yet.
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return _stored(spark, path, schema)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each key's newest batch (all of them, when a batch wrote several per key)."""
    w = Window.partitionBy(*keys)
    return (df.withColumn("_newest", F.max("batch_id").over(w))
            .where(F.col("batch_id") == F.col("_newest")).drop("_newest", "batch_id"))


def latest_per_key_grouped(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows of each group's newest batch, via an aggregate and a semi join (no window).

    Group columns are matched NULL-safely, so a NULL key is a group of its own.
    """
    newest = df.groupBy(*[F.col(c).alias(f"_n_{c}") for c in group]).agg(F.max("batch_id").alias("_n_batch"))
    cond = F.col("batch_id") == F.col("_n_batch")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    return df.join(newest, cond, "left_semi").drop("batch_id")


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A folder (or one file) of Parquet read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, so a lone file can be read as a stream."""
    base, _, name = path.rstrip("/").rpartition("/")
    stem, dot, ext = name.rpartition(".")
    return f"{base}/{stem}[.]{ext}" if dot else path


def run_available(query_builder, checkpoint: str, batch_fn, mode: str = "append") -> None:
    """Run ``foreachBatch(batch_fn)`` over everything available, then stop.

    Progress is saved in ``checkpoint`` after each batch, so a later call with
    the same checkpoint resumes after the last committed batch. State is kept in
    RocksDB whatever the session's setting is: no watermark ever drops it, so it
    would outgrow the heap.
    """
    conf = query_builder.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        # A query takes over the session's settings when it starts.
        q = (query_builder.writeStream.outputMode(mode).foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()

"""Incremental versions of the jobs, on Structured Streaming.

Every stream keeps two durable things under its state folder: Spark's
checkpoint (source progress and any operator state) and the per-batch output
it has committed. Each micro-batch writes its output to its own
``batch=<id>`` folder with overwrite, so a batch that is replayed after a
failure replaces its own output instead of adding to it; together with the
checkpointed progress, every input row counts exactly once across stops and
restarts. Results are read back from those folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.session import path_exists


# Files may arrive in any order, however old they are, so none is ever too old to be read.
MAX_FILE_AGE = "36500d"


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` (a folder or a glob) with a fixed schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(
    stream: DataFrame,
    state_dir: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now, in as many micro-batches as the source gives, then stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{state_dir}/checkpoint")
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    writer.trigger(availableNow=True).start().awaitTermination()


def batch_path(state_dir: str, name: str, batch_id: int) -> str:
    return f"{state_dir}/{name}/batch={batch_id}"


def read_batches(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    """All committed batch outputs named ``name``, with their ``batch`` number."""
    path = f"{state_dir}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch int")
    # With a given schema, a folder in which no write has finished reads as empty.
    return spark.read.schema(f"{schema}, batch int").parquet(path)


def logged_snapshots(spark: SparkSession, state_dir: str, name: str) -> list[int]:
    """The last batches of all finished snapshots of ``name``, in order; one per snapshot ever taken."""
    log_path = f"{state_dir}/{name}_snapshots"
    if not path_exists(spark, log_path):
        return []
    return sorted(row["upto"] for row in spark.read.schema("upto int").parquet(log_path).distinct().collect())


def folded(
    spark: SparkSession,
    state_dir: str,
    name: str,
    schema: str,
    keys: list[str],
    aggs: list[Column],
    before: int | None = None,
) -> DataFrame:
    """Batch outputs ``name`` below ``before`` (all if None), combined by ``aggs`` per ``keys``.

    Reads the latest logged snapshot that ends below ``before`` plus the batch
    folders after it; the ``batch`` partition filter prunes older folders.
    Snapshots keep a ``batch`` column, so an aggregate may depend on batch
    order (the latest value) as well as on values (sums, maxima, distinct
    rows). The result keeps ``batch`` as the latest contributing batch.
    """
    finished = [n for n in logged_snapshots(spark, state_dir, name) if before is None or n < before]
    upto = finished[-1] if finished else -1
    parts = read_batches(spark, state_dir, name, schema).where(F.col("batch") > upto)
    if before is not None:
        parts = parts.where(F.col("batch") < before)
    if upto >= 0:
        parts = spark.read.parquet(f"{state_dir}/{name}_snapshot/upto={upto}").unionByName(parts)
    return parts.groupBy(*keys).agg(*aggs, F.max("batch").alias("batch"))


def snapshot(
    spark: SparkSession, state_dir: str, name: str, schema: str, keys: list[str], aggs: list[Column], upto: int
) -> None:
    """Fold batches up to ``upto`` into one snapshot, then log it; an unlogged snapshot is ignored.

    A batch that is replayed finds its snapshot in the log and leaves it alone, so no
    snapshot is ever read and replaced at the same time.
    """
    if upto in logged_snapshots(spark, state_dir, name):
        return
    folded(spark, state_dir, name, schema, keys, aggs, before=upto + 1).write.mode("overwrite").parquet(
        f"{state_dir}/{name}_snapshot/upto={upto}"
    )
    spark.createDataFrame([(upto,)], "upto int").write.mode("append").parquet(f"{state_dir}/{name}_snapshots")


def folded_sum(
    spark: SparkSession, state_dir: str, name: str, schema: str, keys: list[str], value: str, before: int | None = None
) -> DataFrame:
    """``value`` summed by ``keys`` over all batches below ``before``: ``keys, value``."""
    return folded(spark, state_dir, name, schema, keys, [F.sum(value).alias(value)], before).drop("batch")


def snapshot_sum(spark: SparkSession, state_dir: str, name: str, schema: str, keys: list[str], value: str, upto: int) -> None:
    """Snapshot of :func:`folded_sum` up to batch ``upto``."""
    snapshot(spark, state_dir, name, schema, keys, [F.sum(value).alias(value)], upto)

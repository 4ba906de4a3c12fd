"""Restart-safe streaming ingest into a table keyed newest-fetch-wins.

Each micro-batch is parsed, reduced to one row per key and added to the stored
table as a load; so writes follow the batch, not the table. Readers take the
newest row of each key. The stream's checkpoint records which files every
batch consumed: a restart goes on after the last finished batch, and a batch
that runs twice adds rows that are already there, which changes nothing. Late
payloads carry an older fetch time and never win over a newer row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.sources.store import loads, scoped, store_root, stored

QUARANTINE_KEY = ("source", "record_id", "position")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def reduce_latest(rows: DataFrame, key, order, columns) -> DataFrame:
    """One row per ``key``: the greatest ``order`` wins (a partial top-1 before the shuffle)."""
    carried = [c for c in columns if c not in key]
    newest = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        rows.withColumn("_newest", F.row_number().over(newest))
        .where(F.col("_newest") == 1)
        .select(*key, *carried)
    )


def quarantine(rejects: DataFrame, table: str) -> None:
    """Add reject rows to the quarantine ``table``, each record and position once however often it is met."""
    fresh = rejects.dropDuplicates(list(QUARANTINE_KEY))
    seen = loads(rejects.sparkSession, table, rejects.schema).select(*QUARANTINE_KEY).alias("seen")
    # Positions are null for whole payloads, so they are compared null-safely.
    same = [F.col(f"fresh.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in QUARANTINE_KEY]
    stored(fresh.alias("fresh").join(seen, same, "left_anti"), table)


def run_keyed_ingest(
    spark: SparkSession,
    source: str,
    name: str,
    parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    key,
    order,
    columns,
    max_files_per_trigger: int = 100,
) -> DataFrame:
    """Consume every file of ``source`` not read yet and return the keyed table.

    ``parse`` turns a micro-batch of input rows into rows and rejects. A file is
    read once, whatever its age; files are known by their path, so new
    payloads must arrive in new files.
    """
    table, rejected = scoped(f"{name}/rows", source), scoped(f"{name}/quarantine", source)
    schema = spark.read.parquet(source).schema

    def apply(batch: DataFrame, epoch: int) -> None:
        rows, rejects = parse(batch)
        stored(reduce_latest(rows, key, order, columns), table)
        quarantine(rejects, rejected)

    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # By default the source skips files over a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
        .parquet(stream_path(spark, source))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store_root(spark)}/{scoped(f'{name}/progress', source)}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    layout = reduce_latest(parse(spark.createDataFrame([], schema))[0], key, order, columns).schema
    return reduce_latest(loads(spark, table, layout), key, order, columns)

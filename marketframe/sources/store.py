"""Stored tables: ordinary partitioned Parquet, one partition a load.

A job writes its rows as a load of their own and goes on from the files::

    <root>/<table>/load=<time and number>/part-*.parquet

Loads are only ever added, so a failed job leaves nothing behind that readers
see, and rows read earlier stay readable. In a table that jobs append to, all
loads count; in a keyed table the newest row of each key does; a table
that is written anew each time is its newest load. Old loads can be expired like
any partition.

The root lies under ``marketframe.store.dir``, else under the session's
``spark.checkpoint.dir``, else in its warehouse folder: places that all executors share.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

STORE_CONF = "marketframe.store.dir"
LOAD = "load"


def store_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    shared = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir", None)
    if not shared:
        raise RuntimeError(f"No shared folder for stored tables: set spark.checkpoint.dir or {STORE_CONF} on the session.")
    return shared.rstrip("/") + "/marketframe-tables"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder under the store's root when the session names none."""
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(store_root(spark) + "/_checkpoints")


def stored(df: DataFrame, table: str, partition_by=()) -> DataFrame:
    """Add the rows of ``df`` to ``table`` as a new load and return them, read back from its files.

    Callers continue from stored data: the plan behind ``df`` runs once, and a
    lost executor costs a re-read.
    """
    spark = df.sparkSession
    # Zero-padded milliseconds sort as text; the rest keeps writers of the same millisecond apart.
    load = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{store_root(spark)}/{table}/{LOAD}={load}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def loads(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all loads of ``table`` with their ``load``; none when it was never written."""
    schema = StructType([*schema.fields]).add(LOAD, StringType())
    try:
        return spark.read.schema(schema).parquet(f"{store_root(spark)}/{table}").select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scoped(name: str, source: str) -> str:
    """Name of stored table ``name`` for the inputs read from ``source``, so that different folders never mix."""
    return f"{name}/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"

"""A copy of the bar feed laid out by storage bucket, kept in step with the feed's files.

The feed arrives in files that mix all buckets. Each new file is copied once
into folders by bucket; a list of copied files tells which rows still belong
to a file that is there. Replaced, removed and late files therefore all show,
and reading a few buckets touches only their folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.store import loads, scoped, stored


def _file_id():
    """Number of the file a row is read from; a file that changes gets another size or time, and so another number."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")


def by_bucket(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the Parquet feed at ``path``, read from folders by ``bucket``.

    Listing the files reads no columns of the feed, and only files not seen
    before are copied. A copy counts once its file is on the list, so a run that
    dies in between leaves no rows behind.
    """
    feed = spark.read.parquet(path)
    copies, listed = scoped("feed_by_bucket", path), scoped("feed_files", path)
    current = feed.select(_file_id(), F.col("_metadata.file_path").alias("file_path")).distinct()
    files = spark.createDataFrame([], "file bigint, copy string").schema
    known = loads(spark, listed, files)
    new = current.join(known, "file", "left_anti").collect()
    if new:
        rows = feed.select("*", _file_id(), F.lit(uuid.uuid4().hex).alias("copy"))
        if not known.isEmpty():
            # Spark skips the other files, as the filter is on their names.
            rows = rows.where(F.col("_metadata.file_path").isin([r.file_path for r in new]))
        written = stored(rows, copies, ["bucket"])
        stored(written.select("file", "copy").distinct(), listed)
    layout = feed.select("*", F.lit(0).cast("bigint").alias("file"), F.lit("").alias("copy")).schema
    counted = loads(spark, listed, files).groupBy("file").agg(F.min("copy").alias("copy")).join(current, "file", "left_semi")
    return loads(spark, copies, layout).join(counted, ["file", "copy"], "left_semi").select(*feed.columns)

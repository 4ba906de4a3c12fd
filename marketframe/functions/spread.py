"""Deal rows by key over a number of partitions that follows the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, size: int, per_task: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over so many partitions that each gets about ``per_task`` of ``size``.

    Windows and groups over the same keys go on in these partitions. Their
    memory thus stays the same however large the data, and adaptive execution
    doesn't merge rows that are few now but grow later in the stage.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // per_task)), *keys)

"""Tables written once in the cluster's shared scratch folder, so that later steps need not recompute them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cairn.session import scratch_path

_written: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below ``spark.checkpoint.dir`` and read it back.

    The result has no lineage: when an executor is lost, its tasks read the files again
    instead of repeating the steps that made them, and values such as row numbers stay fixed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_stored(spark: SparkSession) -> int:
    """Delete the tables that `stored` has written in this process; returns how many.

    Call it once every result built on them has been written.
    """
    paths, _written[:] = list(_written), []
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    return len(paths)

"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

import math
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

# Target rows per bucket: small enough for a task to group and sort in memory.
BUCKET_ROWS = 750_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillroll/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it
    also gives the optimizer accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, purpose: str, key: str, buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that grouping by it needs no shuffle.

    Joins on ``key`` between tables with the same number of ``buckets`` also avoid a shuffle.
    """
    spark = rows.sparkSession
    table_name = f"tillroll_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(
        table_name, format="parquet", path=make_scratch_path(spark, purpose)
    )
    try:
        return spark.table(table_name)
    finally:
        # The catalog entry is only needed to load the bucketing metadata. The table is external,
        # so dropping it keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


def choose_bucket_count(key: str, *dfs: DataFrame) -> int | None:
    """Choose a bucket count for ``key`` with at most ``2 * BUCKET_ROWS`` combined rows per bucket.

    Return None if a hot key exceeds that limit, since no later step can split a skewed bucket.
    Also return None if any key is null, since a bucketed join cannot match nulls.
    """
    keys_df = reduce(lambda a, b: a.union(b), (df.select(key) for df in dfs))
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(keys_df.count() / BUCKET_ROWS))
    invalid_buckets_df = (
        keys_df.groupBy(pmod(F.hash(key), lit(num_buckets)))
        .agg(count("*").alias("rows"), count(key).alias("keyed"))
        .filter((col("rows") > 2 * BUCKET_ROWS) | (col("keyed") < col("rows")))
    )
    return num_buckets if invalid_buckets_df.isEmpty() else None

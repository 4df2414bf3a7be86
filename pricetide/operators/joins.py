"""Skew-aware joins from observations or facts to a dimension of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import unique_column_name
from pricetide.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.pricetide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Files this many times smaller than the limit are broadcast without being measured first.
MAX_COMPRESSION_RATIO = 200

# Fraction of rows sampled to detect hot keys. The sample does not affect the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Hot keys are salted so that each bucket holds at most 1/N of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`.

    Each row takes 8 bytes per column, 8 for the null bitmap, and its variable-length data. Nested
    values are measured as JSON, which approximates their in-memory size.
    """
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for name, dtype in df.dtypes:
        is_nested = dtype.startswith(("array", "map", "struct"))
        if is_nested or dtype.startswith(("string", "binary")):
            content = F.to_json(name) if is_nested else F.col(name)
            row_bytes += F.coalesce(F.octet_length(content), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the session's broadcast limit.

    File size alone is enough when it is far below the limit or already above it. In between,
    compression makes it unreliable, so the rows are measured.
    """
    conf = df.sparkSession.conf
    limit = int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    stored_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if stored_bytes > limit:
        return False
    return (
        stored_bytes * MAX_COMPRESSION_RATIO <= limit
        or _estimate_size_bytes(df) <= limit
    )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a dimension's columns to `df` with an inner or left join.

    A small dimension is broadcast to avoid shuffling `df`. Otherwise `salted_join` shuffles both
    sides and distributes hot keys across many tasks.
    """
    if fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), list(join_keys), how)
    return salted_join(df, dimension, join_keys, how, key_counts)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys` if `keys` can be broadcast; otherwise return `df` unchanged.

    Use this to reduce the input of a shuffle whose result does not depend on the unmatched rows.
    """
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return df


def find_hot_keys(
    df: DataFrame, join_keys: Sequence[str], key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the hash and salt bucket count (`slices`) of each key that would overload a task.

    A key is included only if it needs more than one bucket, so the result size is bounded by the
    number of shuffle partitions rather than the data volume. Pass `key_counts` (the keys and their
    `count`) to skip the sampling scan.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*join_keys).alias("key_hash")
    if key_counts is None:
        counts = (
            df.select(*join_keys)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(key_hash)
            .count()
        )
    else:
        counts = key_counts.groupBy(key_hash).agg(F.sum("count").alias("count"))
    key_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(
        key_fraction * num_partitions * SALT_BUCKETS_PER_PARTITION
    ).cast("int")
    return counts.select("key_hash", num_buckets.alias("slices")).where(
        F.col("slices") > 1
    )


def with_salt_bucket_count(
    df: DataFrame, join_keys: Sequence[str], hot_keys: DataFrame, output_col: str
) -> DataFrame:
    """Add each key's salt bucket count from `find_hot_keys`, defaulting to 1 for other keys."""
    hash_col = unique_column_name("key_hash", df)
    bucket_counts = F.broadcast(hot_keys.toDF(hash_col, output_col))
    joined = df.withColumn(hash_col, F.xxhash64(*join_keys)).join(
        bucket_counts, hash_col, "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.lit(1))).drop(
        hash_col
    )


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their dimension rows per salt bucket.

    The salt is derived from the input partition ID. This distributes even identical rows and,
    unlike a random salt, is deterministic across task retries. `strategy` is a join hint for the
    dimension side.
    """
    buckets_col, salt_col = (
        unique_column_name(base_name, df, dimension) for base_name in ("slices", "salt")
    )
    hot_keys = materialize(find_hot_keys(df, join_keys, key_counts))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            with_salt_bucket_count(side, join_keys, hot_keys, buckets_col)
            .withColumn(salt_col, salt)
            .drop(buckets_col)
        )

    salted = add_salt(df, F.spark_partition_id() % F.col(buckets_col))
    replicated = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), F.col(buckets_col) - 1))
    )
    return salted.join(
        replicated.hint(strategy) if strategy else replicated,
        [*join_keys, salt_col],
        how,
    ).drop(salt_col)

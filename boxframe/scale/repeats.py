"""Deduplication of wide rows when duplicates are rare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from boxframe.session import checkpoint

# Caps the broadcast size. With as many duplicate keys as buckets, most rows are shuffled, but the result is the same.
_BUCKETS = 500_000


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on one key, like `dropDuplicates` followed by a checkpoint, without shuffling every row.

    Only the keys are shuffled to find the hash buckets that contain duplicates. Rows in all other buckets are
    already unique and stay in their original partitions.
    """
    checkpointed_df = checkpoint(df)
    bucket = pmod(xxhash64(key), lit(_BUCKETS)).alias("_bucket")
    duplicate_buckets_df = broadcast(
        checkpoint(
            checkpointed_df.groupBy(key)
            .count()
            .filter("count > 1")
            .select(bucket)
            .distinct()
        )
    )
    bucketed_df = checkpointed_df.select("*", bucket)
    unique_df, candidates_df = (
        bucketed_df.join(duplicate_buckets_df, "_bucket", join_type).drop("_bucket")
        for join_type in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(checkpoint(candidates_df.dropDuplicates([key])))

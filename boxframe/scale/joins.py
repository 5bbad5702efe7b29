"""Join helpers that choose a join strategy based on measured data size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64

from boxframe.scale.volume import checkpoint_and_measure
from boxframe.session import checkpoint

# Hot keys are salted into chunks, sized so that this many fill an average partition. Hashing then spreads them evenly.
_CHUNKS_PER_PARTITION = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and add a broadcast hint only if it fits the broadcast threshold.

    Adaptive query execution (AQE) makes the same decision only after it has started shuffling the large side. Above
    the threshold, a shuffled hash join hint is added instead. The checkpoint makes this side a plain shuffle, which
    Spark requires in order to split skewed keys on the other side.
    """
    return checkpoint_and_measure(df).join_side


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id_col: str
) -> DataFrame:
    """Left-join a materialized `df`, whose join keys may be skewed or null, to a lookup table with unique keys.

    If the lookup table is too large to broadcast, each side is shuffled once. Hot keys are salted by `row_id_col`,
    and their lookup rows are replicated for each salt. This doesn't rely on AQE, which stateful streams lack.
    """
    measured = checkpoint_and_measure(lookup_df)
    if measured.fits_broadcast:
        return df.join(measured.join_side, list(keys), "left")
    # Equal keys produce the same hash only if they have the same type on both sides.
    key_hash = F.hash(
        *[col(key).try_cast(df.schema[key].dataType) for key in keys]
    ).alias("_key_hash")
    hot_keys_df = broadcast(_find_hot_keys(df.select(key_hash)))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", key_hash)
            .join(hot_keys_df, "_key_hash", "left")
            .drop("_key_hash")
            .fillna(1, ["_salts"])
        )

    salted_df = (
        with_salt_count(df)
        .withColumn("_salt", pmod(xxhash64(row_id_col), "_salts"))
        .drop("_salts")
    )
    replicated_df = (
        with_salt_count(measured.rows)
        .withColumn("_salt", expr("explode(sequence(0L, _salts - 1))"))
        .drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def _find_hot_keys(hashes_df: DataFrame) -> DataFrame:
    """Return each `_key_hash` that exceeds one chunk, with its `_salts` count. There are fewer hot keys than chunks."""
    counts_df = checkpoint(hashes_df.groupBy("_key_hash").count())
    num_chunks = _CHUNKS_PER_PARTITION * int(
        hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunk_size = math.ceil(
        (counts_df.select(F.sum("count")).first()[0] or 1) / num_chunks
    )
    return counts_df.filter(col("count") > chunk_size).select(
        "_key_hash", ceil(col("count") / chunk_size).alias("_salts")
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys occur in `right_df`. `left_df` is shuffled only if the key set is too big to broadcast."""
    return left_df.join(
        broadcast_if_small(right_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys don't occur in `right_df`, using null-safe equality."""
    right_keys_df = right_df.select(*[col(key).alias(f"_taken_{key}") for key in keys])
    return left_df.join(
        right_keys_df,
        [col(key).eqNullSafe(col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )

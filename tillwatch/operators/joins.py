"""Joins between a skewed fact table and a lookup table that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.operators.frames import create_small_df
from tillwatch.operators.skew import sample_for_skew, shuffle_partitions


def skew_safe_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that spreads the hot keys of ``fact_df`` across tasks.

    Adaptive query execution (AQE) splits skewed partitions at no extra cost, so it is used whenever
    the session supports it. Otherwise, hot keys are detected by sampling and salted. The lookup has
    no broadcast hint: Spark broadcasts it only if it is known to be small.
    """
    if not aqe_handles_skew(fact_df.sparkSession):
        return salted_join(fact_df, lookup_df, on, how)

    # AQE splits a skewed join only if both sides come directly from a shuffle, and a lookup that was just
    # grouped by the join key needs none. A redundant condition on one key forces that shuffle. The plain
    # equalities are kept so that filters on a join key are still pushed down to the scans of both sides.
    lookup_aliases = {key: f"_their_{key}" for key in on}
    key_conditions = [col(key) == col(alias) for key, alias in lookup_aliases.items()]
    redundant_condition = col(on[0]) == greatest(
        lookup_aliases[on[0]], lookup_aliases[on[0]]
    )
    return fact_df.join(
        lookup_df.withColumnsRenamed(lookup_aliases),
        [*key_conditions, redundant_condition],
        how,
    ).drop(*lookup_aliases.values())


def aqe_handles_skew(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and able to detect skewed partitions.

    Beyond 2,000 partitions, map tasks report only their average block size unless the cluster was
    started with ``spark.shuffle.accurateBlockSkewedFactor``. All partitions then appear equal in size.
    """
    get_conf = spark.conf.get
    enabled = all(
        get_conf(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in ("enabled", "skewJoin.enabled")
    )
    has_exact_sizes = shuffle_partitions(spark) <= int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    return enabled and (
        has_exact_sizes
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def _compute_salt_counts(keys_df: DataFrame) -> DataFrame | None:
    """Return each skewed ``_key`` with its number of ``_salts``, or None if no key is skewed.

    Safe to collect: there are at most four skewed keys per shuffle partition.
    """
    if not (sample := sample_for_skew(keys_df)):
        return None
    skewed_keys_df = (
        count_by(sample.rows, ["_key"], "sampled")
        .filter(col("sampled") >= sample.oversized)
        .select("_key", ceil(col("sampled") / sample.per_slice).alias("_salts"))
    )
    skewed_keys = skewed_keys_df.collect()
    return (
        create_small_df(keys_df.sparkSession, skewed_keys, skewed_keys_df.schema)
        if skewed_keys
        else None
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by salting the fact rows of each skewed key and replicating its lookup rows once per salt.

    Detecting skewed keys costs a count and a sample of ``fact_df``. Keys are identified by their
    hash, so a hot null key is salted like any other value.
    """
    key_hash = xxhash64(
        *(col(key).cast(fact_df.schema[key].dataType) for key in on)
    ).alias("_key")
    salt_counts_df = _compute_salt_counts(fact_df.select(key_hash))
    if salt_counts_df is None:
        return fact_df.join(lookup_df, list(on), how)

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(broadcast(salt_counts_df), "_key", "left")
            .fillna(1, ["_salts"])
        )

    # Derive the salt from a row hash rather than a random number so that task retries are deterministic.
    row_id_cols = ["row_no"] if "row_no" in fact_df.columns else fact_df.columns
    salted_df = add_salt_counts(fact_df).select(
        *fact_df.columns, pmod(xxhash64(*row_id_cols), "_salts").alias("_salt")
    )
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    replicated_df = add_salt_counts(lookup_df).select(
        *lookup_df.columns, exploded_salts
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per key. Pre-aggregating keeps a hot key from skewing a subsequent join."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))

"""Join helpers that handle skewed keys.

Broadcast hints are never applied to a side that can grow without bound. Spark broadcasts it if it
is under the session's threshold, and otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, collect_set, explode_outer, expr

ROWS_PER_SALT = 1000
SALTS_PER_TASK = 4

# The false positive rate is about 3% with 7 million keys and 50% with 35 million.
BLOOM_FILTER_WORDS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, but with null-safe equality on the join keys."""
    renamed = {key: f"right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in renamed.items())
    )
    joined = left.join(right.withColumnsRenamed(renamed), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in renamed.items()}
        )
    return joined.drop(*renamed.values())


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table, such as prices per SKU, so skewed partitions can be split.

    Adaptive query execution (AQE) does not split a skewed partition if an aggregation before or
    after the join shares its partitioning. A null-safe join avoids this by using its own partition
    keys, and returns the same rows as a plain join once null keys are removed from the lookup.
    """
    keys = [on] if isinstance(on, str) else on
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return join_null_safe(facts, lookup.where(keys_not_null), keys, how)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into definite non-matches and possible matches of `keys`.

    The keys are aggregated into a broadcast Bloom filter of at most `words` 64-bit words. Possible
    matches include every null-safe match plus false positives, so they still need an exact check.
    `on` holds SQL expressions with the same types on both sides. `df` is scanned once per output.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash}, {words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom = keys.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({bitmask}) AS sieve_bits")
    )
    probed = df.join(broadcast(bloom), expr(f"{word_index} = sieve_word"), "left")
    may_match = expr(f"(({bitmask}) & ~coalesce(sieve_bits, 0L)) = 0")
    return (
        probed.where(~may_match).drop(*bloom.columns),
        probed.where(may_match).drop(*bloom.columns),
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a null-safe inner join, salting skewed keys into evenly sized buckets.

    AQE splits partitions by byte size, which is not enough when each joined row is expensive to
    process. Only the lookup rows of skewed keys are replicated. `facts` is scanned twice.
    """
    skewed_keys = (
        facts.groupBy(*on)
        .agg(expr(f"ceil(count(*) / {rows_per_salt}) AS salts"))
        .where("salts > 1")
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = join_null_safe(df, skewed_keys, on, "left")
        return with_salt_counts.withColumn("salt", expr(salt_expr)).drop("salts")

    return join_null_safe(
        with_salt(facts, f"pmod(xxhash64({salt_by}), coalesce(salts, 1))"),
        with_salt(lookup, "explode(sequence(0, coalesce(salts, 1) - 1))"),
        [*on, "salt"],
    ).drop("salt")


def join_uniformly_salted(
    facts: DataFrame, lookup: DataFrame, on: str, salt_by: Sequence[str]
) -> DataFrame:
    """Perform a left `join_lookup` on a low-cardinality key when rows are expensive to process.

    Every key is salted, so facts are distributed evenly regardless of byte size. A lookup row is
    replicated only for the salts its key has in `facts`, so unused rows are dropped before the
    join. `facts` appears twice in the query plan, so it should come from a checkpoint, or from a
    shuffle that both branches need in full, which Spark runs once and reuses.
    """
    num_salts = SALTS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_facts = facts.selectExpr(
        "*", f"pmod(xxhash64({', '.join(salt_by)}), {num_salts}) AS salt"
    )
    matched_lookup = (
        salted_facts.groupBy(on).agg(collect_set("salt").alias("salt")).join(lookup, on)
    )
    salted_lookup = matched_lookup.withColumn("salt", explode_outer("salt"))
    return join_null_safe(salted_facts, salted_lookup, [on, "salt"], "left").drop(
        "salt"
    )

"""Stable shards by jump consistent hashing, in built-in expressions only.

Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key's shard depends only on the key
and the number of shards. Going from n to n + 1 shards moves one row in n + 1, and only into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.corpus import number_in_hash_order, unwrap_columns, wrap_columns

# The multiplier of the paper's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key jumps about ln(shards) times. The chance of needing more than this is below 1e-50 for any shard count.
_MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a non-null 64-bit ``key``. It equals the published algorithm's."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {shards}"
        )

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(now: Column, _: Column) -> Column:
        high, low = _next_random(now["high"], now["low"])
        target = F.floor(
            (now["target"] + 1) * (F.lit(2.0**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            now["target"] < shards, state(high, low, now["target"], target)
        ).otherwise(now)

    zero = F.lit(0).cast("bigint")
    start = state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(shards, _MAX_JUMPS)),
        start,
        jump,
        lambda end: end["shard"],
    ).cast("int")


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """``key * MULTIPLIER + 1`` modulo 2**64, on 32-bit halves because ANSI arithmetic does not wrap around.

    The multiplier's low half is taken as a negative number, which keeps every product within 63 bits.
    """
    times_high = (MULTIPLIER >> 32) + 1
    times_low = MULTIPLIER - (times_high << 32)
    product = low * times_low + 1
    carried = high * times_low + low * times_high + F.shiftright(product, 32)
    return carried.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Null is a key like any other."""
    return jump_hash(F.xxhash64(key), shards)


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Add ``shard``, and ``slot``: the row's place in its shard, from 0 and without gaps.

    Slots follow a hash of ``key`` and ``content``, which shuffles each shard in a repeatable way and spreads the rows
    of a frequent key. Rows with equal or null keys share a shard, and repeated rows get a slot each. Null and empty
    contents are placed like any other. No rows give no rows. Other columns are kept unless they have a result's name.
    """
    placed = wrap_columns(
        rows, shard=shard_for_key(key, shards), turn=F.xxhash64(key, content)
    )
    numbered = number_in_hash_order(placed, "shard", "turn", "slot")
    return unwrap_columns(numbered, {"shard": F.col("shard"), "slot": F.col("slot")})


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to the new folder ``path``, with a Parquet subfolder for each shard.

    A large shard is written by many tasks, and each file is in slot order.
    """
    assigned.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)

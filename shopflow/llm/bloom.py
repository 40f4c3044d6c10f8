"""A Bloom filter as a small table, built and probed with DataFrame functions.

The filter's bits are kept in rows of 4 KB (`bucket`, `bits`), so a row of
data finds its bits with a join on the bucket. A filter has `FILTER_BITS`
bits (16 MB) or what `bits_for` gives, 128 MB at most, which is why it may be
broadcast. The more keys it holds, the more rows it lets through; it never
misses a key that was put in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name, stored

FILTER_BITS = 1 << 27
MOST_BITS = 1 << 30
BITS_A_KEY = 32
PROBES = 2


def bits_for(keys: int) -> int:
    """Size of a filter that lets about one other key in 250 through, a power of two.

    From 33 million keys on it stays the same, and the share grows.
    """
    return min(MOST_BITS, max(1 << 20, 1 << (keys * BITS_A_KEY - 1).bit_length()))


def _positions(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def _filter_of(positions: DataFrame) -> DataFrame:
    bits = positions.groupBy(F.bitmap_bucket_number("position").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits"))
    return stored(bits, "bloom-filter")


def keys_filter(keys: DataFrame, key: str) -> DataFrame:
    """Filter of the distinct keys in a table."""
    return _filter_of(keys.select(F.explode(F.array(*_positions(F.col(key), FILTER_BITS))).alias("position")).distinct())


def repeats_filter(rows: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """Filter that holds every key found on two rows or more.

    Counts how often each bit is hit; bits hit once belong to keys that are
    surely unique.
    """
    hits = rows.select(F.explode(F.array(*_positions(F.col(key), bits))).alias("position"))
    return _filter_of(hits.groupBy("position").agg(F.count(F.lit(1)).alias("hits")).filter("hits > 1"))


def with_membership(rows: DataFrame, key: str, bloom: DataFrame, name: str, bits: int = FILTER_BITS) -> DataFrame:
    """Adds boolean `name`: false where the key is surely not in the filter of `bits` bits. A null key counts as a value."""
    found = F.lit(True)
    temporary = []
    for position in _positions(F.col(key), bits):
        bucket, stored_bits = free_name(rows, "bloom_bucket"), free_name(rows, f"bloom_bits_{len(temporary)}")
        piece = bloom.select(F.col("bucket").alias(bucket), F.col("bits").alias(stored_bits))
        rows = rows.join(F.broadcast(piece), F.bitmap_bucket_number(position) == F.col(bucket), "left").drop(bucket)
        at = F.bitmap_bit_position(position)
        byte = F.conv(F.hex(F.substring(F.col(stored_bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.expr("1").bitwiseAND(F.call_function("shiftright", byte, (at % 8).cast("int"))) == 1
        found = found & F.coalesce(is_set, F.lit(False))
        temporary.append(stored_bits)
    return rows.withColumn(name, found).drop(*temporary)

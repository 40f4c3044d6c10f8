"""Compaction of keyed changelogs: the last change per key wins, a delete removes the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact(changes: DataFrame, key: Column, order: list[str], values: dict[str, Column],
            is_delete: Column) -> DataFrame:
    """Latest change per key by `order`; keys whose latest change is a delete are absent.

    Written as one partial aggregate (`max_by`), so a hot key is combined
    map-side and no key's history is ever gathered in one place. `values`
    maps each output column to its expression.
    """
    packed = F.struct(is_delete.alias("_deleted"), *[c.alias(n) for n, c in values.items()])
    last = changes.select(key.alias("_key"), packed.alias("_v"), *order).groupBy("_key").agg(
        F.max_by("_v", F.struct(*order)).alias("_v"))
    return last.filter(~F.col("_v._deleted")).select(*[F.col(f"_v.{n}").alias(n) for n in values])

"""Comparing the order and payment lines of the daily loads with those of the streams.

The two ways differ on purpose: a stream matches rows within seconds or
minutes of each other, a daily load within days. The comparison shows what
either side lacks, by day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import add_days, local_date_of_seconds
from shopflow.plans.facts import payment_successes
from shopflow.settings import MONEY
from shopflow.sources.changefeed import field, shop_changes


def _placed_lines(db_topic: DataFrame, days: list[str]) -> DataFrame:
    return shop_changes(db_topic, tables=["order_detail"], types=["insert"], days=days).select(
        field("id"), field("order_id"), field("split_total_amount").alias("amount"), "dt")


def stored_order_lines(db_topic: DataFrame, days: list[str]) -> DataFrame:
    """Lines (dt, id, amount) that the daily loads of order lines hold for the given days."""
    return _placed_lines(db_topic, days).select("dt", "id", "amount")


def stored_paid_lines(db_topic: DataFrame, days: list[str]) -> DataFrame:
    """Lines (dt, id, amount) that the daily loads of payments hold: placed on the day of payment or the day before.

    An order counts once a day, however often it was paid.
    """
    paid = payment_successes(shop_changes(db_topic, tables=["payment_info"], types=["update"], days=days)).select(
        field("order_id"), "dt").distinct()
    placed = _placed_lines(db_topic, [add_days(min(days), -1), *days])
    next_day = F.date_format(F.date_add("dt", 1), "yyyy-MM-dd")
    payable = placed.withColumn("dt", F.explode(F.array("dt", next_day)))
    return payable.join(paid, ["order_id", "dt"]).select("dt", "id", "amount")


def reconcile(stored: dict[str, DataFrame], streamed: dict[str, DataFrame], days: list[str]) -> DataFrame:
    """One row per day and fact with a line on either side: distinct lines, those the other side lacks, and amounts.

    Args:
        stored: by fact, lines of the daily loads (dt, id, amount).
        streamed: by fact, lines of the streams (id, ts in seconds, amount).
        days: the days to compare.

    Both sides are stacked and counted per line, so nothing is joined and a
    line without an id adds to the amounts only.
    """
    sides = [rows.select("dt", F.lit(fact).alias("fact"), "id", F.lit("batch").alias("side"), "amount") for fact, rows in stored.items()]
    sides += [rows.select(local_date_of_seconds("ts").alias("dt"), F.lit(fact).alias("fact"), "id", F.lit("stream").alias("side"), "amount")
              for fact, rows in streamed.items()]
    both = reduce(DataFrame.unionByName, sides).filter(F.col("dt").isin(days))
    per_line = both.groupBy("dt", "fact", "id").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in ("batch", "stream")],
        *[F.sum(F.when(F.col("side") == side, F.col("amount"))).alias(f"{side}_sum") for side in ("batch", "stream")])
    known, batch, stream = F.col("id").isNotNull(), F.col("batch") > 0, F.col("stream") > 0
    return per_line.groupBy("dt", "fact").agg(
        F.count_if(known & batch).alias("batch_count"), F.count_if(known & stream).alias("stream_count"),
        F.count_if(known & batch & ~stream).alias("only_batch_count"),
        F.count_if(known & stream & ~batch).alias("only_stream_count"),
        *[F.coalesce(F.sum(f"{side}_sum"), F.lit(0)).cast(MONEY).alias(f"{side}_amount") for side in ("batch", "stream")])

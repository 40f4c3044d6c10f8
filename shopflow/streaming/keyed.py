"""Rules over a key's earlier rows, kept in Spark's keyed state.

A micro-batch reads and writes the state of its own keys only, so its cost
follows its own size, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopflow.settings import MONEY
from shopflow.streaming.facts import line_amounts

#: Days without a login after which a user counts as back.
AWAY_DAYS = 7


def _firsts_of_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last = state.get[0] if state.exists else None
    firsts = None
    for rows in batches:  # what is held grows with the user's days, not with their rows
        rows = rows if last is None else rows[rows["day"] > last]
        firsts = pd.concat([firsts, rows]).sort_values(["day", "ts", "msg_offset"]).drop_duplicates("day")
    if firsts is not None and len(firsts):
        before = pd.Series([last, *firsts["day"][:-1]], index=firsts.index)
        away = (pd.to_datetime(firsts["day"]) - pd.to_datetime(before)).dt.days
        state.update((firsts["day"].iloc[-1],))
        yield firsts[["msg_offset", "ts"]].assign(uid=key[0], away_days=away.astype("Int64"))


def firsts_of_days(rows: DataFrame) -> DataFrame:
    """Each user's first row of every day: msg_offset, ts, uid, away_days.

    `rows` is a stream of msg_offset, ts, day and uid. `away_days` counts the
    days since the user's last day with a row, null if there was none. That
    day is kept for good. A row of a day before it, arriving late, is no first one.
    """
    return rows.groupBy("uid").applyInPandasWithState(
        _firsts_of_days, "msg_offset bigint, ts bigint, uid string, away_days bigint", "last_day string", "append",
        GroupStateTimeout.NoTimeout)


def first_logins(logins: DataFrame) -> DataFrame:
    """Each user's first login of every day, with `back` = 1 after more than 7 days without one."""
    back = F.coalesce(F.col("away_days") > AWAY_DAYS, F.lit(False)).cast("bigint")
    return firsts_of_days(logins).select("msg_offset", "ts", "uid", back.alias("back"))


def line_deltas(lines: DataFrame, ttl_seconds: int = 30, groups: int = 512) -> DataFrame:
    """Order lines with the amounts by which each message changes its line's totals (`<name>_delta`).

    A message that revises its line less than `ttl_seconds` after the last one
    gives the difference, any other its whole amounts. `lines` is a stream
    with a watermark; a line's amounts leave the state once that passes the span. As most lines
    have one message only, they are worked on and kept in `groups` by the hash of their id.
    """
    names = list(line_amounts())
    carried = ["sku_id", "province_id", "order_id", "ts", "msg_offset"]
    kept = ["id", "ts", *names]

    def differences(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(batches).sort_values("msg_offset")
        last = pd.DataFrame(dict(zip(kept, state.get))) if state.exists else new[kept].head(0)
        rows = pd.concat([last, new[kept]], ignore_index=True) if len(last) else new[kept].reset_index(drop=True)
        before = rows.groupby("id", dropna=False)[["ts", *names]].shift()
        alive = before["ts"] >= rows["ts"] - ttl_seconds  # false where there is none
        deltas = (rows[names] - before[names].where(alive, 0)).astype("int64").iloc[len(last):]
        watermark = state.getCurrentWatermarkMs()
        newest = rows.drop_duplicates("id", keep="last")
        newest = newest[(newest["ts"] + ttl_seconds) * 1000 >= watermark]
        if len(newest):
            state.update(tuple(newest[c].tolist() for c in kept))
            state.setTimeoutTimestamp(max((int(newest["ts"].max()) + ttl_seconds) * 1000, watermark + 1))
        elif state.exists:
            state.remove()
        yield new[carried].reset_index(drop=True).join(deltas.reset_index(drop=True))

    # Amounts travel as whole cents.
    cents = [(F.coalesce(amount, F.lit(0)) * 100).cast("bigint").alias(n) for n, amount in line_amounts().items()]
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("line_group")
    found = lines.select(group, "id", "event_time", *carried, *cents).groupBy("line_group").applyInPandasWithState(
        differences, "sku_id string, province_id string, order_id string, ts bigint, msg_offset bigint, "
        + ", ".join(f"{n} bigint" for n in names),
        "id array<string>, ts array<bigint>, " + ", ".join(f"{n} array<bigint>" for n in names), "append",
        GroupStateTimeout.EventTimeTimeout)
    return found.select(*carried, *[(F.col(n) / 100).cast(MONEY).alias(f"{n}_delta") for n in names])

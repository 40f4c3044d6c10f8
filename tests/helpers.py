"""Building small input tables for hand-computed cases."""

from __future__ import annotations

import datetime as dt
import json

LOCAL = dt.timezone(dt.timedelta(hours=8))


def epoch(local_text: str) -> int:
    """Epoch seconds of a UTC+8 'yyyy-MM-dd HH:mm:ss' text."""
    return int(dt.datetime.strptime(local_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=LOCAL).timestamp())


def change(table: str, type_: str, ts: int, data: dict | None, old: dict | None = None,
           database: str = "shopdb") -> str:
    env = {"database": database, "table": table, "type": type_, "ts": ts, "xid": 1, "commit": True, "data": data}
    if old is not None:
        env["old"] = old
    return json.dumps(env, ensure_ascii=False)


def topic(spark, payloads: list[str | None], start: int = 0):
    rows = [(start + i, dt.datetime(2026, 3, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset bigint, append_time timestamp, payload string")


def log_record(mid: str, ts_ms: int, page_id: str | None = "home", is_new: str = "1", uid: str | None = None,
               sid: str = "s1", last_page_id: str | None = None, start: bool = False, **extra) -> str:
    rec = {"common": {"ar": "1", "ba": "b", "ch": "c", "is_new": is_new, "md": "m", "mid": mid, "os": "o",
                      "sid": sid, "uid": uid, "vc": "v1"}, "ts": ts_ms}
    if page_id is not None:
        rec["page"] = {"page_id": page_id, "last_page_id": last_page_id, "during_time": 1000}
    if start:
        rec["start"] = {"entry": "icon", "first_open": 0, "loading_time": 10, "open_ad_id": 1, "open_ad_ms": 2,
                        "open_ad_skip_ms": 0}
    rec.update(extra)
    return json.dumps(rec, ensure_ascii=False)

"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import json
from collections import Counter

import duckdb

INPUT_TABLES = ("log_topic", "db_topic", "db_dumps", "rule_changes", "holiday_days", "keyword_vocab")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    """A hashable canonical form of a value from either engine."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    if isinstance(v, dict):
        return json.dumps({k: canon(x) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, (list, tuple)):
        return json.dumps([canon(x) for x in v], default=str)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, (_dt.date, _dt.datetime)):
        return v.isoformat()
    return str(v) if not isinstance(v, int) else v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(canon(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(x) for x in row) for row in cur.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:limit]
    only_d = list((drows - srows).elements())[:limit]
    return (f"rows differ: spark={sum(srows.values())} duckdb={sum(drows.values())}\n"
            f"  only spark: {only_s}\n  only duckdb: {only_d}")

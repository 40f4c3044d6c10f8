"""Real-time handling of the change feed: cleaning, rule-driven routing and
the current-state dimension store.

Routing rules are data: they arrive as captured changes of two rule tables
(dimension rules and fact rules). A rule is in force for a change when the
rule change happened at or before the change (`ts_ms <= ts * 1000`). The rule
history is turned into a small timeline of rule versions with validity
intervals; routing is then an equi-join on the source table (and change
type for facts) filtered by the interval, which Spark broadcasts when the
timeline is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.settings import BOOTSTRAP_MARKERS, SHOP_DATABASE
from shopflow.sources.behaviorlog import is_blank
from shopflow.sources.changefeed import parse_change_feed

RULE = ("struct<source_table:string,source_type:string,sink_table:string,sink_family:string,"
        "sink_columns:string,sink_row_key:string>")
RULE_PAYLOAD = f"before {RULE}, after {RULE}, op string, ts_ms bigint"
RULE_FIELDS = ["source_table", "source_type", "sink_table", "sink_family", "sink_columns", "sink_row_key"]


# ------------------------------------------------------------------ cleaning

def clean_changes(db_topic: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Row changes of one database with non-empty data, bootstrap markers dropped.

    Stateless, so it runs unchanged on a stream. Repeated deliveries stay.
    Columns: msg_offset, source_table, type, ts, data, old (exact value text).
    """
    return (
        parse_change_feed(db_topic)
        .filter((F.col("database") == database) & ~F.col("type").isin(*BOOTSTRAP_MARKERS)
                & (F.size(F.col("data")) > 0))
        .select("msg_offset", "source_table", "type", "ts", "data", "old")
    )


# ------------------------------------------------------------------ rules

def rule_events(rule_changes: DataFrame) -> DataFrame:
    """One event per rule key touched by a captured rule change.

    r and c put `after`; u removes `before`'s key, then puts `after`; d removes
    `before`'s key. Columns: rule_kind, sink_table, ts_ms, seq, present, rule.
    """
    p = rule_changes.select("rule_kind", F.col("change_seq").alias("seq"),
                            F.from_json("payload", RULE_PAYLOAD).alias("p"))
    removes = p.filter(F.col("p.op").isin("u", "d")).select(
        "rule_kind", F.col("p.before.sink_table").alias("sink_table"), F.col("p.ts_ms").alias("ts_ms"),
        F.struct("seq", F.lit(0).alias("sub")).alias("seq"), F.lit(False).alias("present"),
        F.lit(None).cast(RULE).alias("rule"))
    puts = p.filter(F.col("p.op").isin("r", "c", "u")).select(
        "rule_kind", F.col("p.after.sink_table").alias("sink_table"), F.col("p.ts_ms").alias("ts_ms"),
        F.struct("seq", F.lit(1).alias("sub")).alias("seq"), F.lit(True).alias("present"),
        F.col("p.after").alias("rule"))
    return removes.unionByName(puts).filter(F.col("sink_table").isNotNull())


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """Rules left after applying every captured change in change_seq order."""
    last = rule_events(rule_changes).groupBy("rule_kind", "sink_table").agg(
        F.max_by(F.struct("present", "rule"), F.col("seq")).alias("s"))
    return last.filter(F.col("s.present")).select(
        "rule_kind", "sink_table", *[F.col(f"s.rule.{f}").alias(f) for f in RULE_FIELDS if f != "sink_table"]
    ).select("rule_kind", "sink_table", "source_table", "source_type", "sink_family", "sink_columns", "sink_row_key")


def rule_timeline(rule_changes: DataFrame) -> DataFrame:
    """Versions of each rule key with validity [valid_from, valid_to) in epoch ms.

    The state at time T is the latest change (by change_seq) among those with
    ts_ms <= T, so capture order and timestamps may disagree. Columns:
    rule_kind, sink_table, valid_from, valid_to (null = open), present, rule fields.
    """
    ev = rule_events(rule_changes)
    upto = Window.partitionBy("rule_kind", "sink_table").orderBy("ts_ms").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    states = ev.select("rule_kind", "sink_table", "ts_ms",
                       F.max_by(F.struct("present", "rule"), F.col("seq")).over(upto).alias("s")).distinct()
    nxt = Window.partitionBy("rule_kind", "sink_table").orderBy("ts_ms")
    return states.select(
        "rule_kind", "sink_table", F.col("ts_ms").alias("valid_from"),
        F.lead("ts_ms").over(nxt).alias("valid_to"), F.col("s.present").alias("present"),
        *[F.col(f"s.rule.{f}").alias(f) for f in RULE_FIELDS if f != "sink_table"])


def _in_force(ts: Column) -> Column:
    ms = ts * 1000
    return (F.col("valid_from") <= ms) & (F.col("valid_to").isNull() | (ms < F.col("valid_to")))


def _keep_columns(data: Column, sink_columns: Column) -> Column:
    wanted = F.transform(F.split(sink_columns, ","), lambda c: F.trim(c))
    return F.map_filter(data, lambda k, v: F.array_contains(wanted, k))


def route_dimension_changes(clean: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each cleaned change once per dimension rule of its table in force at its time.

    Keeps only the rule's columns; row_key is the value of the rule's key
    column. Changes matching no rule are dropped.
    """
    rules = timeline.filter((F.col("rule_kind") == "dim") & F.col("present")).select(
        F.col("source_table").alias("rule_source"), "sink_table", "sink_columns", "sink_row_key",
        "valid_from", "valid_to")
    j = clean.join(rules, clean["source_table"] == rules["rule_source"]).filter(_in_force(F.col("ts")))
    return j.select("msg_offset", "sink_table", "type", "ts",
                    F.col("data")[F.col("sink_row_key")].alias("row_key"),
                    _keep_columns(F.col("data"), F.col("sink_columns")).alias("data"))


def route_fact_changes(clean: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each cleaned change once per fact rule matching its table and change type at its time."""
    rules = timeline.filter((F.col("rule_kind") == "fact") & F.col("present")).select(
        F.col("source_table").alias("rule_source"), F.col("source_type").alias("rule_type"), "sink_table",
        "sink_columns", "valid_from", "valid_to")
    j = clean.join(rules, (clean["source_table"] == rules["rule_source"]) & (clean["type"] == rules["rule_type"]))
    return j.filter(_in_force(F.col("ts"))).select(
        "msg_offset", "sink_table", "ts", _keep_columns(F.col("data"), F.col("sink_columns")).alias("data"))


# ------------------------------------------------------------------ dimension store

CELL_SCHEMA = "sink_table string, row_key string, column_name string, value string, ts bigint, msg_offset bigint"


def table_epochs(rule_changes: DataFrame) -> DataFrame:
    """Per dimension sink table still defined: the time (ms) of the last rule change that emptied it."""
    ev = rule_events(rule_changes).filter(F.col("rule_kind") == "dim")
    last = ev.groupBy("sink_table").agg(F.max_by("present", "seq").alias("present"),
                                        F.max("ts_ms").alias("epoch_ms"))
    return last.filter("present").select("sink_table", "epoch_ms")


def store_events(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split routed dimension changes into non-blank cell writes and row deletes."""
    cells = routed.filter((F.col("type") != "delete") & F.col("row_key").isNotNull()).select(
        "sink_table", "row_key", F.explode("data").alias("column_name", "value"), "ts", "msg_offset"
    ).filter(~is_blank(F.col("value")))
    tombs = routed.filter((F.col("type") == "delete") & F.col("row_key").isNotNull()).select(
        "sink_table", "row_key", "ts", "msg_offset")
    return cells, tombs


def merge_store(cells: DataFrame, tombs: DataFrame, epochs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce cell writes and deletes to the current store.

    Per (table, key) only the last delete matters; per cell only the last
    write after it. Writes and deletes before the table was (re)created or
    emptied by a rule change are dropped, as are tables whose rule was
    deleted. Both reductions are partial aggregates, so a hot key is combined
    map-side. Returns (cells, tombstones) with positions, ready to be merged
    again with the next micro-batch.
    """
    pos = F.struct("ts", "msg_offset")
    live = lambda df: df.join(epochs, "sink_table").filter(F.col("ts") * 1000 >= F.col("epoch_ms")).drop("epoch_ms")
    last_del = live(tombs).groupBy("sink_table", "row_key").agg(F.max(pos).alias("p")).select(
        "sink_table", "row_key", F.col("p.ts").alias("ts"), F.col("p.msg_offset").alias("msg_offset"))
    dels = last_del.select("sink_table", "row_key", F.struct("ts", "msg_offset").alias("del_pos"))
    after = live(cells).join(dels, ["sink_table", "row_key"], "left").filter(
        F.col("del_pos").isNull() | (pos > F.col("del_pos")))
    cur = after.groupBy("sink_table", "row_key", "column_name").agg(
        F.max_by(F.struct("value", "ts", "msg_offset"), pos).alias("c")).select(
        "sink_table", "row_key", "column_name", F.col("c.value").alias("value"), F.col("c.ts").alias("ts"),
        F.col("c.msg_offset").alias("msg_offset"))
    return cur, last_del


def dimension_store(routed: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Final state per (sink_table, row_key, column_name) after applying routed changes in order."""
    cells, tombs = store_events(routed)
    cur, _ = merge_store(cells, tombs, table_epochs(rule_changes))
    return cur.select("sink_table", "row_key", "column_name", "value")


def dimension_lookup(store: DataFrame, sink_table: str, keys: list[str] | None = None,
                     key_range: tuple[str, str] | None = None, where: tuple[str, str] | None = None) -> DataFrame:
    """Current rows of one dimension table by key list, key range [start, stop) or column equality.

    Returns (row_key, column_name, value) for every cell of the chosen rows.
    """
    rows = store.filter(F.col("sink_table") == sink_table)
    if keys is not None:
        rows = rows.filter(F.col("row_key").isin(list(keys)))
    if key_range is not None:
        rows = rows.filter((F.col("row_key") >= key_range[0]) & (F.col("row_key") < key_range[1]))
    if where is not None:
        col, val = where
        hit = rows.filter((F.col("column_name") == col) & (F.col("value") == val)).select("row_key").distinct()
        rows = rows.join(hit, "row_key", "left_semi")
    return rows.select("row_key", "column_name", "value")

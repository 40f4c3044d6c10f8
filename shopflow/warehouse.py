"""Warehouse loads: the initial backfill and the daily advance.

The warehouse is a folder of tables, one sub-folder per table, partitioned
by `dt` (the user history by `end_date`). Every write replaces whole
partitions, so re-running a load for the same day gives the same tables.
Tables that must be read and rewritten in one run (the open user versions,
the open orders, a report's history) are staged first, so a run never
overwrites the folder it is reading.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import datetime, timedelta, timezone
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopflow.functions.timecols import add_days, date_text, day_range
from shopflow.plans import dimensions as dims
from shopflow.plans import facts
from shopflow.plans import reports
from shopflow.plans import summaries as sums
from shopflow.plans.facts import latest_by_key, payment_successes, trade_flow_rows
from shopflow.scratch import stage
from shopflow.settings import LOCAL_OFFSET_SECONDS, OPEN_END, ORDER_RECEIVED, PAYMENT_SUCCESS
from shopflow.sources import storage
from shopflow.sources.changefeed import fields, shop_changes
from shopflow.sources.ingest import read_landed_changes, read_landed_log
from shopflow.tables import read_table

CATALOG_DIMENSIONS = {
    "dim_sku": dims.dim_sku, "dim_coupon": dims.dim_coupon, "dim_activity": dims.dim_activity,
    "dim_province": dims.dim_province, "dim_promotion_pos": dims.dim_promotion_pos,
    "dim_promotion_refer": dims.dim_promotion_refer,
}


MANIFEST = "table_name string, dt string, row_count bigint"
#: Spark's folder name for rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A whole partitioned table read with its declared schema (partition values stay strings).

    A table that has never received a row has no files yet and reads as empty.
    """
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _partition(spark: SparkSession, warehouse: str, table: str, value: str, schema: StructType,
               column: str = "dt") -> DataFrame:
    """One partition of a table with the partition column restored; empty when it holds no rows."""
    path = f"{warehouse}/{table}/{column}={value}"
    body = StructType([f for f in schema.fields if f.name != column])
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(body).parquet(path).withColumn(column, F.lit(value)).select(*schema.names)


def merge_rows(spark: SparkSession, new: DataFrame, warehouse: str, table: str, key: str = "id") -> None:
    """Add rows to the days they belong to; stored rows of these days stay unless a new one has their key."""
    new = stage(new)
    days = [r["dt"] for r in new.select("dt").distinct().collect()]  # the few days that one load touches
    kept = (_read(spark, f"{warehouse}/{table}", new.schema).filter(F.col("dt").isin(days))
            .join(new.select(key), key, "left_anti").select(*new.columns))
    storage.write_partitions(stage(new.unionByName(kept)), f"{warehouse}/{table}", ["dt"])


def finishes(changes: DataFrame) -> DataFrame:
    """Orders that were received, with the time of the last such change: order_id, finish_time."""
    return changes.filter((F.col("source_table") == "order_status_log") & (F.col("type") == "insert")
                          & (F.col("data")["order_status"] == ORDER_RECEIVED)).groupBy(
        F.col("data")["order_id"].alias("order_id")).agg(
        F.max_by(F.col("data")["create_time"], F.struct("ts", "msg_offset")).alias("finish_time"))


def trade_flow_merge(open_orders: DataFrame, db_topic: DataFrame, day: str) -> DataFrame:
    """Advance the open orders by one day's changes.

    New orders of the day join the open ones; the day's payment success (a
    later one wins) and the day's last finish are applied; orders that
    finished get their finish day as dt, the rest stay under OPEN.
    """
    ch = shop_changes(db_topic, tables=["order_info", "payment_info", "order_status_log"], days=[day])
    new = latest_by_key(
        ch.filter((F.col("source_table") == "order_info") & (F.col("type") == "insert"))
        .select(F.col("data")["id"].alias("order_id"),
                *fields(["user_id", "province_id", "create_time", "original_total_amount", "activity_reduce_amount",
                         "coupon_reduce_amount", "total_amount"]), "ts", "msg_offset"),
        ["order_id"], ["user_id", "province_id", "create_time", "original_total_amount", "activity_reduce_amount",
                       "coupon_reduce_amount", "total_amount"])
    prior = open_orders.select(
        F.col("id").alias("order_id"), "user_id", "province_id", F.col("order_time").alias("create_time"),
        F.col("order_original_amount").alias("original_total_amount"),
        F.col("order_activity_amount").alias("activity_reduce_amount"),
        F.col("order_coupon_amount").alias("coupon_reduce_amount"), F.col("order_total_amount").alias("total_amount"),
        F.col("payment_time").alias("old_payment_time"), F.col("payment_amount").alias("old_payment_amount"))
    cand = prior.unionByName(new.join(prior.select("order_id"), "order_id", "left_anti"), allowMissingColumns=True)
    pay = latest_by_key(payment_successes(ch).select(
        F.col("data")["order_id"].alias("order_id"), F.col("data")["callback_time"].alias("payment_time"),
        F.col("data")["total_amount"].alias("payment_amount"), "ts", "msg_offset"),
        ["order_id"], ["payment_time", "payment_amount"])
    fin = finishes(ch)
    merged = cand.join(pay, "order_id", "left").join(fin, "order_id", "left").select(
        "order_id", "user_id", "province_id", "create_time", "original_total_amount", "activity_reduce_amount",
        "coupon_reduce_amount", "total_amount",
        F.coalesce("payment_time", "old_payment_time").alias("payment_time"),
        F.coalesce("payment_amount", "old_payment_amount").alias("payment_amount"), "finish_time")
    return trade_flow_rows(merged)


class Step(NamedTuple):
    """How a table of a load is built, how it is kept, and the column it is partitioned by."""

    build: Callable[[Load], DataFrame]
    keep: Callable[[Load, str, DataFrame], Iterable[str | None]]
    column: str = "dt"


class Sources(NamedTuple):
    """The raw inputs of a load."""

    changes: DataFrame
    log: DataFrame
    dumps: DataFrame


class Load:
    """One run over the tables of a plan.

    A table is stored when another one first reads it, so the order follows
    from what the tables read. Each is written by the way that its plan names.
    """

    def __init__(self, spark: SparkSession, warehouse: str, day: str, plan: dict[str, Step], sources: Sources,
                 tables: Collection[str] | None = None, with_inputs: bool = False, replace_reports: bool = True) -> None:
        if unknown := set(tables or ()) - set(plan):
            raise ValueError(f"no such tables in this load: {', '.join(sorted(unknown))}")
        self.spark, self.warehouse, self.day, self.plan = spark, warehouse, day, plan
        self.changes, self.log, self.dumps = sources
        self.chosen = set(plan if tables is None else tables)
        self.with_inputs, self.replace_reports = with_inputs, replace_reports
        self.written: dict[str, set[str | None]] = {}
        self.schemas: dict[str, StructType] = {}

    def run(self) -> DataFrame:
        """Store the chosen tables and return what was written: table_name, dt, row_count."""
        for name in self.plan:
            if name in self.chosen:
                self.store(name)
        counts = [self._count(name, values) for name, values in self.written.items()]
        # Counted now, as a later load may replace the files.
        return stage(reduce(DataFrame.union, counts)) if counts else self.spark.createDataFrame([], MANIFEST)

    def _count(self, name: str, values: set[str | None]) -> DataFrame:
        step = self.plan[name]
        if step.keep is Load.in_history:
            rows = storage.read_versioned(self.spark, f"{self.warehouse}/ads/{name}", "dt string")
        else:
            rows = self._files(name, StructType(), values)
        dt = F.col(step.column)
        return (rows.filter(dt.isin([v for v in values if v]) | (dt.isNull() if None in values else F.lit(False)))
                .groupBy(dt.alias("dt")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), "dt", "row_count"))

    def store(self, name: str) -> None:
        if name in self.written or name not in self.chosen and not self.with_inputs:
            return
        self.written[name] = set()  # no table reads itself through another one
        step = self.plan[name]
        rows = step.build(self)
        self.schemas[name] = rows.schema
        self.written[name] |= set(step.keep(self, name, rows))

    # How tables are kept: each way returns the partitions it wrote.

    def as_day(self, name: str, rows: DataFrame) -> Iterable[str | None]:
        """The rows replace the day's partition."""
        storage.write_partition(rows, f"{self.warehouse}/{name}", self.day)
        return [self.day]

    def by_day(self, name: str, rows: DataFrame) -> Iterable[str | None]:
        """The rows replace the partitions that they belong to."""
        column, path = self.plan[name].column, f"{self.warehouse}/{name}"
        storage.write_partitions(storage.by_folder(rows, column), path, [column])
        return [None if v == NO_VALUE else v for v in self._values(name)]

    def merged(self, name: str, rows: DataFrame) -> Iterable[str | None]:
        """The rows join those stored for their days."""
        rows = stage(rows)
        merge_rows(self.spark, rows, self.warehouse, name)
        return [r["dt"] for r in rows.select("dt").distinct().collect()]

    def in_history(self, name: str, rows: DataFrame) -> Iterable[str | None]:
        """The rows join a report's history."""
        storage.append_report_history(self.spark, f"{self.warehouse}/ads/{name}", rows, self.day, self.replace_reports)
        return [self.day]

    def user_versions(self, name: str, rows: DataFrame) -> Iterable[str | None]:
        """Open versions and those closed by this day replace theirs; versions closed earlier can't change any more."""
        rows, ends = stage(rows), (OPEN_END, add_days(self.day, -1))
        for end in ends:
            storage.write_partition(rows.filter(F.col("end_date") == end), f"{self.warehouse}/{name}", end, "end_date")
        return ends

    def order_flow(self, name: str, rows: DataFrame) -> Iterable[str | None]:
        """Finished orders join those of their finish day, open ones replace the open partition."""
        rows = stage(rows)
        self.merged(name, rows.filter(F.col("dt") != OPEN_END))
        storage.write_partition(rows.filter(F.col("dt") == OPEN_END), f"{self.warehouse}/{name}", OPEN_END)
        # Named by the day's changes, not by `rows`: on a second run, orders that finished are no longer among the open ones.
        done = stage(finishes(shop_changes(self.changes, tables=["order_status_log"], days=[self.day])))
        days = [r[0] for r in done.select(date_text("finish_time")).distinct().collect()]
        touched = self._files(name, StructType([StructField("id", StringType())]), days).join(
            done, F.col("id") == F.col("order_id"), "left_semi")
        return [OPEN_END, *(r["dt"] for r in touched.select("dt").distinct().collect())]

    # What tables read.

    def _values(self, name: str) -> list[str]:
        prefix = f"{self.plan[name].column}="
        return [d[len(prefix):] for d in storage.list_dirs(self.spark, f"{self.warehouse}/{name}") if d.startswith(prefix)]

    def _files(self, name: str, body: StructType, values: Iterable[str | None]) -> DataFrame:
        column, path = self.plan[name].column, f"{self.warehouse}/{name}"
        schema, stored = StructType([*body, StructField(column, StringType())]), set(self._values(name))
        paths = [f"{path}/{column}={v or NO_VALUE}" for v in values if (v or NO_VALUE) in stored]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*paths)

    def rows(self, name: str, days: Iterable[str] | None = None, since: str | None = None,
             schema: StructType | None = None) -> DataFrame:
        """A table's rows of some days, or of this one, after storing it if this load does. No other day's files are read.

        A step that reads its own table passes the schema, as there may be nothing stored yet.
        """
        self.store(name)
        schema = schema or self._schema(name)
        body = StructType([f for f in schema if f.name != self.plan[name].column])
        wanted = [v for v in self._values(name) if v >= since] if since is not None else days or [self.day]
        return self._files(name, body, wanted).select(*schema.names)

    def _schema(self, name: str) -> StructType:
        if name not in self.schemas:
            column, values = self.plan[name].column, self._values(name)
            self.schemas[name] = (
                StructType([*self.spark.read.parquet(f"{self.warehouse}/{name}/{column}={values[-1]}").schema,
                            StructField(column, StringType())]) if values else self.plan[name].build(self).schema)
        return self.schemas[name]

    def last(self, name: str, n: int) -> DataFrame:
        return self.rows(name, day_range(add_days(self.day, 1 - n), self.day))

    def day_before(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A running total's rows of the day before; without them it would start again from zero."""
        prev = add_days(self.day, -1)
        if not storage.path_exists(self.spark, f"{self.warehouse}/{name}/dt={prev}"):
            raise FileNotFoundError(f"{name} has no partition for {prev}: load that day first")
        return self.rows(name, [prev], schema=schema)


def _catalog(load: Load, name: str) -> DataFrame:
    return CATALOG_DIMENSIONS[name](load.dumps, load.day)


#: One-day summaries, from the facts of one day or of many.
ONE_DAY = {
    "user_sku_order_1d": lambda of: sums.user_sku_order_1d(of("fact_order_detail"), of("dim_sku")),
    "user_order_1d": lambda of: sums.user_order_1d(of("fact_order_detail")),
    "user_cart_add_1d": lambda of: sums.user_cart_add_1d(of("fact_cart_add")),
    "user_payment_1d": lambda of: sums.user_payment_1d(of("fact_payment")),
    "province_order_1d": lambda of: sums.province_order_1d(of("fact_order_detail"), of("dim_province")),
    "user_coupon_used_1d": lambda of: sums.user_coupon_used_1d(of("fact_coupon_used"), of("dim_coupon")),
    "sku_favor_add_1d": lambda of: sums.sku_favor_add_1d(of("fact_favor_add"), of("dim_sku")),
    "session_page_view_1d": lambda of: sums.session_page_view_1d(of("fact_page_view")),
    "visitor_page_view_1d": lambda of: sums.visitor_page_view_1d(of("fact_page_view")),
    "brand_order_1d": lambda of: sums.brand_order_1d(of("fact_order_detail"), of("dim_sku")),
    "brand_user_order_1d": lambda of: sums.brand_user_order_1d(of("fact_order_detail"), of("dim_sku")),
}


def _login_days(load: Load) -> DataFrame:
    """Last login days before this day, and this day's logins: all that returning and lost users are counted from."""
    before = load.day_before("user_login_td").select("user_id", F.col("login_date_last").alias("date_id"))
    return before.union(load.rows("fact_login").select("user_id", "date_id"))


def _user_history(load: Load) -> DataFrame:
    schema = dims.dim_user_init(load.changes, load.day).schema
    stored = load.rows("dim_user_zip", [OPEN_END, add_days(load.day, -1)], schema=schema)
    return dims.dim_user_merge(stored, load.changes, load.day)


def _open_orders(load: Load) -> DataFrame:
    schema = facts.fact_trade_flow(load.changes, load.day, load.day).schema
    return trade_flow_merge(load.rows("fact_trade_flow", [OPEN_END], schema=schema), load.changes, load.day)


def _order_totals(load: Load) -> DataFrame:
    lines = load.rows("fact_order_detail")
    return sums.user_order_td(lines, load.day, load.day_before("user_order_td", sums.user_order_td(lines, load.day).schema))


def _login_totals(load: Load) -> DataFrame:
    logins = load.rows("fact_login")
    return sums.user_login_td(logins, load.day, load.day_before("user_login_td", sums.user_login_td(logins, load.day).schema))


DAILY_FACTS = {
    "fact_cart_add": lambda x: facts.fact_cart_add(x.changes, [x.day]),
    "fact_order_detail": lambda x: facts.fact_order_detail(x.changes, [x.day]),
    "fact_payment": lambda x: facts.fact_payment(x.changes, x.dumps, x.day),
    "fact_cart_snapshot": lambda x: facts.fact_cart_snapshot(x.dumps, x.day),
    "fact_favor_add": lambda x: facts.fact_favor_add(x.changes, [x.day]),
    "fact_page_view": lambda x: facts.fact_page_view(x.log, [x.day]),
    "fact_register": lambda x: facts.fact_register(x.changes, x.log, [x.day]),
    "fact_login": lambda x: facts.fact_login(x.log, [x.day]),
}
REPORTS = {
    "traffic_stats_by_channel": lambda x: reports.traffic_stats_by_channel(x.last("session_page_view_1d", 30), x.day),
    "page_path": lambda x: reports.page_path(facts.page_view_rows(x.log, [x.day]), x.day),
    "user_change": lambda x: reports.user_change(_login_days(x), x.day),
    "user_retention": lambda x: reports.user_retention(x.rows("user_login_td"), x.day),
    "user_stats": lambda x: reports.user_stats(x.rows("user_login_td"), x.day),
    "user_action_funnel": lambda x: reports.user_action_funnel(
        x.rows("visitor_page_view_1d"), x.rows("user_cart_add_1d"), x.rows("user_order_1d"), x.rows("user_payment_1d"), x.day),
    "new_order_user_stats": lambda x: reports.new_order_user_stats(x.rows("user_order_td"), x.day),
    "order_continuously_user_count": lambda x: reports.order_continuously_user_count(x.last("user_order_1d", 7), x.day),
    "repeat_purchase_by_brand": lambda x: reports.repeat_purchase_by_brand(x.rows("user_sku_order_nd"), x.day),
    "order_stats_by_brand": lambda x: reports.order_stats_by_brand(x.rows("user_sku_order_1d"), x.rows("user_sku_order_nd"), x.day),
    "order_stats_by_category": lambda x: reports.order_stats_by_category(
        x.rows("user_sku_order_1d"), x.rows("user_sku_order_nd"), x.day),
    "sku_cart_top3_by_category": lambda x: reports.sku_cart_top3_by_category(x.rows("fact_cart_snapshot"), x.rows("dim_sku"), x.day),
    "sku_favor_top3_by_brand": lambda x: reports.sku_favor_top3_by_brand(x.rows("sku_favor_add_1d"), x.day),
    # An order paid on the day is still open, or finished on it or later.
    "order_to_pay_interval_avg": lambda x: reports.order_to_pay_interval_avg(x.rows("fact_trade_flow", since=x.day), x.day),
    "order_by_province": lambda x: reports.order_by_province(x.rows("province_order_1d"), x.rows("province_order_nd"), x.day),
    "coupon_stats": lambda x: reports.coupon_stats(x.rows("user_coupon_used_1d"), x.day),
}
DAILY = {
    **{name: Step(partial(_catalog, name=name), Load.as_day) for name in CATALOG_DIMENSIONS},
    "dim_user_zip": Step(_user_history, Load.user_versions, "end_date"),
    **{name: Step(build, Load.as_day) for name, build in DAILY_FACTS.items()},
    # A use that arrives after midnight belongs to the day before, next to the uses stored there.
    "fact_coupon_used": Step(lambda x: facts.fact_coupon_used(x.changes, [x.day]), Load.merged),
    "fact_trade_flow": Step(_open_orders, Load.order_flow),
    **{name: Step(lambda x, build=build: build(x.rows), Load.as_day) for name, build in ONE_DAY.items()},
    "user_sku_order_nd": Step(lambda x: sums.user_sku_order_nd(x.last("user_sku_order_1d", 30), x.rows("dim_sku"), x.day), Load.as_day),
    "province_order_nd": Step(lambda x: sums.province_order_nd(x.last("province_order_1d", 30), x.rows("dim_province"), x.day), Load.as_day),
    "brand_order_nd": Step(lambda x: sums.brand_order_nd(x.last("fact_order_detail", 30), x.rows("dim_sku"), x.day), Load.as_day),
    "user_order_td": Step(_order_totals, Load.as_day),
    "user_login_td": Step(_login_totals, Load.as_day),
    **{name: Step(build, Load.in_history) for name, build in REPORTS.items()},
}

FIRST_FACTS = {
    "fact_cart_add": lambda x: facts.fact_cart_add(x.changes, mode=facts.INITIAL),
    "fact_order_detail": lambda x: facts.fact_order_detail(x.changes, mode=facts.INITIAL),
    "fact_payment": lambda x: facts.fact_payment(x.changes, x.dumps, x.day, mode=facts.INITIAL),
    "fact_coupon_used": lambda x: facts.fact_coupon_used(x.changes, mode=facts.INITIAL),
    "fact_favor_add": lambda x: facts.fact_favor_add(x.changes, mode=facts.INITIAL),
    "fact_register": lambda x: facts.fact_register(x.changes, x.log, mode=facts.INITIAL),
    "fact_trade_flow": lambda x: facts.fact_trade_flow(x.changes, x.day, x.day),
}


def _whole(load: Load, name: str) -> DataFrame:
    """All days of a fact, or the day's state of a dimension."""
    return load.rows(name) if name in CATALOG_DIMENSIONS else load.rows(name, since="")


INITIAL = {
    **{name: Step(partial(_catalog, name=name), Load.as_day) for name in CATALOG_DIMENSIONS},
    "dim_user_zip": Step(lambda x: dims.dim_user_init(x.changes, x.day), Load.by_day, "end_date"),
    **{name: Step(build, Load.by_day) for name, build in FIRST_FACTS.items()},
    **{name: Step(DAILY_FACTS[name], Load.as_day) for name in ("fact_cart_snapshot", "fact_page_view", "fact_login")},
    **{name: Step(lambda x, build=build: build(partial(_whole, x)), Load.by_day) for name, build in ONE_DAY.items()},
    "user_order_td": Step(lambda x: sums.user_order_td(_whole(x, "fact_order_detail").filter(F.col("date_id") <= x.day), x.day), Load.as_day),
    "user_login_td": Step(lambda x: sums.user_login_td(x.rows("fact_login"), x.day), Load.as_day),
}


def initial_load(spark: SparkSession, tables_dir: str, warehouse: str, load_day: str, tables: Collection[str] | None = None,
                 with_inputs: bool = False) -> DataFrame:
    """Build the warehouse from the dump of `load_day`: dimensions, facts with their whole history, summaries and totals.

    Args:
        tables: the tables to write, all unless given.
        with_inputs: also write what these tables are built from; otherwise that must be in the warehouse.

    Returns what was written: table_name, dt and row_count of every partition with rows.
    """
    sources = Sources(*(read_table(spark, tables_dir, n) for n in ("db_topic", "log_topic", "db_dumps")))
    return Load(spark, warehouse, load_day, INITIAL, sources, tables, with_inputs).run()


def catch_up(spark: SparkSession, tables_dir: str, warehouse: str, load_day: str, last_day: str, landing: str | None = None) -> None:
    """Start the warehouse at a later day: store all that the daily load after `last_day` reads, in one pass over the topics.

    That is the user history, order flow and running totals as the daily loads
    since `load_day` would leave them, and the last 30 days of facts and summaries.
    With a `landing` folder, each table reads only what landed for the tables and days that it is built from.
    """
    changes, log = ((read_landed_changes(spark, f"{landing}/changes"), read_landed_log(spark, f"{landing}/log")) if landing
                    else (read_table(spark, tables_dir, "db_topic"), read_table(spark, tables_dir, "log_topic")))
    dumps = read_table(spark, tables_dir, "db_dumps")
    days = day_range(add_days(load_day, 1), last_day)
    recent = [d for d in days if d > add_days(last_day, -30)]

    def lines(x: Load) -> DataFrame:
        return facts.fact_order_detail(x.changes, mode=facts.INITIAL).unionByName(facts.fact_order_detail(x.changes, days))

    plan = {
        **{name: Step(partial(_catalog, name=name), Load.as_day) for name in ("dim_sku", "dim_province")},
        "dim_user_zip": Step(lambda x: dims.dim_user_zip(x.changes, load_day, last_day), Load.by_day, "end_date"),
        "fact_trade_flow": Step(lambda x: facts.fact_trade_flow(x.changes, load_day, last_day), Load.by_day),
        "fact_coupon_used": Step(lambda x: facts.fact_coupon_used(x.changes, mode=facts.INITIAL).unionByName(
            facts.fact_coupon_used(x.changes, days)), Load.by_day),
        "fact_order_detail": Step(lines, Load.by_day),
        "fact_page_view": Step(lambda x: facts.fact_page_view(x.log, recent), Load.by_day),
        "fact_login": Step(lambda x: facts.fact_login(x.log, [load_day, *days]), Load.by_day),
        **{name: Step(lambda x, build=ONE_DAY[name]: build(partial(_whole, x)), Load.by_day)
           for name in ("user_sku_order_1d", "user_order_1d", "province_order_1d", "session_page_view_1d")},
        "user_order_td": INITIAL["user_order_td"],
        "user_login_td": Step(lambda x: sums.user_login_td(_whole(x, "fact_login"), x.day), Load.as_day),
    }
    Load(spark, warehouse, last_day, plan, Sources(changes, log, dumps)).run()


def yesterday() -> str:
    """The shop's last complete day."""
    return (datetime.now(timezone(timedelta(seconds=LOCAL_OFFSET_SECONDS))) - timedelta(days=1)).date().isoformat()


def landed_days(spark: SparkSession, landing: str, days: list[str]) -> tuple[DataFrame, DataFrame]:
    """The changes and the behaviour log that landed for some days; no other day's folder is read."""
    landed = (read_landed_changes(spark, f"{landing}/changes"), read_landed_log(spark, f"{landing}/log"))
    changes, log = (rows.filter(F.col("dt").isin(days)) for rows in landed)
    return changes, log


def daily_load(spark: SparkSession, tables_dir: str, warehouse: str, day: str | None = None, replace_reports: bool = True,
               landing: str | None = None, tables: Collection[str] | None = None, with_inputs: bool = False) -> DataFrame:
    """Advance the warehouse by one day: dimensions, facts, summaries and report histories.

    Args:
        day: the day to load, yesterday unless given.
        landing: folder in which `changes` and `log` landed by event day (see sources/ingest.py). Only the folders of the day
            and the one before are read then, instead of the whole topics in `tables_dir`.
        tables: the tables to write, all unless given.
        with_inputs: also write the day's rows that these tables are built from; otherwise those must be in the warehouse.

    Returns what was written: table_name, dt and row_count of every partition with rows.
    """
    day = day or yesterday()
    topics = (landed_days(spark, landing, [add_days(day, -1), day]) if landing
              else (read_table(spark, tables_dir, "db_topic"), read_table(spark, tables_dir, "log_topic")))
    sources = Sources(*topics, read_table(spark, tables_dir, "db_dumps"))
    return Load(spark, warehouse, day, DAILY, sources, tables, with_inputs, replace_reports).run()

"""One function per real-time table, each taking (spark, tables_dir).

Jobs that are streams by nature run as Structured Streaming queries over the
topic tables in `tables_dir` (read from the earliest offset, drained with an
available-now trigger, checkpointed under the session's checkpoint folder)
and return what they wrote. Jobs with an `ended` option wait with their last
windows and unmatched rows for later events, unless the input has ended; without
an `out_dir` to continue from it has. The window metrics and the stateful flags return
their definition over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.keywords import explode_tokens
from shopflow.functions.timecols import (
    add_days, day_range, epoch_seconds_of_local_text, local_date_of_millis, local_date_of_seconds, seconds_of_millis)
from shopflow.jobs import LOAD_DAY, REPORT_DAY, _t
from shopflow.operators.changelog import compact
from shopflow.plans import dimensions as dims
from shopflow.plans.reconciliation import reconcile, stored_order_lines, stored_paid_lines
from shopflow.scratch import new_work_dir
from shopflow.sources.behaviorlog import is_blank, parse_log
from shopflow.sources.changefeed import dedupe_payloads, fields, parse_change_feed, shop_changes
from shopflow.sources.dumps import dump_table
from shopflow.streaming import behavior, changes, facts, topics, windows
from shopflow.streaming.clock import input_ended, with_clock
from shopflow.streaming.dimension_store import compact_store, read_store, store_batch_writer
from shopflow.streaming.firsts import first_of_day_stream
from shopflow.streaming.serving import read_serving, run_window_stream


# ------------------------------------------------------------------ change feed

def clean_change_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed through the cleaning filter into files; return them."""
    out = out_dir or new_work_dir(spark, "clean-changes")
    src = topics.read_topic(spark, tables_dir, "db_topic")
    topics.run_to_files(changes.clean_changes(src), f"{out}/data", f"{out}/checkpoint")
    return spark.read.schema("msg_offset bigint, source_table string, type string, ts bigint, "
                             "data map<string,string>, old map<string,string>").parquet(f"{out}/data")


def current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.current_rules(_t(spark, tables_dir, "rule_changes"))


def _run_router(spark: SparkSession, tables_dir: str, out: str, route) -> None:
    """Route the change feed in micro-batches, each under the rules as they are captured when it starts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        timeline = changes.rule_timeline(_t(spark, tables_dir, "rule_changes{,-*}"))
        (route(changes.clean_changes(batch), timeline).write.mode("overwrite").partitionBy("sink_table")
         .parquet(f"{out}/data/batch={batch_id}"))

    topics.run_foreach_batch(topics.read_topic(spark, tables_dir, "db_topic"), write, f"{out}/checkpoint")


def route_dimension_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream cleaned changes to every dimension rule of their table. Rules added while the job runs hold from the next micro-batch."""
    out = out_dir or new_work_dir(spark, "routed-dims")
    _run_router(spark, tables_dir, out, changes.route_dimension_changes)
    return spark.read.schema("msg_offset bigint, type string, ts bigint, row_key string, data map<string,string>, batch bigint, "
                             "sink_table string").parquet(f"{out}/data").select(
        "msg_offset", "sink_table", "type", "ts", "row_key", "data")


def route_fact_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream cleaned changes to one folder per fact table; return all routed rows. Rules change as for dimensions."""
    out = out_dir or new_work_dir(spark, "routed-facts")
    _run_router(spark, tables_dir, out, changes.route_fact_changes)
    return spark.read.schema("msg_offset bigint, ts bigint, data map<string,string>, batch bigint, sink_table string").parquet(
        f"{out}/data").select("msg_offset", "sink_table", "ts", "data")


def dimension_store_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the dimension store from the change feed in micro-batches; return its final state."""
    out = out_dir or new_work_dir(spark, "dim-store")
    writer = store_batch_writer(spark, f"{out}/store", lambda: _t(spark, tables_dir, "rule_changes"))
    topics.run_foreach_batch(topics.read_topic(spark, tables_dir, "db_topic"), writer, f"{out}/checkpoint")
    compact_store(spark, f"{out}/store")
    return read_store(spark, f"{out}/store")


def dimension_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dimension store computed from the whole change feed in one batch."""
    rules = _t(spark, tables_dir, "rule_changes")
    routed = changes.route_dimension_changes(changes.clean_changes(_t(spark, tables_dir, "db_topic")),
                                             changes.rule_timeline(rules))
    return changes.dimension_store(routed, rules)


def dimension_lookup(spark: SparkSession, tables_dir: str, sink_table: str = "dim_sku_info",
                     key_range: tuple[str, str] = ("100", "200"), store_dir: str | None = None) -> DataFrame:
    """Current rows of a dimension table by key range, from a kept store or else from one built for this lookup."""
    store = read_store(spark, f"{store_dir}/store") if store_dir else dimension_store_stream(spark, tables_dir)
    return changes.dimension_lookup(store, sink_table, key_range=key_range)


CART_STATE = ["id", "user_id", "sku_id", "cart_price", "sku_num", "is_checked", "is_ordered", "order_time",
              "create_time", "operate_time"]


def compact_keyed_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cart rows from the cart changelog: last change per id wins, deletes remove the id."""
    ch = shop_changes(_t(spark, tables_dir, "db_topic"), tables=["cart_info"]).filter(
        F.col("data")["id"].isNotNull())
    values = {c: col for c, col in zip(CART_STATE, fields(CART_STATE))}
    values["last_ts"] = F.col("ts")
    return compact(ch, F.col("data")["id"], ["ts", "msg_offset"], values, F.col("type") == "delete")


# ------------------------------------------------------------------ behaviour log

def clean_log_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "clean-log")
    src = topics.read_topic(spark, tables_dir, "log_topic")
    topics.run_to_files(behavior.clean_log(src).select("msg_offset", "payload"), f"{out}/data", f"{out}/checkpoint")
    return spark.read.schema("msg_offset bigint, payload string").parquet(f"{out}/data")


def _repaired(spark, d):
    return behavior.repair_new_visitor(behavior.clean_log(_t(spark, d, "log_topic")))[0]


def repair_new_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.repaired_flags(_repaired(spark, tables_dir))


def split_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.split_errors(_repaired(spark, tables_dir))


def split_start_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.split_starts(_repaired(spark, tables_dir))


def split_display_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.split_displays(_repaired(spark, tables_dir))


def split_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.split_actions(_repaired(spark, tables_dir))


def behavior_log_split_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole log job as a stream (five outputs plus device state); return the page output."""
    out = out_dir or new_work_dir(spark, "log-split")
    writer = behavior.log_batch_writer(spark, f"{out}/outputs")
    topics.run_foreach_batch(topics.read_topic(spark, tables_dir, "log_topic"), writer, f"{out}/checkpoint")
    return behavior.read_log_output(spark, f"{out}/outputs", "page").select("msg_offset", "common", "page", "ts")


# ------------------------------------------------------------------ fact streams

def _dic(spark, d, day=REPORT_DAY):
    return dump_table(_t(spark, d, "db_dumps"), "base_dic", day).select("dic_code", "dic_name")


def _mentioning(topic, table):
    """Messages that may concern a table, so that no others are held to find repeated deliveries."""
    return topic.filter(F.col("payload").contains(f'"{table}"'))


def _deduped_changes(spark, d, tables):
    return shop_changes(_t(spark, d, "db_topic"), tables=tables)


def comment_fact_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        dedupe_horizon: str | None = None) -> DataFrame:
    """Stream new comments (identical deliveries once) with the rating name."""
    out = out_dir or new_work_dir(spark, "comments")
    src = _mentioning(topics.read_topic(spark, tables_dir, "db_topic"), "comment_info")
    parsed = parse_change_feed(topics.each_payload_once(src, dedupe_horizon)).filter(
        (F.col("database") == "shopdb") & F.col("ts").isNotNull())
    topics.run_to_files(facts.comment_facts(parsed, _dic(spark, tables_dir)), f"{out}/data", f"{out}/checkpoint")
    return spark.read.schema("id string, user_id string, sku_id string, order_id string, appraise string, "
                             "appraise_name string, comment_txt string, create_time string, ts bigint").parquet(
        f"{out}/data")


def cart_add_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    dedupe_horizon: str | None = None) -> DataFrame:
    """Stream cart additions (identical deliveries once)."""
    out = out_dir or new_work_dir(spark, "cart-adds")
    src = _mentioning(topics.read_topic(spark, tables_dir, "db_topic"), "cart_info")
    parsed = parse_change_feed(topics.each_payload_once(src, dedupe_horizon)).filter(
        (F.col("database") == "shopdb") & F.col("ts").isNotNull())
    topics.run_to_files(facts.cart_add_rows(parsed), f"{out}/data", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def _cart_rows(spark, d):
    return facts.cart_add_rows(_deduped_changes(spark, d, ["cart_info"]))


def _line_rows(spark, d):
    return facts.order_line_rows(_deduped_changes(
        spark, d, ["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"]))


def order_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to header, promotion and coupon within 5 s; the keyed view by line id."""
    return facts.latest_line_rows(_line_rows(spark, tables_dir)).drop("msg_offset")


def payment_success_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of successful payments; a line that was sent again counts as it was sent last."""
    pays = _deduped_changes(spark, tables_dir, ["payment_info"])
    return facts.payment_success_rows(pays, order_detail_stream(spark, tables_dir), _dic(spark, tables_dir))


def order_cancel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of orders cancelled within half an hour."""
    return facts.cancelled_line_rows(_deduped_changes(spark, tables_dir, ["order_info"]), order_detail_stream(spark, tables_dir))


def order_refund_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund requests with the province of their order."""
    return facts.refund_rows(_deduped_changes(spark, tables_dir, ["order_refund_info", "order_info"]))


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY,
                                day: str = REPORT_DAY) -> DataFrame:
    """Each day's order and payment lines in the daily loads beside those of the streams, from the day after `load_day`."""
    days = day_range(add_days(load_day, 1), day)
    topic = _t(spark, tables_dir, "db_topic")
    return reconcile(
        {"order_detail": stored_order_lines(topic, days), "payment": stored_paid_lines(topic, days)},
        {"order_detail": order_detail_stream(spark, tables_dir).select("id", "ts", F.col("split_total_amount").alias("amount")),
         "payment": payment_success_stream(spark, tables_dir).select(
             F.col("order_detail_id").alias("id"), "ts", F.col("split_payment_amount").alias("amount"))}, days)


def first_of_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.first_cart_add_flags(_cart_rows(spark, tables_dir))


def revision_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.line_revision_deltas(facts.order_line_changes(_t(spark, tables_dir, "db_topic")))


def explode_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of search texts that led to a result list, one row per occurrence."""
    is_search = (F.col("page.last_page_id") == "search") & (F.col("page.item_type") == "keyword")
    raw = _t(spark, tables_dir, "log_topic").filter(F.col("payload").isNotNull())
    found = parse_log(raw).filter(is_search).select("msg_offset", "payload")  # only searches are shuffled
    searches = parse_log(dedupe_payloads(found)).select("msg_offset", F.col("page.item").alias("text"), "ts")
    return explode_tokens(searches, "text", _t(spark, tables_dir, "keyword_vocab")).select(
        "msg_offset", "token_index", "keyword", "ts")


# ------------------------------------------------------------------ window metrics

def _pages(spark, d):
    return behavior.split_pages(_repaired(spark, d))


def keyword_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.keyword_window(explode_keywords(spark, tables_dir))


def traffic_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.traffic_window(_pages(spark, tables_dir))


def home_detail_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.home_detail_window(_pages(spark, tables_dir))


def login_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.login_window(_pages(spark, tables_dir))


def register_window(spark: SparkSession, tables_dir: str, sink_table: str = "fact_user_register") -> DataFrame:
    rules = _t(spark, tables_dir, "rule_changes")
    routed = changes.route_fact_changes(changes.clean_changes(_t(spark, tables_dir, "db_topic")),
                                        changes.rule_timeline(rules))
    return windows.register_window(routed.filter(F.col("sink_table") == sink_table))


def cart_add_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.cart_add_window(first_of_day_flags(spark, tables_dir))


def order_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.order_window(_line_rows(spark, tables_dir))


def payment_success_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.payment_success_window(payment_success_stream(spark, tables_dir))


def _lines_and_deltas(spark, d):
    lines = _line_rows(spark, d)
    raw = facts.order_line_changes(_t(spark, d, "db_topic"))
    return lines, facts.line_revision_deltas(raw)


def sku_order_window(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    lines, deltas = _lines_and_deltas(spark, tables_dir)
    return windows.sku_order_window(lines, deltas, dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day))


def province_order_window(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    lines, deltas = _lines_and_deltas(spark, tables_dir)
    return windows.province_order_window(lines, deltas, dims.dim_province(_t(spark, tables_dir, "db_dumps"), day))


# ------------------------------------------------------------------ streaming window runs

KEYWORD_SERVING = "stt string, edt string, keyword string, keyword_count bigint, cur_date string"
REGISTER_SERVING = "stt string, edt string, register_ct bigint, cur_date string"


def keyword_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          delay_seconds: int = 10,
                          ended: bool | None = None) -> DataFrame:
    """Keyword counts per 10-second window as a watermarked stream upserted into a serving table."""
    out = out_dir or new_work_dir(spark, "keyword-window")
    src = topics.read_topic(spark, tables_dir, "log_topic").filter(F.col("payload").isNotNull())
    recs = parse_log(src).filter(F.col("ts").isNotNull())
    # One event-time watermark serves both the duplicate drop and the window.
    clock = f"{out}/clock"
    recs = (with_clock(recs.withColumn("et", F.timestamp_millis("ts")), "et", clock)
            .withWatermark("et", f"{delay_seconds} seconds").dropDuplicatesWithinWatermark(["payload"]))
    searches = recs.filter((F.col("page.last_page_id") == "search") & (F.col("page.item_type") == "keyword")).select(
        "msg_offset", F.col("page.item").alias("text"), "ts", "et")
    tokens = explode_tokens(searches, "text", _t(spark, tables_dir, "keyword_vocab"))
    run_window_stream(tokens, seconds_of_millis("ts"), ["keyword"], [F.count(F.lit(1)).alias("keyword_count")],
                      delay_seconds, f"{out}/serving", f"{out}/checkpoint", event_time="et", clock=clock,
                      ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", KEYWORD_SERVING)


def register_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           sink_table: str = "fact_user_register", delay_seconds: int = 3,
                           ended: bool | None = None) -> DataFrame:
    """Registrations per 10-second window of registration time, as a watermarked stream."""
    out = out_dir or new_work_dir(spark, "register-window")
    timeline = changes.rule_timeline(_t(spark, tables_dir, "rule_changes"))
    routed = changes.route_fact_changes(changes.clean_changes(topics.read_topic(spark, tables_dir, "db_topic")),
                                        timeline).filter(F.col("sink_table") == sink_table)
    sec = epoch_seconds_of_local_text(F.col("data")["create_time"])
    run_window_stream(routed.filter(sec.isNotNull()), sec, [], [F.count(F.lit(1)).alias("register_ct")],
                      delay_seconds, f"{out}/serving", f"{out}/checkpoint", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", REGISTER_SERVING)


def order_detail_stream_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            bound_seconds: int = 5, delay_seconds: int = 4,
                            ended: bool | None = None) -> DataFrame:
    """Order lines joined to header (inner), promotion and coupon (left) as a watermarked stream.

    A first stream parses the changes and drops identical deliveries, so that this is done once and not for
    each side of the joins. The second one joins what it wrote. Each has one event-time watermark (change
    time minus `delay_seconds`). The joins are bounded to `bound_seconds` either way, so join state is
    dropped once the watermark passes the bound. Rows arriving later than the
    watermark are dropped, as any stream does. Once the input has `ended`, nothing waits any more,
    so that lines without a promotion or coupon don't stay in state. The rows go to a topic keyed by
    line id, `<out_dir>/topic`, in which the latest message of a line counts. Returns all its messages.
    """
    out = out_dir or new_work_dir(spark, "order-lines")
    parsed = shop_changes(topics.read_topic(spark, tables_dir, "db_topic"), types=["insert"], dedupe=False,
                          tables=["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"])
    clock, delay = f"{out}/clock", f"{delay_seconds} seconds"
    # Hashes take the place of whole messages in the state that finds repeated deliveries.
    hashed = parsed.select("source_table", "ts", "msg_offset", F.unhex(F.md5("payload")).alias("payload_hash"), F.timestamp_seconds("ts").alias("et"),
                           *fields([*facts.LINE_COLUMNS, "user_id", "province_id", "order_detail_id", "activity_id", "activity_rule_id", "coupon_id"]))
    once = hashed.withWatermark("et", delay).dropDuplicatesWithinWatermark(["payload_hash"]).drop("payload_hash")
    topics.run_to_files(once, f"{out}/changes", f"{out}/checkpoint-changes")
    # Spark moves filters below a watermark, which would then see neither the other tables' times nor the clock's, but not below a count.
    ch = with_clock(topics.read_written(spark, f"{out}/changes"), "et", clock).withWatermark("et", delay).observe(
        "changes", F.count("source_table").alias("read"))

    def side(table):
        return ch.filter(F.col("source_table") == table)

    lines = side("order_detail").select(*facts.LINE_COLUMNS, "ts", "msg_offset", F.col("et").alias("l_time"))
    head = side("order_info").select(F.col("id").alias("h_order_id"), "user_id", "province_id", F.col("et").alias("h_time"))
    act = side("order_detail_activity").select(F.col("order_detail_id").alias("a_id"), "activity_id", "activity_rule_id", F.col("et").alias("a_time"))
    cpn = side("order_detail_coupon").select(F.col("order_detail_id").alias("c_id"), "coupon_id", F.col("et").alias("c_time"))
    b = F.expr(f"INTERVAL {bound_seconds} SECONDS")

    def near(other):
        return F.col(other).between(F.col("l_time") - b, F.col("l_time") + b)

    j = lines.join(head, (F.col("order_id") == F.col("h_order_id")) & near("h_time"), "inner").drop("h_time")
    j = j.join(act, (F.col("id") == F.col("a_id")) & near("a_time"), "leftOuter").drop("a_time")
    j = j.join(cpn, (F.col("id") == F.col("c_id")) & near("c_time"), "leftOuter")
    rows = j.select(*facts.LINE_COLUMNS, "user_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
                    "ts", "msg_offset")
    topics.run_to_topic(rows, f"{out}/topic", f"{out}/checkpoint", "id", clock if input_ended(ended, out_dir) else None)
    return topics.read_messages(spark, f"{out}/topic", facts.LINE_MESSAGE)


CART_WINDOW_SERVING = "stt string, edt string, cart_add_uu_ct bigint, cur_date string"


def cart_add_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           delay_seconds: int = 3, dedupe_horizon: str | None = None,
                           ended: bool | None = None) -> DataFrame:
    """Users' first cart addition of the day per 10-second window, as linked streams.

    The first ones find each user's first addition of every UTC+8 day, the last
    one counts these per window with a watermark and upserts the serving table.
    """
    out = out_dir or new_work_dir(spark, "cart-add-window")
    src = _mentioning(topics.read_topic(spark, tables_dir, "db_topic"), "cart_info")
    parsed = parse_change_feed(topics.each_payload_once(src, dedupe_horizon)).filter(
        (F.col("database") == "shopdb") & F.col("ts").isNotNull())
    rows = facts.cart_add_rows(parsed).filter(F.col("user_id").isNotNull()).select(
        "msg_offset", "user_id", "ts", local_date_of_seconds("ts").alias("day"))
    firsts = first_of_day_stream(spark, rows, f"{out}/firsts", ["user_id"], ["ts", "msg_offset"])
    run_window_stream(firsts, F.col("ts"), [],
                      [F.count(F.lit(1)).alias("cart_add_uu_ct")], delay_seconds, f"{out}/serving",
                      f"{out}/checkpoint-window", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", CART_WINDOW_SERVING)


TRAFFIC_SERVING = ("stt string, edt string, vc string, ch string, ar string, is_new string, uv_ct bigint, "
                   "sv_ct bigint, pv_ct bigint, dur_sum bigint, cur_date string")


def traffic_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          delay_seconds: int = 3,
                          ended: bool | None = None) -> DataFrame:
    """Traffic per 10-second window as linked streams.

    The log job writes repaired page records, the next streams find each
    device's first page view of the day, and the last one counts both per window
    with a watermark into the serving table.
    """
    out = out_dir or new_work_dir(spark, "traffic-window")
    topics.run_foreach_batch(topics.read_topic(spark, tables_dir, "log_topic"),
                             behavior.log_batch_writer(spark, f"{out}/log"), f"{out}/checkpoint-log")
    pages = topics.read_written(spark, f"{out}/log/page")
    views = pages.select(
        "msg_offset", "ts", F.col("common.mid").alias("mid"), local_date_of_millis("ts").alias("day"),
        *[F.col(f"common.{c}").alias(c) for c in ("vc", "ch", "ar", "is_new")],
        F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.during_time").try_cast("bigint").alias("during_time"))
    firsts = first_of_day_stream(spark, views, f"{out}/firsts", ["mid"], ["ts", "msg_offset"])
    # First views are added to the totals of their window, so the views themselves are never joined or shuffled for a flag.
    keys = ["vc", "ch", "ar", "is_new"]
    counted = views.select("msg_offset", "ts", *keys, F.lit(0).alias("first"), is_blank(F.col("last_page_id")).cast("int").alias("starts"),
                           F.lit(1).alias("views"), "during_time").union(
        firsts.select("msg_offset", "ts", *keys, F.lit(1), F.lit(0), F.lit(0), F.lit(None).cast("bigint")))
    run_window_stream(counted, seconds_of_millis("ts"), keys,
                      [F.sum("first").alias("uv_ct"), F.sum("starts").alias("sv_ct"), F.sum("views").alias("pv_ct"),
                       F.sum("during_time").alias("dur_sum")],
                      delay_seconds, f"{out}/serving", f"{out}/checkpoint-window", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", TRAFFIC_SERVING)


HOME_DETAIL_SERVING = "stt string, edt string, home_uv_ct bigint, good_detail_uv_ct bigint, cur_date string"


def home_detail_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              delay_seconds: int = 3,
                              ended: bool | None = None) -> DataFrame:
    """First home and product-detail views of the day per 10-second window, as linked streams."""
    out = out_dir or new_work_dir(spark, "home-detail-window")
    topics.run_foreach_batch(topics.read_topic(spark, tables_dir, "log_topic"),
                             behavior.log_batch_writer(spark, f"{out}/log"), f"{out}/checkpoint-log")
    pages = topics.read_written(spark, f"{out}/log/page")
    views = pages.filter(F.col("page.page_id").isin("home", "good_detail")).select(
        "msg_offset", "ts", F.col("common.mid").alias("mid"), F.col("page.page_id").alias("page_id"),
        local_date_of_millis("ts").alias("day"))
    firsts = first_of_day_stream(spark, views, f"{out}/firsts", ["mid", "page_id"], ["ts", "msg_offset"])
    run_window_stream(firsts, seconds_of_millis("ts"), [], [
        F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        F.count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct")],
        delay_seconds, f"{out}/serving", f"{out}/checkpoint-window", clock=f"{out}/clock",
        ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", HOME_DETAIL_SERVING)

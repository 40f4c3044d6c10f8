"""Steps of the real-time jobs whose cost must follow the rows, whatever their keys are."""

from pyspark.sql import functions as F

from helpers import change, epoch, log_record, topic
from shopflow import stream_jobs
from shopflow.sources import changefeed, storage
from shopflow.streaming import behavior, firsts, keyed, serving, topics

T = epoch("2026-03-31 10:00:00")


def _plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_first_rows_are_found_without_a_python_call_per_key(spark, scratch):
    found = spark.readStream.schema("user string, day string, msg_offset bigint").parquet(scratch)
    plan = _plan(firsts.unseen(found, ["user", "day"]))
    assert "DeduplicateWithinWatermark" in plan and "Pandas" not in plan


def test_closed_windows_are_not_broadcast(spark):
    rows = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "stt string, ch string, n int")
    kept = serving.not_replaced(rows, rows.filter("n = 1"), ["stt", "ch"])
    assert [r.n for r in kept.collect()] == [2]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_records_of_a_shared_device_are_spread_over_tasks(spark):
    """Made-up records of one device, which all keep their flag of the first day."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        records = behavior.clean_log(topic(spark, [log_record("shared", T * 1000 + i) for i in range(800)]))
        repaired, new = behavior.repair_new_visitor(records)
        tasks = repaired.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("common.is_new").alias("flag")).collect()
        devices = new.count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r.n for r in tasks) == 800 and {r.flag for r in tasks} == {"1"} and devices == 1
    assert max(r.n for r in tasks) < 400


def test_lines_share_groups_of_state(spark, scratch):
    """Made-up lines with one message each: there are far fewer calls and states than lines."""
    schema = ("id string, sku_id string, province_id string, order_id string, ts bigint, msg_offset bigint, sku_num bigint, "
              "order_price decimal(16,2), split_total_amount decimal(16,2), split_activity_amount decimal(16,2), "
              "split_coupon_amount decimal(16,2)")
    lines = spark.range(500).selectExpr("string(id) id", "'s' sku_id", "'p' province_id", "'o' order_id", f"{T} ts", "id msg_offset", "2L sku_num",
                                        *[f"cast(1.25 as decimal(16,2)) {c}" for c in (
                                            "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount")])
    lines.write.parquet(f"{scratch}/in")
    source = spark.readStream.schema(schema).parquet(f"{scratch}/in").withColumn("event_time", F.timestamp_seconds("ts"))
    deltas = keyed.line_deltas(source.withWatermark("event_time", "30 seconds"), groups=4)
    query = deltas.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsUpdated for p in query.recentProgress) <= 4
    got = spark.read.parquet(f"{scratch}/out")
    assert (got.count(), str(got.agg(F.sum("total_delta")).first()[0])) == (500, "625.00")


def test_users_reach_keyed_state_with_one_row_a_day(spark, scratch):
    """Made-up rows of one busy user: a rule over the user's earlier days gets the first of each day."""
    rows = spark.range(1000).selectExpr("id msg_offset", "1000 - id ts", "'u' uid", "if(id < 500, '2026-03-01', '2026-03-09') day")
    rows.write.parquet(f"{scratch}/in")
    got = firsts.first_of_day_stream(spark, spark.readStream.schema(rows.schema).parquet(f"{scratch}/in"), f"{scratch}/firsts", ["uid"],
                                     ["ts", "msg_offset"], keyed.first_logins)
    assert got.isStreaming and spark.read.parquet(f"{scratch}/firsts/found").count() == 2
    assert sorted((r.msg_offset, r.back) for r in spark.read.parquet(f"{scratch}/firsts/firsts").collect()) == [(499, 0), (999, 1)]


def test_order_line_stream_parses_only_its_own_tables(spark, scratch, monkeypatch):
    """Made-up changes: exact texts of every value, costly to read, are needed by no typed column of an order line."""
    rows = [change("order_info", "insert", T, {"id": 1, "user_id": "u", "province_id": 1}), change("cart_info", "insert", T, {"id": 1}),
            change("order_detail", "insert", T, {"id": 10, "order_id": 1, "sku_id": 7, "order_price": 5.10, "sku_num": 1})]
    topic(spark, rows).toPandas().to_parquet(f"{scratch}/db_topic.parquet", index=False, coerce_timestamps="us")
    plans = []
    write = topics.write_topic
    monkeypatch.setattr(topics, "write_topic", lambda df, *a, **k: plans.append(_plan(df)) or write(df, *a, **k))
    got = stream_jobs.order_detail_stream_run(spark, scratch).collect()
    assert [(r.id, r.user_id, str(r.order_price)) for r in got] == [("10", "u", "5.10")]
    assert "regexp_replace" not in plans[0]


def test_order_line_stream_finds_repeats_once_with_few_partitions_of_state(spark, scratch, monkeypatch):
    """Made-up changes, one delivered twice: no side of the joins looks for repeats itself, and state isn't spread thinner than the cores need."""
    line = change("order_detail", "insert", T, {"id": 10, "order_id": 1, "sku_id": 7, "order_price": 5.10, "sku_num": 1})
    rows = [change("order_info", "insert", T, {"id": 1, "user_id": "u", "province_id": 1}), line, line]
    topic(spark, rows).toPandas().to_parquet(f"{scratch}/db_topic.parquet", index=False, coerce_timestamps="us")
    plans = []
    for name in ("run_to_files", "run_to_topic"):
        step = getattr(topics, name)
        monkeypatch.setattr(topics, name, lambda df, *a, step=step: plans.append(_plan(df)) or step(df, *a))
    before, most = spark.conf.get("spark.sql.shuffle.partitions"), max(2 * spark.sparkContext.defaultParallelism, 16)
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * most))
    try:
        got = stream_jobs.order_detail_stream_run(spark, scratch, f"{scratch}/out", ended=True).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(4 * most)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.id, r.user_id, r.activity_id) for r in got] == [("10", "u", None)]
    assert [p.count("DeduplicateWithinWatermark") for p in plans] == [1, 0] and "regexp_replace" not in plans[0]
    assert len(storage.list_dirs(spark, f"{scratch}/out/checkpoint/state/0")) <= most + 1  # and one of metadata


def test_lines_in_one_group_keep_their_own_amounts(spark, scratch):
    """Made-up lines arrive over two runs: one is revised, one is sent again unchanged, one is new."""
    for first, amounts in enumerate([[("a", 5), ("b", 7), ("c", 9)], [("b", 8), ("c", 9), ("d", 1)]]):
        rows = [(i, "s", "p", "o", T + first, 3 * first + k, 1, n, n, 0, 0) for k, (i, n) in enumerate(amounts)]
        plain = spark.createDataFrame(rows, "id string, sku_id string, province_id string, order_id string, ts long, msg_offset long, sku_num long, "
                                      "order_price int, split_total_amount int, split_activity_amount int, split_coupon_amount int")
        lines = plain.select(*[F.col(c).cast("decimal(16,2)").alias(c) if k == "int" else F.col(c) for c, k in plain.dtypes])
        lines.write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(lines.schema).parquet(f"{scratch}/in").withColumn("event_time", F.timestamp_seconds("ts"))
        topics.run_to_files(keyed.line_deltas(source.withWatermark("event_time", "30 seconds"), groups=1), f"{scratch}/out", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert [int(r.total_delta) for r in sorted(got, key=lambda r: r.msg_offset)] == [5, 7, 9, 1, 0, 1]


def test_changes_of_other_tables_are_dropped_by_their_text(spark):
    """Made-up changes: one spells its table's name with an escaped letter, one only mentions it in a comment."""
    rows = [change("cart_info", "insert", T, {"id": 1}), change("user_info", "insert", T, {"id": 2}),
            change("cart_info", "insert", T, {"id": 3}).replace("cart_info", "c\\u0061rt_info"),
            change("comment_info", "insert", T, {"id": 4, "comment_txt": '"cart_info"'}), None]
    raw = topic(spark, rows)
    assert sorted(r.msg_offset for r in raw.filter(changefeed.mentioning(F.col("payload"), ["cart_info"])).collect()) == [0, 2]
    found = changefeed.shop_changes(raw, tables=["cart_info"])
    assert sorted(r.data.id for r in found.collect()) == ["1", "3"]

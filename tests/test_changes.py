"""Change-feed parsing, cleaning and the rules built on single changes."""

from pyspark.sql import functions as F

from helpers import change, epoch, topic
from shopflow.plans import facts
from shopflow.sources.changefeed import shop_changes
from shopflow.streaming import changes as ch
from shopflow.streaming.facts import line_revision_deltas, order_line_changes

T = epoch("2026-03-31 10:00:00")


def test_money_text_is_kept_exactly(spark):
    df = topic(spark, [change("cart_info", "insert", T, {"id": 1, "cart_price": 12.5, "sku_num": 2})])
    # json.dumps prints 12.5; write the two-decimal form the feed uses.
    df = df.withColumn("payload", F.regexp_replace("payload", "12.5", "12.50"))
    row = ch.clean_changes(df).collect()[0]
    assert row.data["cart_price"] == "12.50"
    assert row.data["id"] == "1"
    assert row.ts == T


def test_cleaning_drops_dirty_messages(spark):
    payloads = [
        change("cart_info", "insert", T, {"id": 1}),
        change("cart_info", "insert", T, {"id": 2}, database="other_db"),
        change("cart_info", "bootstrap-start", T, {}),
        change("cart_info", "insert", T, {}),
        change("cart_info", "update", T, None),
        '{"database":"shopdb","table":"cart_info","type":"insert","ts":',  # made-up truncated message
        "not json",
        None,
        '{"database":"shopdb","table":"cart_info","type":"insert","ts":"123","data":{"id":3}}',
        change("cart_info", "insert", T, {"id": 1}),  # a second delivery stays in the clean stream
    ]
    rows = ch.clean_changes(topic(spark, payloads)).collect()
    # A string ts does not stop a change from being clean; it only has no time.
    assert sorted(r.msg_offset for r in rows) == [0, 8, 9]
    assert [r.ts for r in rows if r.msg_offset == 8] == [None]


def test_identical_payloads_count_once_in_facts(spark):
    p = change("favor_info", "insert", T, {"id": 5, "user_id": 1, "sku_id": 2, "create_time": "2026-03-31 10:00:00"})
    rows = facts.fact_favor_add(topic(spark, [p, p, p]), ["2026-03-31"]).collect()
    assert len(rows) == 1


def test_cart_addition_rule(spark):
    payloads = [
        change("cart_info", "insert", T, {"id": 1, "user_id": 7, "sku_id": 3, "sku_num": 2}),
        change("cart_info", "update", T + 1, {"id": 1, "user_id": 7, "sku_id": 3, "sku_num": 5}, {"sku_num": 2}),
        change("cart_info", "update", T + 2, {"id": 1, "user_id": 7, "sku_id": 3, "sku_num": 4}, {"sku_num": 5}),
        change("cart_info", "update", T + 3, {"id": 1, "user_id": 7, "sku_id": 3, "sku_num": 4}, {"is_checked": "0"}),
        change("cart_info", "delete", T + 4, {"id": 1, "user_id": 7, "sku_id": 3, "sku_num": 4}),
    ]
    rows = facts.fact_cart_add(topic(spark, payloads), ["2026-03-31"]).collect()
    assert sorted(r.sku_num for r in rows) == [2, 3]
    assert {r.create_time[:10] for r in rows} == {"2026-03-31"}


def test_payment_across_midnight_takes_yesterdays_lines(spark, scratch):
    late = epoch("2026-03-30 23:58:00")
    pay = epoch("2026-03-31 00:03:00")
    payloads = [
        change("order_info", "insert", late, {"id": 9, "user_id": 1, "province_id": 2}),
        change("order_detail", "insert", late, {"id": 91, "order_id": 9, "sku_id": 1, "order_price": 30.0,
                                                "sku_num": 1, "split_total_amount": 30.0}),
        change("order_detail", "insert", late, {"id": 92, "order_id": 9, "sku_id": 2, "order_price": 70.0,
                                                "sku_num": 1, "split_total_amount": 70.0}),
        change("payment_info", "update", pay, {"order_id": 9, "payment_type": "1101", "payment_status": "1602",
                                               "callback_time": "2026-03-31 00:03:00"}, {"payment_status": "1601"}),
    ]
    dumps = spark.createDataFrame([("base_dic", "2026-03-31", "1101\tcash\t11\t\t")], "source_table string, dt string, line string")
    rows = facts.fact_payment(topic(spark, payloads), dumps, "2026-03-31").collect()
    assert sorted(str(r.split_payment_amount) for r in rows) == ["30.00", "70.00"]
    assert {r.dt for r in rows} == {"2026-03-31"} and {r.payment_type_name for r in rows} == {"cash"}


def _line(i, offset_ts, total):
    return change("order_detail", "insert", offset_ts, {"id": i, "order_id": 1, "sku_id": 1, "order_price": total,
                                                         "sku_num": 1, "split_total_amount": total})


def test_revision_deltas_add_up_to_the_last_amounts(spark):
    payloads = [_line(1, T, 10.0), _line(1, T + 1, 10.0), _line(1, T + 2, 12.0), _line(2, T, 5.0), _line(2, T + 40, 5.0)]
    rows = line_revision_deltas(order_line_changes(topic(spark, payloads))).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert sum(r.total_delta for r in by_id["1"]) == 12
    assert sorted(str(r.total_delta) for r in by_id["1"]) == ["0.00", "10.00", "2.00"]
    # The second message of line 2 comes after the 30 s state expired: it counts in full.
    assert sorted(str(r.total_delta) for r in by_id["2"]) == ["5.00", "5.00"]


def test_shop_changes_day_is_local(spark):
    a = epoch("2026-03-31 23:59:59")
    payloads = [change("favor_info", "insert", a, {"id": 1}), change("favor_info", "insert", a + 1, {"id": 2})]
    rows = shop_changes(topic(spark, payloads), tables=["favor_info"]).collect()
    assert sorted((r.data["id"], r.dt) for r in rows) == [("1", "2026-03-31"), ("2", "2026-04-01")]


RULE = ('{{"before":{before},"after":{after},"source":{{}},"op":"{op}","ts_ms":{ts}}}')


def _rule(sink, cols, key="id", table="sku_info"):
    return ('{"source_table":"%s","source_type":null,"sink_table":"%s","sink_family":"cf","sink_columns":"%s",'
            '"sink_row_key":"%s"}' % (table, sink, cols, key))


def test_dimension_store_keeps_cells_through_null_but_not_delete(spark):
    rules = spark.createDataFrame([
        (1, "dim", RULE.format(before="null", after=_rule("dim_sku", "id,name,price"), op="r", ts=0)),
    ], "change_seq bigint, rule_kind string, payload string")
    payloads = [
        change("sku_info", "insert", T, {"id": 1, "name": "a", "price": 1.0, "other": "x"}),
        change("sku_info", "update", T + 1, {"id": 1, "name": None, "price": 2.0}),
        change("sku_info", "insert", T, {"id": 2, "name": "b", "price": 3.0}),
        change("sku_info", "delete", T + 2, {"id": 2, "name": "b"}),
        change("sku_info", "insert", T + 3, {"id": 2, "price": 4.0}),
    ]
    routed = ch.route_dimension_changes(ch.clean_changes(topic(spark, payloads)), ch.rule_timeline(rules))
    cells = {(r.row_key, r.column_name): r.value for r in ch.dimension_store(routed, rules).collect()}
    assert cells[("1", "name")] == "a" and cells[("1", "price")] == "2.0"
    assert ("2", "name") not in cells and cells[("2", "price")] == "4.0"
    assert ("1", "other") not in cells


def test_rule_changes_follow_capture_order_and_time(spark):
    rules = spark.createDataFrame([
        (1, "dim", RULE.format(before="null", after=_rule("dim_a", "id,name"), op="r", ts=0)),
        (2, "dim", RULE.format(before=_rule("dim_a", "id,name"), after=_rule("dim_a", "id"), op="u", ts=5000)),
        (3, "dim", RULE.format(before=_rule("dim_a", "id"), after="null", op="d", ts=9000)),
    ], "change_seq bigint, rule_kind string, payload string")
    payloads = [change("sku_info", "insert", 1, {"id": 1, "name": "a"}), change("sku_info", "insert", 6, {"id": 2, "name": "b"}),
                change("sku_info", "insert", 10, {"id": 3, "name": "c"})]
    routed = ch.route_dimension_changes(ch.clean_changes(topic(spark, payloads)), ch.rule_timeline(rules)).collect()
    assert sorted((r.row_key, sorted(r.data)) for r in routed) == [("1", ["id", "name"]), ("2", ["id"])]
    assert ch.current_rules(rules).count() == 0

"""Behaviour-log cleaning, flag repair, splitting, tokens and traffic rules."""

from pyspark.sql import functions as F

from helpers import epoch, log_record, topic
from shopflow.functions.keywords import explode_tokens
from shopflow.functions.rates import fraction_2dp, percent_2dp, truncated_mean
from shopflow.functions.timecols import local_date_of_millis, local_time_of_seconds
from shopflow.plans import facts, reports
from shopflow.streaming import behavior

MS = 1000


def test_day_boundary_is_utc_plus_8(spark):
    df = spark.createDataFrame([(1774972799999,), (1774972800000,)], "ms bigint")
    got = [r[0] for r in df.select(local_date_of_millis("ms")).collect()]
    assert got == ["2026-03-31", "2026-04-01"]
    one = spark.range(1).select(local_time_of_seconds(F.lit(epoch("2026-03-31 07:08:09")))).first()[0]
    assert one == "2026-03-31 07:08:09"


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5)], "n bigint, d bigint")
    rows = df.select(fraction_2dp(F.col("n"), F.col("d")).alias("f"), percent_2dp(F.col("n"), F.col("d")).alias("p"),
                     truncated_mean(F.col("n") * 1999, F.col("d"), 1).alias("m")).collect()
    assert [str(r.f) for r in rows] == ["0.13", "0.33", "0.67", "0.00"]
    assert [str(r.p) for r in rows] == ["12.50", "33.33", "66.67", "0.00"]
    assert [r.m for r in rows] == [249, 666, 1332, 0]


def test_new_visitor_repair(spark):
    d1 = epoch("2026-03-30 10:00:00") * MS
    d2 = epoch("2026-03-31 10:00:00") * MS
    payloads = [log_record("A", d1, is_new="1"), log_record("A", d1 + 1, is_new="1"), log_record("A", d2, is_new="1"),
                log_record("B", d1, is_new="0"), log_record("B", d1 + 5, is_new="1"),
                log_record(" ", d1), log_record("C", d1, page_id=None)]
    repaired, state = behavior.repair_new_visitor(behavior.clean_log(topic(spark, payloads)))
    flags = sorted((r.mid, r.ts, r.is_new) for r in behavior.repaired_flags(repaired).collect())
    assert [f[2] for f in flags if f[0] == "A"] == ["1", "1", "0"]
    assert [f[2] for f in flags if f[0] == "B"] == ["0", "0"]
    assert {r.mid: r.first_day for r in state.collect()} == {"A": "2026-03-30", "B": "2026-03-29"}


def test_split_outputs(spark):
    t = epoch("2026-03-31 10:00:00") * MS
    payloads = [
        log_record("A", t, displays=[{"display_type": "x", "item": "1", "item_type": "sku_id", "pos_id": 1, "pos_seq": 0},
                                     {"display_type": "y", "item": "2", "item_type": "sku_id", "pos_id": 2, "pos_seq": 1}],
                   actions=[{"action_id": "cart_add", "item": "1", "item_type": "sku_id", "ts": t + 7}],
                   err={"error_code": 500, "msg": "boom"}),
        log_record("A", t + 1, page_id="home", start=True),
    ]
    out = behavior.split_log(behavior.repair_new_visitor(behavior.clean_log(topic(spark, payloads)))[0])
    assert [r.display_index for r in out["display"].orderBy("display_index").collect()] == [0, 1]
    act = out["action"].collect()
    assert len(act) == 1 and act[0].ts == t and act[0].action_ts == t + 7
    assert [(r.error_code, r.page_id) for r in out["error"].collect()] == [(500, "home")]
    assert [r.msg_offset for r in out["start"].collect()] == [1]
    assert [r.msg_offset for r in out["page"].collect()] == [0]


def test_keyword_tokens(spark):
    vocab = spark.createDataFrame([("手机",), ("手机壳",), (" 手机壳 ",), ("壳",)], "word string")
    # Made-up search text: mixed case, a full-width space and padding.
    df = spark.createDataFrame([(1, "  iPhone15 手机壳　Pro 手机手机x")], "msg_offset bigint, text string")
    toks = [r.keyword for r in explode_tokens(df, "text", vocab).orderBy("token_index").collect()]
    assert toks == ["iphone15", "手机壳", "pro", "手机", "手机", "x"]


def test_page_path_steps(spark):
    t = epoch("2026-03-31 10:00:00") * MS
    payloads = [log_record("A", t, page_id="home", sid="s"), log_record("A", t + 5, page_id="good_detail", sid="s")]
    views = facts.page_view_rows(topic(spark, payloads), ["2026-03-31"])
    got = sorted((r.source, r.target, r.path_count) for r in reports.page_path(views, "2026-03-31").collect())
    assert got == [("step-1:home", "step-2:good_detail", 1), ("step-2:good_detail", "step-3:out", 1)]

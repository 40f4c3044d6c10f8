"""Topics stored in several ways, exact number text inside awkward strings, and keyword rules at any vocabulary size."""

import json

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from helpers import change, epoch, log_record, topic
from shopflow import jobs, stream_jobs
from shopflow.functions import keywords
from shopflow.functions.jsontext import quote_member_numbers
from shopflow.streaming import changes
from shopflow.sources.changefeed import shop_changes

INPUTS = ("db_topic", "log_topic", "db_dumps", "rule_changes", "keyword_vocab", "holiday_days")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest sample tables, each stored as a folder of several part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in INPUTS:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", ["clean_change_stream", "clean_log_stream", "cart_add_stream", "comment_fact_stream",
                                  "route_fact_changes", "behavior_log_split_stream", "keyword_window_stream"])
def test_streams_read_folders_of_part_files(spark, folders, name):
    job = getattr(stream_jobs, name)
    one, several = spark_rows(job(spark, data_dir("sf0.001")))[1], spark_rows(job(spark, folders))[1]
    assert one and sum(one.values()) == sum(several.values())


@pytest.mark.parametrize("text", [":5, good", '": 7,', "a\\", '\\": 1}', "{\"x\":2.50}", "\n" * 5000])
def test_number_quoting_leaves_strings_alone(spark, text):
    payload = json.dumps({"ts": 12, "data": {"t": text, "price": 1, "u": text}}).replace('"price": 1', '"price": 12.50')
    quoted = spark.createDataFrame([(payload,)], "p string").select(quote_member_numbers("p")).first()[0]
    assert json.loads(quoted) == {"ts": 12, "data": {"t": text, "price": "12.50", "u": text}}


def test_comment_that_looks_like_a_number_stays_in_the_feed(spark):
    at = epoch("2026-03-31 10:00:00")
    feed = topic(spark, [change("comment_info", "insert", at, {"id": 1, "comment_txt": ":5, good"})])
    assert changes.clean_changes(feed).first()["data"]["comment_txt"] == ":5, good"


def test_tokens_do_not_depend_on_the_size_of_the_vocabulary(spark):
    text = "々手机〇𠮷 abc１2手机壳"  # rare Han characters, a full-width digit
    rows = spark.createDataFrame([(text,)], "t string")
    words = ["手机壳", "手机"]
    by_pattern = rows.select(keywords.tokens_regex(F.col("t"), words)).first()[0]
    assert by_pattern == rows.select(keywords.tokens_udf(spark, words)("t")).first()[0]
    assert by_pattern == ["々", "手机", "〇", "𠮷", "abc", "2", "手机壳"]


def test_payment_takes_a_revised_line_once(spark, scratch):
    """A made-up line is sent with 10.00, then again with 12.00, and paid a minute later."""
    at = epoch("2026-03-31 10:00:00")
    line = {"id": 1, "order_id": 5, "sku_id": 3, "sku_num": 1}
    feed = [change("order_info", "insert", at, {"id": 5, "user_id": 2, "province_id": 9}),
            *[change("order_detail", "insert", at + i, line | {"split_total_amount": amount}) for i, amount in enumerate((10.00, 12.00))],
            change("payment_info", "update", at + 60, {"id": 7, "order_id": 5, "payment_type": "1101", "payment_status": "1602"},
                   {"payment_status": "1601"})]
    topic(spark, feed).write.parquet(f"{scratch}/db_topic.parquet")
    spark.createDataFrame([], "source_table string, dt string, line string").write.parquet(f"{scratch}/db_dumps.parquet")
    got = stream_jobs.payment_success_stream(spark, scratch).collect()
    assert [(r.order_detail_id, str(r.split_payment_amount)) for r in got] == [("1", "12.00")]


def test_malformed_dump_lines_are_stored(spark, scratch):
    dumps = spark.createDataFrame([("promotion_refer", "2026-03-31", "1\tname\t\t"), ("promotion_refer", "2026-03-31", "2\tstray\ttab\t\t")],
                                  "source_table string, dt string, line string")
    dumps.write.parquet(f"{scratch}/db_dumps.parquet")
    rows = jobs.read_snapshot(spark, scratch, "promotion_refer", quarantine_dir=f"{scratch}/bad")
    assert [r.id for r in rows.collect()] == ["1"]
    assert [r.line for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["2\tstray\ttab\t\t"]


def test_log_and_change_scans_keep_only_their_day(spark, scratch):
    """Made-up records on both sides of midnight in local time."""
    late, early = "2026-03-30 23:59:59", "2026-03-31 00:00:00"
    topic(spark, [log_record("A", epoch(late) * 1000), log_record("B", epoch(early) * 1000)]).write.parquet(f"{scratch}/log_topic.parquet")
    topic(spark, [change("cart_info", "insert", epoch(t), {"id": i, "sku_num": 1}) for i, t in enumerate((late, early))]).write.parquet(
        f"{scratch}/db_topic.parquet")
    assert [r.common.mid for r in jobs.read_log(spark, scratch).collect()] == ["B"]
    assert jobs.read_changes(spark, scratch).count() == 1

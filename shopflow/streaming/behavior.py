"""Real-time handling of the behaviour log: cleaning, new-visitor repair and
splitting each record into errors, app starts, impressions, actions and pages.

The new-visitor flag sent by the app is unreliable. A device's first day is
kept as state that never expires: the first record of a device decides it
(its own day when flagged new, the day before otherwise), and afterwards a
record is new only when it is flagged new on that first day. The state is a
table keyed by device (mid); a micro-batch joins its records to it and adds
the devices seen for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.behaviorlog import is_blank, parse_log

COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc"]
DEVICE_STATE_SCHEMA = "mid string, first_day string"

#: Parts into which each device's records are dealt to look up its state.
DEVICE_PARTS = 32


def clean_log(log_topic: DataFrame) -> DataFrame:
    """Records holding a page or start section, a non-blank device id and a numeric ts.

    Stateless. Both page and start records must pass both checks; repeated
    deliveries stay. Columns: msg_offset, payload and the parsed sections.
    """
    return parse_log(log_topic).filter(
        (F.col("page").isNotNull() | F.col("start").isNotNull())
        & ~is_blank(F.col("common.mid")) & F.col("ts").isNotNull())


def device_first_days(records: DataFrame) -> DataFrame:
    """Per device, the first day decided by its earliest record (by ts, then msg_offset).

    `min_by` is a partial aggregate, so a device sending a large share of all
    records is reduced map-side rather than in one task.
    """
    first = records.groupBy(F.col("common.mid").alias("mid")).agg(
        F.min_by(F.struct(F.col("common.is_new").alias("flag"), F.col("dt")), F.struct("ts", "msg_offset")).alias("f"))
    day = F.when(F.col("f.flag") == "1", F.col("f.dt")).otherwise(F.date_sub(F.to_date("f.dt"), 1).cast("string"))
    return first.select("mid", day.alias("first_day"))


def repair_new_visitor(records: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair `common.is_new` of cleaned records.

    `known` is the device state (mid, first_day) of earlier batches; returns
    (repaired records, state of the devices that are new). Columns of the
    records are kept, with `is_new_raw` added and `common.is_new` replaced.

    A device is reduced to one row before its state is looked up, so records
    meet a table of their own batch's devices only. That table is repeated for
    each of `DEVICE_PARTS` parts of a device's records, so that a shared device with a large share
    of all records fills no task.
    """
    new = state = device_first_days(records)
    if known is not None:
        seen = known.join(state.select("mid"), "mid", "left_semi")
        new = state.join(seen, "mid", "left_anti")
        state = seen.unionByName(new)
    state = state.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(DEVICE_PARTS - 1))))
    part = F.pmod(F.xxhash64(records["msg_offset"]), F.lit(DEVICE_PARTS)).cast("int")
    joined = records.join(state, (records["common.mid"] == state["mid"]) & (part == state["part"]), "left")
    raw = F.col("common.is_new")
    fixed = F.when(raw == "1", F.when(F.col("dt") == F.col("first_day"), F.lit("1")).otherwise(F.lit("0"))).otherwise(raw)
    common = F.struct(*[(fixed if f == "is_new" else F.col(f"common.{f}")).alias(f) for f in COMMON_FIELDS])
    out = joined.withColumn("is_new_raw", raw).withColumn("common", common).drop("mid", "first_day", "part")
    return out, new


def repaired_flags(repaired: DataFrame) -> DataFrame:
    return repaired.select("msg_offset", F.col("common.mid").alias("mid"), "ts", "is_new_raw",
                           F.col("common.is_new").alias("is_new"))


def _has_err(df: DataFrame):
    return F.col("err").isNotNull() & (F.col("err.error_code").isNotNull() | F.col("err.msg").isNotNull())


def split_errors(repaired: DataFrame) -> DataFrame:
    """Each record's error with its device, session, page and time context."""
    return repaired.filter(_has_err(repaired)).select(
        "msg_offset", "common", F.col("page.page_id").alias("page_id"), F.col("err.error_code").alias("error_code"),
        F.col("err.msg").alias("msg"), "ts")


def split_starts(repaired: DataFrame) -> DataFrame:
    """App-start records (a record with both start and page counts here only)."""
    return repaired.filter(F.col("start").isNotNull()).select(
        "msg_offset", "common", "start.entry", "start.first_open", "start.loading_time", "start.open_ad_id",
        "start.open_ad_ms", "start.open_ad_skip_ms", "ts")


def _page_records(repaired: DataFrame) -> DataFrame:
    return repaired.filter(F.col("page").isNotNull() & F.col("start").isNull())


def split_displays(repaired: DataFrame) -> DataFrame:
    """One row per impression of a page record, in array order."""
    return _page_records(repaired).select(
        "msg_offset", F.posexplode("displays").alias("display_index", "d"), "common", "page", "ts").select(
        "msg_offset", F.col("display_index").cast("int"), "common", "page", "d.display_type", "d.item",
        "d.item_type", "d.pos_id", "d.pos_seq", "ts")


def split_actions(repaired: DataFrame) -> DataFrame:
    """One row per action of a page record, with the page's ts and the action's own ts."""
    return _page_records(repaired).select(
        "msg_offset", F.posexplode("actions").alias("action_index", "a"), "common", "page", "ts").select(
        "msg_offset", F.col("action_index").cast("int"), "common", "page", "a.action_id", "a.item", "a.item_type",
        "ts", F.col("a.ts").alias("action_ts"))


def split_pages(repaired: DataFrame) -> DataFrame:
    """Page records without err, displays and actions."""
    return _page_records(repaired).select("msg_offset", "common", "page", "ts")


def split_log(repaired: DataFrame) -> dict[str, DataFrame]:
    """The five outputs of one repaired batch of records."""
    return {"error": split_errors(repaired), "start": split_starts(repaired), "display": split_displays(repaired),
            "action": split_actions(repaired), "page": split_pages(repaired)}


def log_batch_writer(spark: SparkSession, out_path: str):
    """foreachBatch function of the whole log job.

    Cleans the micro-batch, repairs flags against the stored device state,
    writes the five outputs and the state of new devices under `batch=<id>` folders. A
    retried batch whose outputs are complete is skipped, so restarts neither
    lose nor repeat rows.
    """
    from shopflow.sources.storage import list_dirs, path_exists

    names = ["error", "start", "display", "action", "page", "state"]

    def done(bid):
        return all(path_exists(spark, f"{out_path}/{n}/batch={bid}/_SUCCESS") for n in names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if done(batch_id):
            return
        prior = sorted(int(d.split("=")[1]) for d in list_dirs(spark, f"{out_path}/state")
                       if d.startswith("batch=") and int(d.split("=")[1]) < batch_id and done(int(d.split("=")[1])))
        known = (spark.read.schema(DEVICE_STATE_SCHEMA).parquet(*[f"{out_path}/state/batch={b}" for b in prior])
                 if prior else None)
        from shopflow.tables import spread

        records = clean_log(spread(batch)).persist()
        repaired, new_devices = repair_new_visitor(records, known)
        repaired = repaired.persist()
        for name, df in split_log(repaired).items():
            df.write.mode("overwrite").parquet(f"{out_path}/{name}/batch={batch_id}")
        new_devices.write.mode("overwrite").parquet(f"{out_path}/state/batch={batch_id}")
        repaired.unpersist()
        records.unpersist()

    return handle


def read_log_output(spark: SparkSession, out_path: str, name: str) -> DataFrame:
    """All complete micro-batches of one output of the log job."""
    from shopflow.sources.storage import list_dirs, path_exists

    dirs = [f"{out_path}/{name}/{d}" for d in list_dirs(spark, f"{out_path}/{name}")
            if path_exists(spark, f"{out_path}/{name}/{d}/_SUCCESS")]
    return spark.read.parquet(*dirs)

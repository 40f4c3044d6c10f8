"""The dimension store on files: current cells of every dimension row, kept up by micro-batches.

A micro-batch adds a folder with what it changed, reduced to the last write per
cell and the last delete per row. It neither reads nor rewrites the rest of
the store. Readers merge these folders with the compacted part, which is
sorted by key, so that a lookup skips the files and row groups that can't
hold its keys. `compact_store` folds the added folders in, as often as suits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.storage import list_dirs, path_exists
from shopflow.streaming.changes import (
    CELL_SCHEMA, clean_changes, merge_store, route_dimension_changes, rule_timeline, store_events, table_epochs)
from shopflow.tables import spread

EPOCH_SCHEMA = "sink_table string, epoch_ms bigint"


def _joined(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Cells and deletes as one table: a delete has no column_name."""
    return cells.unionByName(deletes, allowMissingColumns=True)


def store_batch_writer(spark: SparkSession, path: str, load_rules: Callable[[], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that adds each micro-batch's changes to the store.

    Rules are read anew for every micro-batch. A retried batch replaces its own folder.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        rules = load_rules().persist()
        epochs = table_epochs(rules)
        cells, deletes = store_events(route_dimension_changes(clean_changes(spread(batch)), rule_timeline(rules)))
        _joined(*merge_store(cells, deletes, epochs)).write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
        epochs.write.mode("overwrite").parquet(f"{path}/epochs/batch={batch_id}")  # last: it marks the batch as complete
        rules.unpersist()

    return add


def _complete(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders `<path>/<prefix>=<number>` that are written in full."""
    return sorted(int(d.split("=")[1]) for d in list_dirs(spark, path)
                  if d.startswith(f"{prefix}=") and path_exists(spark, f"{path}/{d}/_SUCCESS"))


def _merged(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int]:
    """Current cells and last deletes, and the last batch that they include (-1 without any)."""
    batches, bases = _complete(spark, f"{path}/epochs", "batch"), _complete(spark, f"{path}/compacted", "through")
    folders = [f"{path}/compacted/through={bases[-1]}"] if bases else []
    folders += [f"{path}/changes/batch={b}" for b in batches if not bases or b > bases[-1]]
    last = batches[-1] if batches else -1
    read = spark.read.schema(CELL_SCHEMA)
    rows = read.parquet(*folders) if folders else spark.createDataFrame([], CELL_SCHEMA)
    epochs = (spark.read.schema(EPOCH_SCHEMA).parquet(f"{path}/epochs/batch={last}") if batches
              else spark.createDataFrame([], EPOCH_SCHEMA))
    deletes = rows.filter("column_name IS NULL").select("sink_table", "row_key", "ts", "msg_offset")
    return *merge_store(rows.filter("column_name IS NOT NULL"), deletes, epochs), last


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All current cells: sink_table, row_key, column_name, value. Filters on the first two reach the files."""
    return _merged(spark, path)[0].select("sink_table", "row_key", "column_name", "value")


def compact_store(spark: SparkSession, path: str) -> None:
    """Fold what micro-batches added into one part sorted by key. Older parts stay for running readers."""
    cells, deletes, last = _merged(spark, path)
    if last >= 0 and last not in _complete(spark, f"{path}/compacted", "through"):
        (_joined(cells, deletes).repartitionByRange("sink_table", "row_key").sortWithinPartitions("sink_table", "row_key", "column_name")
         .write.mode("overwrite").parquet(f"{path}/compacted/through={last}"))

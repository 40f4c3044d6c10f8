"""Token ids of a corpus in seekable compressed files, and reading them back.

Documents are written in ascending doc_id order. Each task writes one file;
an index table says where each document lies. Files of lost or repeated tasks
are not in the index, so readers never see them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import stored
from shopflow.llm.seekable import SeekableReader, SeekableWriter
from shopflow.llm.unit_ids import unit_ids

TOKEN_BYTES = 4
FRAME_TOKENS = 1 << 16
INDEX = "part long, file string, doc_id long, place long, n_tokens long"
#: Bytes of ids that a reading task hands over at once.
BATCH_BYTES = 1 << 24


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode every whole text, write the files and return their index.

    Args:
        folder: shared by the cluster; a path or address that pyarrow can write to.
        tokenizer_json: content of a `tokenizers` JSON file.
        end_id: appended to each document.

    Index: doc_id, start (ids of all documents before it), n_tokens (with the
    end id), and file, part, place (ids before it in its file). A missing text
    is empty and gives the end id alone. Rows without a doc_id come first;
    rows that repeat a doc_id are written one after the other. An empty table
    gives an empty index. Other columns are not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, place = unit_ids(tokenizer_json), None, 0
        part, store, root = TaskContext.get().partitionId(), *fs.FileSystem.from_uri(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None:
                store.create_dir(root, recursive=True)
                writer = SeekableWriter(store.open_output_stream(f"{root}/{name}", compression=None), FRAME_TOKENS * TOKEN_BYTES)
            sizes = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "") + end
                writer.write(ids)
                sizes.append(len(ids) // TOKEN_BYTES)
            places = place + np.cumsum([0, *sizes[:-1]]) if sizes else np.zeros(0, np.int64)
            place += sum(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(sizes), pa.int64()), pa.array([name] * len(sizes), pa.string()), batch.column("doc_id"),
                pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], names=["part", "file", "doc_id", "place", "n_tokens"])
        encoder.clear()
        if writer:
            writer.finish()
            writer.file.close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    index = stored(ordered.mapInArrow(write, INDEX), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = (index.groupBy("part").agg(F.sum("n_tokens").alias("in_file"))
             .select("part", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before")))
    return index.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "file", "part", "place")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents of an index, or of any part of it, from their files.

    Adds `ids`: little-endian unsigned 32-bit integers. Only the frames that
    hold requested documents are decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, reader = None, None
        for batch in batches:
            files, places, sizes = (batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))
            done, held, ids = 0, 0, []
            for i, (file, place, size) in enumerate(zip(files, places, sizes, strict=True), 1):
                if file != opened:
                    if reader:
                        reader.file.close()
                    opened, reader = file, SeekableReader(store.open_input_file(f"{root}/{file}"))
                ids.append(reader.read(place * TOKEN_BYTES, size * TOKEN_BYTES))
                held += len(ids[-1])
                if held >= BATCH_BYTES or i == len(files):
                    part = batch.slice(done, i - done)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                     names=[*part.schema.names, "ids"])
                    done, held, ids = i, 0, []
        if reader:
            reader.file.close()

    wanted = index.select("doc_id", "start", "n_tokens", "file", "place")
    return wanted.sortWithinPartitions("file", "place").mapInArrow(
        read, "doc_id long, start long, n_tokens long, file string, place long, ids binary")

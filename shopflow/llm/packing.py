"""Packing documents into training sequences of a fixed length, with little left empty.

Every bin takes the longest piece that is left and, of the other lengths, the
combination that fills the bin best (minimum bin slack). Which sums the
available lengths can reach is found by shifting a bitset. Pieces of equal
length are alike, so the plan is made from the number of pieces per length
alone: a table of at most as many rows as a sequence has tokens, however
large the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import stored
from shopflow.llm.unit_ids import unit_ids

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part long, place_in_part long")
TOKEN_BYTES = 4


class Slot(NamedTuple):
    """Room for the pieces of one length with numbers from `first` on: `copies` in each of the bins from `bin` on."""

    length: int
    first: int
    bin: int
    copies: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Of the available lengths, the combination with the largest sum up to `room`, as length -> copies."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            further = (reach | reach << length) & mask
            if further == reach:
                break
            steps.append((length, reach))
            reach = further
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + 1
            at -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Bins for all pieces, given the number of pieces per length.

    A combination serves as many bins as the pieces suffice for, so the
    number of steps depends on the capacity, not on the number of pieces.
    """
    left, used, slots, bins = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // c for n, c in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            slots.append(Slot(length, used[length], bins, copies, offset))
            offset += length * copies
            used[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        bins += times
    return slots


def cut_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode documents and cut those longer than a sequence; one stored row per piece."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = unit_ids(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), capacity * TOKEN_BYTES)):
                    own = ids[at:at + capacity * TOKEN_BYTES]
                    length = len(own) // TOKEN_BYTES
                    rows.append((doc_id, piece, at // TOKEN_BYTES, length, zlib.crc32(own), part, int(seen[length])))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place_in_part"])
        encoder.clear()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(cut, PIECES), "pieces")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Place all documents in sequences of at most `capacity` tokens; one row per piece.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32, sequence_id and offset (its place in the sequence;
    sequences have no gaps). Only documents longer than a sequence are cut.

    A missing text is empty and gives the end id alone. Repeated rows and rows
    without a doc_id are packed like any other; an empty table gives an empty
    result. Other columns are not read.
    """
    pieces = cut_pieces(docs, tokenizer_json, end_id, capacity)
    per_part = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    slots = sorted(plan_bins(counts, capacity)) or [Slot(0, 0, 0, 1, 0)]
    lengths, firsts, bins, copies, offsets = (np.array(c, np.int64) for c in zip(*slots, strict=True))
    starts = {n: int(np.searchsorted(lengths, n)) for n in counts}
    ends = {n: int(np.searchsorted(lengths, n, "right")) for n in counts}

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        slot = np.zeros(len(length), np.int64)
        for n in np.unique(length).tolist():
            mine = length == n
            slot[mine] = starts[n] + np.searchsorted(firsts[starts[n]:ends[n]], number[mine], "right") - 1
        nth, within = np.divmod(number - firsts[slot], copies[slot])
        return pa.StructArray.from_arrays([pa.array(bins[slot] + nth), pa.array(offsets[slot] + within * length)],
                                          names=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    numbered = pieces.join(per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                           ["length", "part"])
    return (numbered.withColumn("placed", place("length", F.col("before") + F.col("place_in_part")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "placed.sequence_id", "placed.offset"))

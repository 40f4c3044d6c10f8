"""Cutting passages that occur earlier in the corpus.

A passage is a window of `WINDOW` consecutive words. Finding the repeated ones
takes three steps, none of which brings the texts together:

1. Every text is cut into fixed blocks that don't overlap, and probed at every
   word with a rolling window of a block's length. Any repeated passage holds
   a whole block of the text it repeats, wherever it begins. Block hashes
   that more than one place matches are the anchors.
2. Passages around an anchor are compared by a hash of all their words. The
   earliest place of each stays, all others are repeats.
3. Overlapping repeats join into the longest repeated stretch, which is cut.

Hashes travel packed: sorted, as columns of bytes, and compressed. What occurs
often in one part of the corpus is reduced there to its first place, so that
a passage found in a third of all documents fills no task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import as_bytes, free_name, stored, text_or_empty
from shopflow.llm.words import window_hashes, word_hashes

WINDOW = 20
#: A window of 20 words holds a whole block of 10, wherever the blocks begin.
BLOCK = 10
#: Bits of the filter that carries the anchors to all tasks: 32 MB, whatever the corpus holds. A fuller filter lets
#: more passages through to the comparison and changes no result.
FILTER_BITS = 1 << 28
#: Lower bits of a hash that the search for anchors leaves out.
UNUSED_BITS = np.uint64(22)
#: Words whose hashes a task holds at once.
CHUNK_WORDS = 1 << 19
#: Bytes of text per bucket of hashes.
BUCKET_BYTES = 1 << 24

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def pack(values: np.ndarray) -> bytes:
    """Compress numbers: bytes of equal weight are stored together."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper 32 bits: sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of all `size`-word windows with their doc_ids and places, some million at a time."""
    hashes, ids, lengths, held = [], [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = np.array(lengths, np.int64)
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.concatenate(hashes), np.repeat(np.array(ids, np.int64), n), places.astype(np.int32)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), strict=True):
            own = window_hashes(word_hashes(text.split()), size)
            if not len(own):
                continue
            hashes.append(own)
            ids.append(doc_id)
            lengths.append(len(own))
            held += len(own)
            if held >= CHUNK_WORDS:
                yield joined()
                hashes, ids, lengths, held = [], [], [], 0
    if held:
        yield joined()


def _slices(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Bucket and range of sorted hashes."""
    found = _bucket_of(hashes, buckets)
    cuts = np.flatnonzero(np.diff(found)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(found)], strict=True):
        if end > start:
            yield int(found[start]), slice(start, end)


def _anchor_filter(texts: DataFrame, buckets: int) -> np.ndarray:
    """Bitmap of the rolling hashes that match a block and occur at two places or more."""
    bits = FILTER_BITS // buckets // 8 * 8

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _, places in _chunks(batches, BLOCK):
            order = np.argsort(hashes)
            hashes, is_block = hashes[order], places[order] % BLOCK == 0
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            several = np.diff(first, append=len(hashes)) > 1
            marks = np.logical_or.reduceat(is_block, first) + 2 * several.astype(np.uint8)
            hashes = hashes[first]
            rows = [(b, pack_sorted(hashes[s] >> UNUSED_BITS), pack(marks[s].astype(np.uint8)))
                    for b, s in _slices(hashes, buckets)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["bucket", "hashes", "marks"])

    def anchors(group: pa.Table) -> pa.Table:
        hashes = np.concatenate([unpack_sorted(h) for h in group.column("hashes").to_pylist()])
        marks = np.concatenate([unpack(m, np.uint8) for m in group.column("marks").to_pylist()])
        order = np.argsort(hashes, kind="stable")
        hashes, marks = hashes[order], marks[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        marked = np.bitwise_or.reduceat(marks, first)
        chosen = (marked & 1 > 0) & ((marked & 2 > 0) | (np.diff(first, append=len(hashes)) > 1))
        own, at = np.zeros(bits // 8, np.uint8), hashes[first[chosen]] % np.uint64(bits)
        np.bitwise_or.at(own, (at >> np.uint64(3)).astype(np.int64), _bit(at))
        return pa.table({"bucket": group.column("bucket")[:1], "bits": pa.array([zstandard.compress(own.tobytes(), 1)])})

    found = (texts.mapInArrow(probe, "bucket long, hashes binary, marks binary")
             .groupBy("bucket").applyInArrow(anchors, "bucket long, bits binary"))
    bitmap = np.zeros((buckets, bits // 8), np.uint8)
    for row in found.collect():  # FILTER_BITS at most
        bitmap[row["bucket"]] = np.frombuffer(zstandard.decompress(row["bits"]), np.uint8)
    return bitmap


def _bit(at: np.ndarray) -> np.ndarray:
    """The bit of a position within its byte."""
    return np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)


def _near_anchor(bitmap: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For every WINDOW-word window of a text, whether it holds an anchor."""
    hashes = window_hashes(words, BLOCK)
    at = (hashes >> UNUSED_BITS) % np.uint64(bitmap.shape[1] * 8)
    hit = bitmap[_bucket_of(hashes, len(bitmap)), (at >> np.uint64(3)).astype(np.int64)] & _bit(at) > 0
    before = np.concatenate([[0], np.cumsum(hit)])
    span = WINDOW - BLOCK + 1
    return before[span:] > before[:-span]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """The windows that also start earlier: (doc_id, starts), one row per document that has any.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    """
    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    shared = docs.sparkSession.sparkContext.broadcast(_anchor_filter(texts, buckets))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _marked_chunks(batches, lambda words: _near_anchor(shared.value, words))
        for chunk, (hashes, ids, places) in enumerate(chunks, TaskContext.get().partitionId() << 32):
            order = np.lexsort((places, ids, hashes))
            hashes, ids, places = hashes[order], ids[order], places[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            known = np.flatnonzero(~first)  # repeats within the chunk need no comparison
            rows = [(b, chunk, False, pack_sorted(hashes[first][s]), pack(ids[first][s]), pack(places[first][s]))
                    for b, s in _slices(hashes[first], buckets)]
            if len(known):
                source = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))[known]
                known = known[(ids[known] != ids[source]) | (places[known] != places[source])]
                known = known[np.lexsort((places[known], ids[known]))]
                rows.append((int(hashes[0] % np.uint64(buckets)), chunk, True, b"", pack(ids[known]), pack(places[known])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             names=["bucket", "chunk", "known", "hashes", "ids", "places"])

    def repeats(group: pa.Table) -> pa.Table:
        """What of each chunk starts later than elsewhere, packed again."""
        rows = group.to_pylist()
        found = [(r["chunk"], r["ids"], r["places"]) for r in rows if r["known"]]
        if new := [r for r in rows if not r["known"]]:
            parts = [(unpack_sorted(r["hashes"]), unpack(r["ids"], np.int64), unpack(r["places"], np.int32)) for r in new]
            hashes, ids, places = (np.concatenate(p) for p in zip(*parts, strict=True))
            row = np.repeat(np.arange(len(new)), [len(p[0]) for p in parts])
            order = np.lexsort((places, ids, hashes))
            first = np.concatenate([[True], np.diff(hashes[order]) > 0])
            source = order[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
            later = np.sort(order[(ids[order] != ids[source]) | (places[order] != places[source])])
            ends = np.searchsorted(row[later], np.arange(len(new) + 1))
            found += [(r["chunk"], pack(ids[later[a:b]]), pack(places[later[a:b]]))
                      for r, a, b in zip(new, ends, ends[1:], strict=False) if b > a]
        return pa.table([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                        names=["chunk", "ids", "places"])

    def by_document(group: pa.Table) -> pa.Table:
        ids = np.concatenate([unpack(v, np.int64) for v in group.column("ids").to_pylist()])
        places = np.concatenate([unpack(v, np.int32) for v in group.column("places").to_pylist()])
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        starts = pa.ListArray.from_arrays(pa.array([*cuts, len(ids)], pa.int32()), pa.array(places, pa.int32()))
        return pa.table({"doc_id": pa.array(ids[cuts], pa.int64()), "starts": starts})

    found = (texts.mapInArrow(candidates, "bucket long, chunk long, known boolean, hashes binary, ids binary, places binary")
             .groupBy("bucket").applyInArrow(repeats, "chunk long, ids binary, places binary")
             .groupBy("chunk").applyInArrow(by_document, "doc_id long, starts array<int>"))
    # One row per document; only rows that repeat a doc_id can lie in several chunks.
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def _marked_chunks(batches: Iterator[pa.RecordBatch],
                   choose: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As _chunks, for the WINDOW-word windows that `choose` marks."""
    parts, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), strict=True):
            words = word_hashes(text.split())
            if len(words) < WINDOW:
                continue
            places = np.flatnonzero(choose(words)).astype(np.int32)
            if len(places):
                parts.append((window_hashes(words, WINDOW)[places], np.full(len(places), doc_id, np.int64), places))
                held += len(places)
            if held >= CHUNK_WORDS:
                yield tuple(np.concatenate(p) for p in zip(*parts, strict=True))
                parts, held = [], 0
    if parts:
        yield tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def cut_words(data: bytes, starts: np.ndarray) -> tuple[bytes, int]:
    """A text without the words that the windows cover, and how many these are. Words take the white space behind them along."""
    words = [m.start() for m in _WORD.finditer(data)]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]])))
    at = [*words, len(data)]
    return b"".join(data[at[a]:at[b]] for a, b in zip(edges[::2], edges[1::2], strict=True)), int(covered.sum())


def cut_repeats(docs: DataFrame) -> DataFrame:
    """All documents, without the words of passages that start earlier in the corpus.

    A word goes if any 20-word window that covers it also starts in a document
    with a smaller doc_id, or earlier in its own. Windows are judged on the
    texts as given, not on what is left of them. Adds `n_words` and
    `n_removed`; existing columns of these names are replaced, others are kept.

    A text that loses nothing is returned as it is. Missing texts have 0 words
    and stay missing. A row without a doc_id has no place in the order: it
    loses nothing and no other row loses anything for it. Rows that repeat a
    doc_id count as one document. An empty table gives an empty result.
    """
    found = stored(repeated_windows(docs), "repeated-windows")
    key, starts, cut = (free_name(docs, c) for c in ("repeats_of", "repeat_starts", "cut_text"))

    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def remove(text: pa.Array, starts: pa.Array) -> pa.Array:
        texts, words, removed = [], [], []
        for data, at in zip(as_bytes(text), starts, strict=True):
            left, n = cut_words(data, at.values.to_numpy()) if at.is_valid else (data, 0)
            texts.append(left)
            words.append(len(data.split()))
            removed.append(n)
        return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()),
                                           pa.array(removed, pa.int64())], names=["text", "n_words", "n_removed"])

    found = found.select(F.col("doc_id").alias(key), F.col("starts").alias(starts))
    return (docs.join(found, F.col("doc_id") == F.col(key), "left")
            .withColumn(cut, remove(text_or_empty().cast("string"), F.col(starts)))
            .withColumn("text", F.when(F.col("text").isNotNull(), F.col(f"{cut}.text")))
            .withColumn("n_words", F.col(f"{cut}.n_words")).withColumn("n_removed", F.col(f"{cut}.n_removed"))
            .drop(key, starts, cut))

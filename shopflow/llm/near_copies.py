"""Grouping documents that share nearly all of their word shingles.

Candidates come from MinHash bands. Before any text is looked at, odd sketches
sort out the pairs that are surely too different: a document's MinHash samples
flip bits of a short bitmap, and the number of bits in which two bitmaps
differ tells how many samples differ, most exactly for similar documents.
What is left is confirmed on the full sets of shingles.

In a band shared by many documents each is first compared with the smallest
one only. That connects nearly all of a large group of copies into one cluster.
Then the sketches of documents that share a band but no cluster are compared,
which joins the clusters that may have links between them. In a cluster all
pairs of different groups are compared. Both are done in blocks of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bloom import keys_filter, with_membership
from shopflow.llm.components import components
from shopflow.llm.frames import as_bytes, stored, text_or_empty
from shopflow.llm.words import window_hashes, word_hashes

#: A pair with similarity 0.8 shares none of the bands once in eight million.
BANDS = 40
ROWS = 5
SKETCH_BITS = 512
#: Documents whose estimate reaches this are alike enough to look for links between their groups.
ALIKE = 0.45
#: Documents per side of a block of comparisons, of texts and of sketches.
BLOCK = 512
SKETCH_BLOCK = 4096
#: Pairs are sorted out when their estimate lies this far below the limit, over five standard errors.
ESTIMATE_MARGIN = 0.2

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)


def shingles(data: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words, A-Z in lower case; a shorter text is one run."""
    words = data.translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(size, len(words))))


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    folded = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        np.minimum(least, (folded[at:at + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit integers."""
    samples = (least.astype(np.uint64) + (np.arange(len(least), dtype=np.uint64) << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    flips = np.bincount((samples >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two documents of this similarity differ on average."""
    differing = 2 * BANDS * ROWS * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS)))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    @F.arrow_udf("struct<n:long,set_key:binary,bands:array<long>,sketch:array<long>>")
    def sign(text: pa.Array) -> pa.Array:
        counts, keys, bands, sketches = [], [], [], []
        for data in as_bytes(text):
            found = shingles(data, size)
            counts.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            least = min_hashes(found) if len(found) else None
            bands.append(None if least is None else band_keys(least))
            sketches.append(None if least is None else odd_sketch(least))
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, longs),
                                           pa.array(sketches, longs)], names=["n", "set_key", "bands", "sketch"])

    return stored(docs.select("doc_id", sign(text_or_empty().cast("string")).alias("s")).select("doc_id", "s.*"), "signatures")


def _differing_bits() -> Column:
    return sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


@lru_cache(maxsize=64)
def _remembered_shingles(data: bytes, size: int) -> np.ndarray:
    return shingles(data, size)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts that may be among the ids, chosen where they are read: no others are sent anywhere."""
    return with_membership(texts, "doc_id", keys_filter(ids, "doc_id"), "wanted").filter("wanted").select("doc_id", "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) those whose full sets of shingles are similar enough."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(as_bytes(a), as_bytes(b), strict=True):
            one, other = shingles(one, size), _remembered_shingles(other, size)
            common = len(np.intersect1d(one, other, assume_unique=True))
            found.append(100 * common >= percent * (len(one) + len(other) - common))
        return pa.array(found, pa.bool_())

    needed = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), texts)
    both = (pairs.join(needed.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(needed.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b"))
    return stored(both.filter(similar("a_text", "b_text")).select("a", "b"), "near-links")


def _blocks_between_groups(clusters: DataFrame, block: int, with_content: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents of clusters with more than one group, dealt out to blocks (cluster, row, col).

    `clusters` has doc_id, cluster and group; `with_content` adds what is
    compared. Each document outside a cluster's largest group (`outside`) meets
    all of the cluster, block by block.
    """
    groups = clusters.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = groups.groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("largest")).filter("n > largest.n")
    sizes = sizes.select("cluster", F.col("largest.group").alias("largest"), F.ceil(F.col("n") / block).alias("blocks"),
                         F.ceil((F.col("n") - F.col("largest.n")) / block).alias("outside_blocks"))
    full = with_content(stored(clusters.join(sizes, "cluster"), "open-clusters"))
    content = [c for c in full.columns if c not in ("largest", "blocks", "outside_blocks", "cluster")]

    def spread(rows: DataFrame, outside: bool) -> DataFrame:
        own, other = ("outside_blocks", "blocks") if outside else ("blocks", "outside_blocks")
        own_block = F.pmod(F.xxhash64("doc_id"), F.col(own)).alias("own")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other")
        placed = rows.select(*content, "cluster", own_block, every)
        ids = ("own", "other") if outside else ("other", "own")
        return placed.select("cluster", F.col(ids[0]).alias("row"), F.col(ids[1]).alias("col"), F.lit(outside).alias("outside"), *content)

    return spread(full.filter("group <> largest"), True).union(spread(full, False))


def _likely_between_clusters(sharing: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that join all clusters with likely links between documents of one band.

    `sharing` has doc_id, cluster (a band) and group (the document's cluster so far).
    """
    most_bits = most_differing_bits(percent / 100 - ESTIMATE_MARGIN)

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        outside = block.column("outside").to_numpy()
        ids, group, n = (block.column(c).to_numpy() for c in ("doc_id", "group", "n"))
        sketches = block.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1).T
        members = np.flatnonzero(~outside)
        theirs, their_group, their_n = np.ascontiguousarray(sketches[:, members]), group[members], n[members]
        pairs = []
        for one in np.flatnonzero(outside).tolist():
            bits = np.bitwise_count(theirs ^ sketches[:, one:one + 1]).sum(axis=0, dtype=np.uint16)
            likely = np.flatnonzero((bits <= most_bits) & (their_group != group[one]))
            likely = likely[100 * np.minimum(their_n[likely], n[one]) >= percent * np.maximum(their_n[likely], n[one])]
            _, first = np.unique(their_group[likely], return_index=True)
            pairs += [(int(ids[one]), int(b)) for b in ids[members[likely[first]]]]
        return pa.table([pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

    blocks = _blocks_between_groups(sharing, SKETCH_BLOCK, lambda rows: rows.join(signed.select("doc_id", "n", "sketch"), "doc_id"))
    return stored(blocks.groupBy("cluster", "row", "col").applyInArrow(compare, "a long, b long").distinct(), "likely-pairs")


def _links_between_groups(clusters: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of one cluster that are in different groups.

    `clusters` has doc_id, cluster and group. A document finds one link at
    most to a group in a block.
    """

    def compare(block: pa.Table) -> pa.Table:
        outside = block.column("outside").to_numpy()
        ids, group = block.column("doc_id").to_numpy(), block.column("group").to_numpy()
        sets = [shingles(data, size) for data in as_bytes(block.column("text").combine_chunks())]
        members = np.flatnonzero(~outside)
        links = []
        if len(members):
            lengths = np.array([len(sets[m]) for m in members])
            known, where = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
            starts = np.cumsum(lengths) - lengths
            for one in np.flatnonzero(outside).tolist():
                mine = np.isin(known, sets[one], assume_unique=True)
                common = np.add.reduceat(mine[where].astype(np.int64), starts)
                linked = 100 * common >= percent * (lengths + len(sets[one]) - common)
                linked &= group[members] != group[one]
                _, first = np.unique(group[members[linked]], return_index=True)
                links += [(int(ids[one]), int(b)) for b in ids[members[linked][first]]]
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    blocks = _blocks_between_groups(clusters, BLOCK, lambda rows: rows.join(_texts_of(rows.select("doc_id"), texts), "doc_id"))
    return stored(blocks.groupBy("cluster", "row", "col").applyInArrow(compare, "a long, b long"), "group-links")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the common shingles of `size` words are at least
    `percent` (80 or more) of all their distinct shingles. `component_id` is the
    smallest doc_id that links lead to, and that document is `kept`.

    A text with fewer words than a shingle is one shingle; a missing text, or
    one without words, has none and is linked with nothing. Rows that repeat a
    doc_id count as one document, of which each row is returned. A row without
    a doc_id is linked with nothing, has no component_id and is kept. An empty
    table gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("string").alias("text"))
    signed = _signatures(texts, size)

    # Equal sets are one class, which its smallest document stands for.
    classes = stored(signed.filter("n > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "classes")
    distinct = signed.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = stored(bands.join(hubs, "band"), "shared-bands")
    pairs = shared.select(F.col("doc_id").alias("a"), "b").filter("a <> b").distinct()
    for side in "ab":
        pairs = pairs.join(distinct.select(F.col("doc_id").alias(side), F.col("n").alias(f"{side}_n"),
                                           F.col("sketch").alias(f"{side}_sketch")), side)
    alike = stored(pairs.withColumn("bits", _differing_bits()).filter(F.col("bits") <= most_differing_bits(ALIKE))
                   .select("a", "b", "a_n", "b_n", "bits"), "alike-pairs")
    close = alike.filter((100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
                         & (F.col("bits") <= most_differing_bits(percent / 100 - ESTIMATE_MARGIN)))
    links = _confirmed(close.select("a", "b"), texts, size, percent)
    grouped = components(links)

    clustered = components(alike.select("a", "b"))
    # Two documents that share a band have been compared: one of them is the smallest.
    sharing = (shared.filter("members > 2").join(clustered, F.col("doc_id") == F.col("node"), "left")
               .select("doc_id", F.col("band").alias("cluster"), F.coalesce("component", "doc_id").alias("group")))
    likely = _likely_between_clusters(sharing, distinct, percent)
    if not likely.isEmpty():
        clustered = components(alike.select("a", "b").unionByName(likely))
    clusters = (clustered.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                .join(grouped, F.col("doc_id") == F.col("node"), "left")
                .select("doc_id", "cluster", F.coalesce("component", "doc_id").alias("group")))
    more = _links_between_groups(clusters, texts, size, percent)
    if not more.isEmpty():
        grouped = components(links.unionByName(more))

    of_class = (classes.join(grouped, F.col("doc_id") == F.col("node"), "left")
                .select("set_key", F.coalesce("component", "doc_id").alias("component")))
    found = signed.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key")).join(of_class, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))

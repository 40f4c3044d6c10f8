"""Finding documents whose texts are equal up to white space.

Two passes: the first counts Bloom filter bits of every text's hash, the
second probes them. Only rows whose hash may be repeated are shuffled and
grouped; the others are known to be unique and pass straight through. A large
group of copies is counted and marked in parts, so that no task holds it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bloom import bits_for, repeats_filter, with_membership
from shopflow.llm.frames import WORD_BREAK, stored, text_or_empty

#: Parts of a group of equal texts.
PARTS = 64


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space
    (space and the control characters 9 to 13). Of equal texts the one with
    the most characters stays, then the smallest doc_id; `keep_id` names it.

    A missing text counts as an empty one, and all empty texts are equal.
    Rows that repeat a doc_id with the same text share one decision. A missing
    doc_id loses every tie; a group of such rows only has a null `keep_id` and
    keeps them all. An empty table gives an empty result, and other columns
    play no part.
    """
    text = text_or_empty()
    hashed = stored(docs.select(
        "doc_id", F.length(text).alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WORD_BREAK, "").cast("binary"), 256)).alias("sha"),
    ), "text-hashes")
    bits = bits_for(hashed.count())
    probed = with_membership(hashed, "sha", repeats_filter(hashed, "sha", bits), "maybe_repeated", bits)

    part = F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(PARTS)).alias("part")
    maybe = probed.filter("maybe_repeated").select("doc_id", "n_chars", "sha", part)
    parts = maybe.groupBy("sha", "part").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"), F.count(F.lit(1)).alias("rows"))
    groups = parts.groupBy("sha").agg(F.max("best").alias("best"), F.sum("rows").alias("group_size"))
    decided = parts.select("sha", "part").join(groups, "sha")
    grouped = maybe.join(decided, ["sha", "part"]).select("doc_id", (-F.col("best.order")).alias("keep_id"), "group_size", "sha")
    unique = probed.filter("NOT maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    return grouped.unionByName(unique).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))

"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, docs, tables_dir) and works
on all that the step before it kept; all but the last return the columns of
`documents`. Further columns pass through unchanged, whatever their names.
A missing text is judged as an empty one and stays missing, repeated rows share
one fate, rows without a doc_id are never copies, and an empty table gives an
empty result. `run` chains them and stores every step's result, so that a lost
executor costs no more than the step it worked on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.frames import stored
from shopflow.llm.near_copies import near_copies
from shopflow.llm.packing import pack_documents
from shopflow.llm.passages import cut_repeats
from shopflow.llm.quality import score_quality, train
from shopflow.llm.site_lines import drop_boilerplate
from shopflow.llm.unit_ids import read_tokenizer, tokenizer_file
from shopflow.tables import read_table


def _named(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that the steps read, and the others as one, out of the way of what the steps add."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", "source", F.struct(*others).alias("original"))


def _restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` with the changed text, and n_chars counted anew from it."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col(f"original.`{c}`")).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts. It learns from the labels that are not held out."""
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return _restored(score_quality(_apart(docs), model).filter("predicted = 1"), docs)


def remove_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return _restored(drop_boilerplate(_apart(docs)), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group with 80 % common 5-word shingles."""
    dropped = stored(near_copies(docs.select("doc_id", "text")).filter("NOT kept").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*_named(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words and more that occur in an earlier one."""
    return _restored(cut_repeats(_apart(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(docs, read_tokenizer(tokenizer_file("word_bpe_49k.json")), end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_site_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("passage dedup", remove_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

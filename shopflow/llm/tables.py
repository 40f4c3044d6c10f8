"""Results over whole tables of documents: one function (spark, tables_dir) each.

Tokenizer files are found in the folder that TOKENIZER_DIR names, unless
another is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.compression import compression_verdicts
from shopflow.llm.exact_copies import find_copies
from shopflow.llm.frames import WORD_BREAK
from shopflow.llm.near_copies import near_copies
from shopflow.llm.packing import pack_documents
from shopflow.llm.page_text import extract_text
from shopflow.llm.passages import cut_repeats
from shopflow.llm.pieces import decode_pieces, encode_pieces, read_model
from shopflow.llm.quality import held_out, score_quality, train
from shopflow.llm.resharding import reshard
from shopflow.llm.site_lines import drop_boilerplate
from shopflow.llm.token_files import read_token_files, write_token_files
from shopflow.llm.unit_ids import read_tokenizer, tokenizer_file
from shopflow.scratch import new_work_dir
from shopflow.tables import read_table

SHARDS = 40


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that over a tenth of their source's documents contain."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the basic rules and the compression bands for their length."""
    return compression_verdicts(read_table(spark, tables_dir, "documents"))


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return, from the files, each one's place, length and checksum."""
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    folder = new_work_dir(spark, "token-files")
    index = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    tokenizer = read_tokenizer(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, end_id=1)


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them.

    `n_source_bytes` is where the last piece ends in the document: all of its
    bytes, unless the model drops white space at the end.
    """
    model = read_model(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    decoded = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.element_at("bounds", -1).cast("long").alias("n_source_bytes"))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents moved from one shard per group of sources into shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int").alias("shard"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return reshard(docs, "shard", SHARDS).select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that start earlier in the corpus."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WORD_BREAK, " "))
    return cut_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 80 % common word pairs."""
    return near_copies(read_table(spark, tables_dir, "documents"), size=2, percent=80)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

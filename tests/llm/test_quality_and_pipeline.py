"""Quality rules and model on the sample tables' labels, and the stages one after the other."""

import os
import random
import string
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from shopflow.llm.compression import BANDS, compression_verdicts, measured_bands, ratio, repeated_words, within_band
from shopflow.llm.quality import fit, held_out, score_quality, train


def test_repeated_words_equal_brute_force():
    rng = random.Random(9)
    for _ in range(200):
        words = [str(rng.randrange(4)).encode() for _ in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert repeated_words(words) == len(covered)


def test_repetitive_and_encoded_texts_are_rejected(documents):
    rng = random.Random(10)
    prose = " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(900))
    encoded = " ".join("".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(12)) for _ in range(60))  # made-up noise
    listed = " ".join(f"item {i} of the list" for i in range(1500))
    docs = documents(prose, encoded, listed, "too short", None, "", prose + "\n" + listed).withColumn("kept", F.lit(0))
    got = {r.doc_id: r for r in compression_verdicts(docs).collect()}
    assert [got[i].kept for i in range(7)] == [True, False, False, False, False, False, False]
    assert [got[i].base_failed for i in range(6)] == [False, False, False, True, True, True]
    assert (got[3].n_words, got[3].word_chars, got[5].n_words) == (2, 8, 0)
    assert compression_verdicts(docs.limit(0)).count() == 0


def test_symbols_lines_and_characters_are_counted(documents):
    got = compression_verdicts(documents("é #1\né #1\n \n\na|b $")).first()
    assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines) == (6, 10, 4, 1)


def test_model_learns_an_interaction():
    rng = np.random.default_rng(11)
    x = rng.uniform(size=(4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither feature says anything alone
    model = fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_without_both_labels_every_score_is_the_base_rate():
    assert fit(np.zeros((0, 3)), np.zeros(0)).scores(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert len(set(fit(np.eye(3), np.ones(3)).scores(np.eye(3)))) == 1


def test_held_out_labels_are_predicted(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{n}.parquet") for n in ("documents", "labels"))
    model = train(docs, labels)
    judged = score_quality(docs, model).join(labels, "doc_id").filter(held_out()).select("quality", "predicted", "score").toPandas()
    assert len(judged) > 500 and (judged.quality == judged.predicted).mean() > 0.97
    odd = score_quality(docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text")), model).first()
    assert 0 <= odd.score <= 1
    assert score_quality(docs.limit(0), model).count() == 0


def test_stages_keep_the_columns_and_the_good_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0.7 * before < docs.count() <= before
        assert docs.filter(F.length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_leave_other_columns_alone(spark):
    """Odd rows and columns named like those that the steps add; all values are made up."""
    texts = [None, "", "one", "some words " * 30, *[f"menu\nstory {i} " + " ".join(f"w{i * j % 97}" for j in range(60)) for i in range(1, 20)]]
    rows = [(i, t, "s", None if t is None else len(t), 0.5, 7, -1, -2, "n", f"own {i}") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, 5, 0.5, 7, -1, -2, "n", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, score double, predicted int, "
                                       "n_words long, n_removed long, n_dropped_lines string, `a.b` string")
    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, data_dir("sf0.001")).cache()
            assert kept.columns == docs.columns
        assert kept.count() <= table.count() and (kept.count() >= 20) == (table is docs)
        for r in kept.collect():
            assert tuple(r)[4:9] == (0.5, 7, -1, -2, "n") and r["a.b"] == ("own" if r.doc_id is None else f"own {r.doc_id}")
            assert r.text is None or "menu" not in r.text
        assert corpus_pipeline.STAGES[-1][1](spark, kept, "").count() == kept.count()


def test_bands_reject_repetitive_and_encoded_texts_of_every_length():
    """Made-up texts of five words, and random letters as in encoded data; up to 128 bytes the latter look like prose."""
    rng = random.Random(6)
    few = ["".join(rng.choices("etaoinshr", k=7)) for _ in range(5)]
    letters = string.ascii_letters + string.digits + "+/"
    for shorter, band in pairwise(BANDS[:-1]):
        size, least = int(band.max_bytes), int(shorter.max_bytes) + 1
        assert not within_band(size, ratio(" ".join(rng.choices(few, k=size))[:size].encode())), band
        assert within_band(least, ratio("".join(rng.choices(letters, k=least)).encode())) == (band.max_bytes == 128), band


def test_one_repetitive_chunk_rejects_a_long_text(documents):
    """Made-up prose; the bands are measured on it."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 10))) for _ in range(3000)]
    prose = [" ".join(rng.choices(vocabulary, k=3000)) for _ in range(30)]
    few = rng.choices(vocabulary, k=12)
    spoilt = prose[0][:4096] + " ".join(rng.choices(few, k=700)) + prose[0][4096:]
    bands = measured_bands(documents(*prose, *[text[:4096] for text in prose], *[text[:6000] for text in prose]))
    kept = {r.doc_id: r.kept for r in compression_verdicts(documents(*prose, spoilt), bands).collect()}
    assert kept == {i: i < 30 for i in range(31)}

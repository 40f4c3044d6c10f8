"""Line, text, passage and near-copy deduplication against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm.bloom import bits_for, keys_filter, repeats_filter, with_membership
from shopflow.llm.components import components
from shopflow.llm.exact_copies import find_copies
from shopflow.llm.near_copies import BANDS, band_keys, min_hashes, near_copies, shingles
from shopflow.llm.passages import cut_repeats
from shopflow.llm.site_lines import drop_boilerplate


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


# ------------------------------------------------------------------ lines of a site

def test_lines_common_on_their_site_go(spark):
    rows = [(i, f"menu\nstory {i}\n\nmenu\nfooter {i % 3}", "big") for i in range(30)]
    rows += [(100 + i, f"menu\nnote {i}", "small") for i in range(2)] + [(200, "menu", None), (201, None, "big"), (202, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    got = {r.doc_id: r for r in drop_boilerplate(docs, "site", max_share=0.5).collect()}
    assert len(got) == len(rows)
    assert got[4].text == "story 4\n\nfooter 1" and got[4].n_dropped_lines == 2
    assert got[101].text == "menu\nnote 1"  # on too few pages to judge
    assert got[200].text == "menu" and got[201].text is None and got[202].text == "" and got[201].n_dropped_lines == 0


def test_site_lines_equal_brute_force(spark):
    rng = random.Random(4)
    sites = ["large"] * 60 + ["small"] * 4 + ["pair"] * 2
    rows = [(i, "\n".join(rng.choice(["menu", " menu ", "share", f"line {rng.randrange(40)}", ""]) for _ in range(6)), site)
            for i, site in enumerate(sites)]
    pages = {site: [{line.strip(" ") for line in text.split("\n")} for _, text, s in rows if s == site] for site in sites}

    def stays(line, site):
        having = sum(line.strip(" ") in page for page in pages[site])
        return not line.strip(" ") or having < 3 or having <= 0.1 * len(pages[site])

    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: "\n".join(line for line in text.split("\n") if stays(line, site)) for i, text, site in rows}
    assert "menu" not in got[60]


def test_site_lines_keep_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "s", 5, "k")], "doc_id long, text string, source string, site int, boilerplate_keys string")
    got = drop_boilerplate(docs).first()
    assert (got.site, got.boilerplate_keys, got.n_dropped_lines) == (5, "k", 0)
    assert drop_boilerplate(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ Bloom filter and equal texts

def test_filter_finds_every_key_and_few_others(spark):
    keys, others = spark.range(2000).withColumnRenamed("id", "k"), spark.range(10_000, 30_000).withColumnRenamed("id", "k")
    bloom = keys_filter(keys, "k")
    assert with_membership(keys, "k", bloom, "found").filter("NOT found").count() == 0
    assert with_membership(others, "k", bloom, "found").filter("found").count() < 20
    twice = repeats_filter(keys.union(keys.filter("k % 100 = 0")), "k")
    assert 20 <= with_membership(keys, "k", twice, "found").filter("found").count() < 30


def test_equal_texts_share_the_longest_then_first(documents):
    docs = documents("a b", "ab", "a  b", None, "", " \n", "other", (7, "other"), (7, "other"), (None, "alone"))
    got = {(r.doc_id, r.text_sha256): r for r in find_copies(docs).collect()}
    rows = {k[0]: r for k, r in got.items()}
    assert {i: (rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(8)} == {
        0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (5, 3, False), 4: (5, 3, False), 5: (5, 3, True),
        6: (6, 3, True), 7: (6, 3, False)}
    assert rows[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert rows[None].kept and rows[None].keep_id is None
    assert find_copies(docs).count() == 10 and find_copies(docs.limit(0)).count() == 0


def test_equal_texts_equal_brute_force(documents):
    """Half of the made-up rows are copies of one text, with white space of their own."""
    rng = random.Random(5)
    texts = [(i, rng.choice(["", " "]) * rng.randrange(3) + ("same text" if i % 2 else f"text {rng.randrange(300)}")) for i in range(2000)]
    groups = {}
    for doc_id, text in texts:
        groups.setdefault("".join(words(text)), []).append((-len(text), doc_id))
    want = {doc_id: (min(members)[1], len(members)) for members in groups.values() for _, doc_id in members}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in find_copies(documents(*texts)).collect()} == want


def test_filter_grows_with_its_keys():
    assert [bits_for(n) for n in (0, 1 << 15, (1 << 15) + 1, 10**6, 10**12)] == [1 << 20, 1 << 20, 1 << 21, 1 << 25, 1 << 30]


# ------------------------------------------------------------------ passages

def brute_force_cut(texts, size=20):
    seen, left = set(), {}
    for doc_id, text in sorted(texts):
        own = words(text)
        covered = [False] * len(own)
        for i in range(len(own) - size + 1):
            window = tuple(own[i:i + size])
            if window in seen:
                covered[i:i + size] = [True] * size
            seen.add(window)
        left[doc_id] = [w for w, c in zip(own, covered, strict=True) if not c]
    return left


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(1)
    shared = [prose(rng, n) for n in (19, 20, 21, 35, 60)]
    texts = [(i, " \n".join([prose(rng, rng.randrange(40)), rng.choice(shared), prose(rng, rng.randrange(40)), rng.choice(shared)]))
             for i in range(60)]
    texts += [(100, "the " * 90), (101, "the " * 30 + "end"), (102, texts[3][1]), (103, ""), (104, None), (105, "short")]
    rng.shuffle(texts)
    got = {r.doc_id: r for r in cut_repeats(documents(*texts)).collect()}
    want = brute_force_cut(texts)
    assert {i: words(r.text) for i, r in got.items()} == want
    assert all(got[i].n_words == len(words(t)) and got[i].n_removed == len(words(t)) - len(want[i]) for i, t in texts)
    assert got[104].text is None


def test_passages_of_repeated_and_unnamed_rows_stay(documents):
    text = prose(random.Random(2), 50)
    docs = documents((1, text), (1, text), (None, text), (2, text)).withColumn("starts", F.lit(1)).withColumn("n_words", F.lit("x"))
    got = sorted(((r.doc_id or 0, r.n_removed) for r in cut_repeats(docs).collect()))
    assert got == [(0, 0), (1, 0), (1, 0), (2, 50)]
    assert cut_repeats(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ near copies

def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_force_groups(texts, size, percent):
    def run(text):
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        return {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()

    sets, group = {i: run(t) for i, t in texts}, {i: i for i, _ in texts}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_copies_equal_brute_force(documents):
    """Copies with more and more made-up edits, so that some are linked only through others and some not at all."""
    rng = random.Random(3)
    texts = []
    for base in [prose(rng, 150) for _ in range(6)]:
        for edits in (0, 0, 3, 6, 9, 12, 15, 18, 21):
            own = base.split()
            for _ in range(edits):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    texts += [None, "", " ", "one", "One", "one two", "ONE two", "one two three", *[prose(rng, 80) for _ in range(20)]]
    rng.shuffle(texts)
    pairs = list(enumerate(texts))
    for size, percent in ((2, 80), (5, 80), (2, 90)):
        sets, group = brute_force_groups(pairs, size, percent)
        got = {r.doc_id: r for r in near_copies(documents(*pairs), size, percent).collect()}
        assert {i: r.component_id for i, r in got.items()} == group
        assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())


def test_near_copies_are_found_behind_smaller_documents_of_their_bands(documents):
    """For every band of two similar made-up texts, a smaller document shares the band but is like neither."""
    rng = random.Random(4)
    one = [f"w{i}" for i in range(150)]
    other = [*one[:40], "new", *one[41:100], "newer", *one[101:]]
    runs = [" ".join(one[i:i + 5]) for i in range(len(one) - 4)]
    least_at = np.argmin([min_hashes(shingles(run.encode(), 5)) for run in runs], axis=0).reshape(BANDS, -1)

    def keys(text):
        return band_keys(min_hashes(shingles(text.encode(), 5)))

    wanted, texts = keys(" ".join(one)), []
    for band, places in enumerate(least_at.tolist()):
        text = ""
        while not text or keys(text)[band] != wanted[band]:
            text = " ".join(f"{runs[at]} x{rng.randrange(10**6)}" for at in places)
        texts.append(text)
    got = {r.doc_id: r.component_id for r in near_copies(documents(*texts, " ".join(one), " ".join(other))).collect()}
    assert got == {i: i for i in range(BANDS + 1)} | {BANDS + 1: BANDS}


def test_near_copies_of_repeated_and_unnamed_rows(documents):
    docs = documents((4, "a b c"), (4, "a b c"), (None, "a b c"), (9, "a b c")).withColumn("band", F.lit(1))
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_copies(docs, 2).collect())
    assert got == [(0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_copies(docs.limit(0), 2).count() == 0

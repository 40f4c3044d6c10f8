"""Main text of pages, the trie of conversations and periodic word runs, on small made-up inputs."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from shopflow.llm.page_text import align, extract_text, learn_templates, main_text, read_page
from shopflow.llm.turn_trie import Parentheses, prefix_trie
from shopflow.llm.word_runs import collapse_runs, find_runs

# ------------------------------------------------------------------ pages

PAGE = ('<html><head><title>T{i}</title><script>var a = "</p>" ;</script></head><body><header>Site</header><nav><a href="/">Home {i}</a></nav>'
        '<div class="top-story"><h1>Story &amp; more {i}</h1><p>First <b>bold</b>ly {i}.<br>Next<p>Second {i}</div>'
        '<div class="box">Read our terms</div><div class="comments"><p>I like it {i}</p></div><ul><li><a href="/x">Next {i}</a></ul></body>')


def test_article_of_an_unmarked_page():
    assert main_text(PAGE.format(i=1), None) == "Story & more 1 First boldly 1. Next Second 1 Read our terms"
    assert main_text("<div class='no-sidebar'><article><header><h1>A</h1></header>b&nbsp; c<aside>x</aside><!-- d --></article>e</div>", None) == "A b c"


def test_broken_markup_keeps_its_text():
    assert main_text("a < b <p>c <i>d<p title='>'>e</i></div> f <script>x", None) == "a < b c d e f"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 10 + "<p>end", None) == "deep end"
    assert main_text("", None) == "" and main_text("a<p", None) == "a"


def test_what_a_site_repeats_is_its_template(spark):
    rows = [(i, f"https://www.a.example/{i}", PAGE.format(i=i)) for i in range(30)]
    rows += [(100, "https://b.example/1", PAGE.format(i=1)), (101, None, "<p>no site"), (102, "https://www.a.example/x", None), (102, "https://www.a.example/x", None)]
    rows += [(200 + i, "http://copies.example/", "<article><p>Same text</article>") for i in range(12)]
    pages = spark.createDataFrame([(*r, "mine", 7) for r in rows], "page_id long, url string, html string, text string, site int")
    got = defaultdict(list)
    for r in extract_text(pages).collect():
        got[r.page_id].append(r)
    assert sum(map(len, got.values())) == len(rows) and len(got[102]) == 2
    assert got[7][0].text_ == "Story & more 7 First boldly 7. Next Second 7" and (got[7][0].text, got[7][0].site) == ("mine", 7)
    assert got[100][0].text_.endswith("Read our terms")  # one page has nothing to compare with
    assert got[101][0].text_ == "no site" and got[102][0].text_ == ""
    assert got[205][0].text_ == "Same text"
    assert extract_text(pages.limit(0)).count() == 0


def test_a_text_on_some_pages_only_is_no_template(spark):
    pages = [("s", f"<article><h1>Title {i}</h1><p>{'Shared' if i % 3 else 'Own'} line<p>Text {i}</article>") for i in range(30)]
    assert learn_templates(spark.createDataFrame(pages, "site string, html string")).count() == 0


def test_trees_align_in_order():
    page, _ = read_page("<div><h1>a</h1><p>b</p><p>c</p><table><tr><td>d</table></div>")
    other, blocks = read_page("<div><p>b</p><h2>x</h2><table><tr><td>d</td><td>e</td></tr></table></div>")
    pairs = align(page, other)
    assert len(pairs) == 6  # root, div, p, table, tr, td
    assert align(page, page) == {i: i for i in range(7)} and [b.text for b in blocks] == ["b", "x", "d", "e"]


# ------------------------------------------------------------------ conversations

def openings(conversations):
    """All rows of the trie by brute force: {opening: row}."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for n in range(len(turns) + 1):
            members[turns[:n]].append(conv_id)
            if n:
                below[turns[:n - 1]].add(turns[:n])
    leaves, saved, rows = {}, {}, set()
    for turns in sorted(members, key=len, reverse=True):
        words = len(turns[-1][1].split()) if turns else 0
        leaves[turns] = sum(leaves[b] for b in below[turns]) or 1
        saved[turns] = (len(members[turns]) - 1) * words + sum(saved[b] for b in below[turns])
        ends = ",".join(str(c) for c in members[turns] if conversations[c] == turns)
        rows.add((members[turns][0], len(turns), members[turns[:-1]][0] if turns else None, len(members[turns]), len(below[turns]),
                  leaves[turns], saved[turns], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force_over_many_shards(spark):
    rng = random.Random(3)
    conversations = {c: tuple((rng.choice("ua"), "w " * rng.randrange(1, 3)) for _ in range(rng.choice((1, 2, 2, 3, 9)))) for c in range(400)}
    conversations |= {c: (("u", "hello there"),) for c in range(400, 600)}  # one large group of copies
    conversations |= {c: (("u", "hello there"), ("a", "hi")) * 20 for c in range(600, 604)} | {700: (), 701: ()}
    turns = spark.createDataFrame([(c, i, *t, 0) for c, ts in conversations.items() for i, t in enumerate(ts)],
                                  "conv_id long, turn long, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefix_trie(turns, members).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == openings(conversations)


def test_trie_of_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "u", "b"), (1, None, None, None), (1, 2, "u", "b"), (2, None, "", ""), (None, 1, "u", "x")]
    got = {(r.depth, r.conv_id): r for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 4 and got[1, 1].n_convs == 2 and got[3, 1].parent_conv_id == 1 and got[0, 1].n_leaves == 1
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_parentheses_close_where_subtrees_end():
    rng = random.Random(5)
    for n in (1, 2, 40, 3000):
        depths = [0]
        for _ in range(n - 1):
            depths.append(rng.randint(max(1, depths[-1] - rng.randrange(9)), depths[-1] + 1))
        ends = [next((j for j in range(i + 1, n) if depths[j] <= depths[i]), n) for i in range(n)]
        assert Parentheses(np.array(depths)).subtree_ends().tolist() == ends


# ------------------------------------------------------------------ word runs

def slow_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def test_runs_equal_brute_force():
    rng, n_runs = random.Random(1), 0
    for _ in range(3000):
        words = [b"%d" % rng.randrange(rng.choice((1, 2, 3, 8))) for _ in range(rng.randrange(50))]
        period, start = rng.randrange(1, 8), rng.randrange(30)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)] if len(words) > start + period else words[start:]
        assert find_runs(words) == slow_runs(words)
        n_runs += len(find_runs(words))
    assert n_runs > 1000


def test_collapsed_texts(spark, documents, odd_texts):
    got = {r.doc_id: r for r in collapse_runs(documents(*odd_texts, "so " + "a b c " * 4 + "end", "x y " * 3)).collect()}
    n = len(odd_texts)
    assert got[n].collapsed == "so a b c end" and [tuple(r) for r in got[n].runs] == [(1, 12, 3)]
    assert got[n + 1].collapsed == "x y x y x y" and got[n + 1].runs == []  # three periods are too few
    assert got[0].collapsed == got[1].collapsed == got[2].collapsed == "" and got[0].n_words == 0
    assert got[11].collapsed == "word" and [tuple(r) for r in got[11].runs] == [(0, 3000, 1)]
    clash = collapse_runs(documents("a").withColumnRenamed("lang", "runs"))
    assert clash.columns[-2:] == ["runs_", "collapsed"] and collapse_runs(documents("a").limit(0)).count() == 0

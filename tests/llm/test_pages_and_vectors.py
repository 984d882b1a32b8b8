"""URL rules, page texts, suffix arrays and vector search on small made-up inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import page_text, suffixes, url_rules, vector_tree
from eventide.session import ship_library


def test_longest_rule_decides(spark):
    ship_library(spark)
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = {
        "https://A.Example.com/en/1?x=/de/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.net#/es/": ("x.net", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "kept", "old") for url in urls], "url string, extra string, verdict string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls


def test_colliding_digests_never_decide(tmp_path):
    path, same = str(tmp_path / "rules"), lambda text: 7
    url_rules.write_index([("a.com/", "block"), ("b.com/x/", "allow")], path, key=same)
    index = url_rules.RuleIndex(path, key=same)
    assert index.judge(["a.com", "b.com", "c.com"], ["/x/", "/x/1", "/x/"]) == [("a.com/", "block"), ("b.com/x/", "allow"), None]


def test_host_consensus_finds_the_article(spark):
    ship_library(spark)
    body = lambda k, text: (
        f"<body><nav><a href=/>Home</a></nav><div class='post p{k}'><h2>Title &amp; more</h2><p>{text}<br>\n next<p>Last"
        "<div class=comments><p>Reader words that are much longer than the article itself</div></div>"
        "<div class=teaser>Other pages of this host, listed here</div><script>if (a<b) '</p>'</script><footer>(c)</footer>"
    )
    texts = ["Long running text of an article, with many words in it. " * 5] * 3 + ["Short."]
    rows = [(k, "http://h.example/", body(k, t)) for k, t in enumerate(texts)] + [(8, None, None), (9, "x", "plain &lt;text&gt;")]
    got = {r.id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got[3] == "Title & more\nShort. next\nLast"
    assert got[0].startswith("Title & more\nLong running") and got[8] == "" and got[9] == "plain <text>"


def test_wrappers_of_the_content_are_no_furniture():
    story, replies = "<p>The river rose by night and fell again by noon.</p>", "<p>I saw it too from my window.</p>" * 4
    wanted = "The river rose by night and fell again by noon."
    comments = f"<section class='comments'>{replies}</section>"
    pages = [
        f"<body class='right-sidebar'><div>{story}</div>{comments}</body>",
        f"<body><article class='post no-comments'>{story}<article class='comment'>{replies}</article></article>{comments}</body>",
        f"<body><form id='page'><div class='menu'>Home</div><div>{story}</div></form></body>",
        f"<body><p>Skip</p><form><div class='no-sidebar'><div>{story * 9}</div></div></form></body>",
        f"<body><div>{story}</div>{comments}<form>Your name and your reply</form></body>",
    ]
    assert [page_text.read_page(p).text(None) for p in pages] == [wanted, wanted, wanted, "\n".join([wanted] * 9), wanted]


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(150):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 50)), 0)
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())
        shared = suffixes.common_prefixes(text, order, 99)
        for a, b, n in zip(order, order[1:], shared[1:]):
            assert (text[a : a + n] == text[b : b + n]).all() and text[a + n] != text[b + n]


@pytest.mark.parametrize("shelf_size", [100, 8192])
def test_nearest_vectors_have_recall_and_exact_scores(spark, shelf_size):
    ship_library(spark)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 8)) + 3 * rng.standard_normal((12, 8))[rng.integers(0, 12, 1500)]
    vectors[700:1000] = vectors[0]  # a crowd of equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9020, [None] * 8), (9004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_tree.search(table, F.col("vec_id") % 20 == 0, leaf_size=30, shelf_size=shelf_size).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    hits = 0
    for k in range(0, 1500, 20):
        order = np.lexsort((np.arange(1500), -np.round(vectors @ vectors[k], 9)))
        hits += len(set(order[order != k][:20]) & set(found[k]))
        assert len(found[k]) == 20
    assert hits / (75 * 20) >= 0.9
    small = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert vector_tree.search(small, F.col("vec_id") == 0).count() == 2
    assert vector_tree.search(small.where("vec_id > 5"), F.col("vec_id") == 0).count() == 0

"""Web archives, url rules, article extraction and vector search. All rows are made up for the tests."""

import base64
import glob
import gzip
import hashlib
import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import block_labeller
from landfall.llm.block_labeller import HIDDEN_SIZE, INPUTS, Network, article_labels, extract_articles
from landfall.llm.html_blocks import mark_bit, page_blocks
from landfall.llm.queries import URL_RULES, nearest_vectors
from landfall.llm.top_products import SortedLists, top_products
from landfall.llm.url_rules import UrlRule, judge_urls
from landfall.llm.warc import archive_pages

PAGES = [
    (1, "http://a/\r\nx", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (3, "u", None, "x"), (4, "u", "", "x"),
    (9, "u", "z" * 200_000, "x"), (None, "u", "<p>é</p>", "x"), (6, "u", "WARC/1.1\r\n\r\n", "x"),
]


def test_archives_give_back_every_page(spark, workdir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, file string")
    rows = {r.page_id: r for r in archive_pages(pages, folder=f"{workdir}/arc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), None: ("revisit", 2), 3: ("revisit", 4), 4: ("response", None), 9: ("response", None), 6: ("response", None),
    }
    for page_id, _, html, _ in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None or bytes(row.payload) == payload
    for index in glob.glob(f"{workdir}/arc/archive/*.index.jsonl"):
        data = open(index.replace(".index.jsonl", ".warc.gz"), "rb").read()
        for place in map(json.loads, open(index)):
            assert place["id"].encode() in gzip.decompress(data[place["start"] : place["start"] + place["length"]])
    assert {r.record_type for r in archive_pages(pages, smallest_revisit=10_000).collect()} == {"response"}
    assert archive_pages(pages.limit(0)).count() == 0


def judged(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [r for r in rules if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(1)
    hosts = ["com", "Example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "com.net", "", "example.com.", ".com", "example.com:80"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/a?b=/es/', '/es/x', '/fr', '#/en/', '?q'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "a://b://c/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    more = (*URL_RULES, UrlRule("block", "a.www.example.com", "/"), UrlRule("allow", "example.com", "/en/a"))
    for rules in (URL_RULES, more, ()):
        found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
        assert found == {i: judged(u, rules) for i, u in enumerate(urls)}


def test_articles_without_the_rest_of_the_page(spark):
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='ad'>Buy now.</div><article><h1>Head &amp; line</h1><p><b>First  part of\n the text.<br><p>Second &#233; part.</p>"
        "<script>var t='</p>';</script><p>Third part, a little longer than that.</p></article>"
        "<section class='comments'><h3>Comments</h3><p>I like it.</p></section><footer>Imprint</footer></body></html>"
    )
    filler = [(i, "u", html.replace("part", f"word{i} and more"), "x") for i in range(10, 30)]
    pages = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (None, "v", "<nav>", "x"), *filler], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_articles(pages).collect()}
    assert found[1] == "Head & line\nFirst part of the text.\nSecond é part.\nThird part, a little longer than that."
    assert found[2] == found[None] == "" and len(found) == 23


def article_part(tag, line):
    """One element of an article with made-up text, written as authors do."""
    if tag == "dl":
        return "<dl>" + "".join(f"<dt>{line(1, 3)}</dt><dd>{line(4, 15)}</dd>" for _ in range(3)) + "</dl>"
    if tag == "table":
        rows = "".join(f"<tr><td>{line(1, 3)}</td><td>{line(1, 3)}</td></tr>" for _ in range(4))
        return f"<table><caption>{line(2, 6)}</caption><thead><tr><th>{line(1, 2)}</th><th>{line(1, 2)}</th></tr></thead><tbody>{rows}</tbody></table>"
    if tag == "figure":
        return f"<figure><img src=x><figcaption>{line(3, 12)}.</figcaption></figure>"
    if tag in {"ul", "ol"}:
        return f"<{tag}>" + "".join(f"<li>{line(2, 9)}</li>" for _ in range(4)) + f"</{tag}>"
    if tag == "section":
        return f"<section><h3>{line(2, 5)}</h3><p>{line(20, 50)}.</p></section>"
    return f"<{tag}>{line(2, 6) if tag[0] == 'h' else line(15, 60) + '.'}</{tag}>"


def test_every_element_of_an_article_is_kept(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randrange(2, 10))) for _ in range(3000)]

    def line(low, high):
        return " ".join(rng.choices(words, k=rng.randint(low, high)))

    tags = ["h2", "h3", "h4", "h5", "h6", *["p"] * 5, "dl", "table", "figure", "ul", "ol", "blockquote", "address", "section", "pre"]
    rows, expected = [], {}
    for i in range(300):
        article = f"<h1>{line(3, 8)}</h1>" + "".join(article_part(t, line) for t in rng.sample(tags, rng.randint(4, 12)))
        menu = "".join(f"<li><a href=/>{line(1, 2)}</a></li>" for _ in range(5))
        rest = f"<section class=comments><h4>{line(1, 3)}</h4><div><b>{line(1, 2)}</b><p>{line(5, 30)}</p></div></section>" if i % 2 else ""
        rows.append((i, "u", f"<html><body><nav><ul>{menu}</ul></nav><article>{article}</article>{rest}<footer><p>{line(3, 8)}</p></footer></body></html>"))
        expected[i] = [(b.place.tag, b.text) for b in page_blocks(article)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    kept, total = {}, {}
    for row in extract_articles(pages).collect():
        found = row.text.split("\n")
        assert not set(found) - {text for _, text in expected[row.page_id]}
        for tag, text in expected[row.page_id]:
            total[tag] = total.get(tag, 0) + 1
            kept[tag] = kept.get(tag, 0) + (text in found)
    assert len(total) > 15 and all(kept[tag] >= 0.99 * total[tag] for tag in total), (kept, total)


@pytest.mark.parametrize("part", ["<div>x", "<b>x", "<b>x<p>y</p>", "<li>x<ul>", "<div class=a>x<i>y</b>", "<a>x"])
def test_deep_pages_are_read_in_proportion(part):
    """The time for one of many deeply nested elements must not grow with their number."""

    def seconds(times):
        start = time.process_time()
        assert len(page_blocks(part * times)) > 0
        return time.process_time() - start

    seconds(1000)
    assert seconds(50_000) < 100 * max(seconds(2000), 0.01)


def test_a_page_read_in_stretches_gets_the_same_labels(monkeypatch):
    rng = np.random.default_rng(6)
    shapes = (2, INPUTS, 4 * HIDDEN_SIZE), (2, HIDDEN_SIZE, 4 * HIDDEN_SIZE), (2 * HIDDEN_SIZE + 1,)
    net = Network(*(rng.normal(0, 0.5, s).astype(np.float32) for s in shapes))
    pages = [(rng.random((n, INPUTS)) < 0.03).astype(np.float32) for n in (500, 0, 3, 21, 64, 7)]
    whole = article_labels(net, pages)
    assert 50 < whole[0].sum() < 450
    monkeypatch.setattr(block_labeller, "LONGEST", 7)
    assert [found.tolist() for found in article_labels(net, pages)] == [found.tolist() for found in whole]


def test_blocks_of_broken_markup():
    texts = [b.text for b in page_blocks("a<p>b<i>c<p title=it's>d</div>e<ul><li>f<li>g</ul>1 < 2 <!-- x --><textarea>no</textarea><div class='")]
    assert texts == ["a", "bc", "d", "e", "f", "g", "1 < 2"]
    head = "<html><head>\n<title>no</title><meta name=x><template><p>no</p></template><script>no</script>\n"
    for rest in ("<article><p>a</p>b</article>", "<p>a</p>b", "a<p>b", "</head><p>a</p>b", "<body><p>a</p>b"):
        blocks = page_blocks(head + rest)
        assert [b.text for b in blocks] == ["a", "b"] and not any(b.place.marks & mark_bit("head") for b in blocks)


def test_formulas_are_part_of_their_paragraph():
    notes = (
        "<annotation-xml encoding='MathML-Content'><apply><plus/><ci>no</ci></apply><p>no</p></annotation-xml>",
        "<annotation encoding='application/x-tex'>no</annotation>", "<annotation/>", "<annotation>no", "",
    )
    for note in notes:
        formula = f"<math><semantics><mrow><mi>x</mi><mo>+</mo><mn>1</mn></mrow>{note}</semantics></math>"
        if note == "<annotation>no":
            formula = formula.replace("</semantics>", "")
        assert [b.text for b in page_blocks(f"<p>where {formula} is<p>next")] == ["where x+1 is", "next"]
    table = "<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>2</mn></mtd></mtr></mtable></math>"
    assert [b.text for b in page_blocks(f"<p>{table}<p>next")] == ["1 2", "next"]


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-90, 90, 6).astype(float).tolist()) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 960)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (None, rows[0][1])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<double>, score string")
    found = {}
    for r in top_products(vectors, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for i, v in rows:
        if i % 50 == 0:
            best = sorted((-int(np.dot(v, w)), j) for j, w in rows if j != i)[:5]
            assert sorted(found.pop(i)) == [(n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert not found
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_search_leaves_lists_unread_where_few_vectors_stand_out():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.exponential(20, (20_000, 8)) ** 2) * rng.choice([-1, 1], (20_000, 8))
    queries = np.floor(rng.normal(0, 50, (30, 8)))
    for found, query in zip(sorted(SortedLists(np.arange(20_000), vectors).best(np.arange(-30, 0), queries, 5)), queries, strict=True):
        scores = (vectors @ query).astype(int)
        expected = np.lexsort((np.arange(20_000), -scores))[:5]
        assert found.ids.tolist() == expected.tolist() and found.scores.tolist() == scores[expected].tolist()
        assert found.depth <= 20_000 / 2


def test_large_values_have_exact_scores(spark):
    rows = [(0, [2.0**33, 1.0]), (1, [2.0**29, 3.0]), (2, [2.0**29, 1.0]), (3, [2.0**62, 0.0]), (4, [-(2.0**62), 5.0])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(3, 2**63 - 1), (1, 2**62 + 3), (2, 2**62 + 1), (4, -(2**63))]


def test_nearest_vectors_of_a_store(spark, odd_store):
    """The query's own steps: components as multiples of 1/256, rounded down, and every fiftieth vector as a query."""
    rows = [r for r in spark.read.parquet(f"{odd_store}/embeddings.parquet").select("vec_id", "embedding").collect() if r.vec_id is not None]
    usable = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256)) for r in rows if r.embedding and None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    expected = set()
    for i, v in {i: v for i, v in reversed(usable) if i % 50 == 0}.items():
        best = sorted((-int(v[: len(w)] @ w[: len(v)]), j) for j, w in usable if j != i)[:5]
        expected |= {(i, n, -s) for n, (s, _) in enumerate(best, 1)}
    found = nearest_vectors(spark, odd_store).collect()
    assert expected and {(r.query_id, r["rank"], r.score) for r in found} == expected

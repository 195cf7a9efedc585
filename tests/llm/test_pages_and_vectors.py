"""Operators on pages and vectors, over small rows made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import main_text, url_filter, vector_graph, warc
from rivulet.llm.storage import Workspace
from rivulet.llm.vector_forest import nearest_vectors
from rivulet.llm.vector_graph import near_vectors

PAGES = "page_id long, url string, html string, key string"


def test_rules_reach_aliases(spark):
    rules = [url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "bad.org", "/fine/"), url_filter.Rule("allow", "good.com", "/")]
    link = '<link href="{}" rel="canonical">'
    rows = [
        (1, "http://Bad.org/x?y#z", None, ""), (2, "https://sub.bad.org/fine/1", "", ""), (3, "http://notbad.org/", "", ""),
        (4, "http://alias.net/a", link.format("http://bad.org/b"), ""), (5, "http://alias.net/a#part", "", ""),
        (6, "http://other.net/", '<meta http-equiv="refresh" content="0; url=http://alias.net/a">', ""),
        (7, "http://both.net/", link.format("http://bad.org/c"), ""), (8, "http://good.com/", link.format("http://both.net/"), ""),
        (9, None, None, None), (10, "no scheme", "", ""), (10, "no scheme", "", ""),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    out = url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()
    assert len(out) == len(rows)
    verdicts = {r.page_id: r.verdict for r in out}
    assert [verdicts[i] for i in range(1, 11)] == ["block", "allow", "allow", "block", "block", "block", "allow", "allow", "allow", "allow"]
    first = next(r for r in out if r.page_id == 1)
    assert (first.host, first.path, first.rule) == ("bad.org", "/x", "bad.org/")
    assert next(r for r in out if r.page_id == 9).host == ""


def test_addresses_in_pages_are_resolved(spark):
    written = {"/b?x=1&amp;y=2": "http://a.org/b?x=1&y=2", "//c.org/d": "http://c.org/d", "e": "http://a.org/dir/e",
               "../f": "http://a.org/f", "http://[": "http://[", "HTTP://g.org/": "http://g.org/"}
    pages = [(i, "http://a.org/dir/page", f'<LINK rel=canonical href="{x}">', "") for i, x in enumerate(written)]
    out = url_filter.page_links(spark.createDataFrame(pages, PAGES)).collect()
    assert sorted(r.target.replace("HTTP:", "http:") for r in out) == sorted(written.values())


def test_main_text_leaves_out_what_surrounds_it(spark):
    text = "A long sentence of the article that goes on for a while, with a reason. "
    page = f"""<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><header><p>Site</p></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Title &amp; more</h1><p><b>{text}</b>next<br>line<p>{text * 3}<div class="ad">Buy</div>
    <div id="comments"><p>{text}</p></div></article><aside>{text}</aside><form>Sign up</form><footer>&copy;</footer></body>"""
    want = "\n".join(["Title & more", text + "next line", (text * 3).strip()])
    plain = f"<body><div><a href='#'>menu</a></div><div><p>{text}</p><p>{text}</p></div></body>"
    rows = [(1, "u", page, "k"), (2, None, None, None), (3, "", "", ""), (4, "u", plain, "k"), (5, "u", "<p>" * 5000 + "deep", "k"), (6, "u", "<", "")]
    out = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, PAGES), ["page_id"]).collect()}
    assert out[1] == want
    assert out[2] == out[3] == "" and out[5] == "deep"
    assert out[4] == "\n".join([text.strip()] * 2)


def test_archives_give_back_every_page(spark):
    large = "é" * 700
    rows = [(i, f"http://site{i % 7}.org/{i}", f"<p>{i}</p>", "") for i in range(50)]
    rows += [(100, "http://a.org/ x\n", large, ""), (101, "http://b.a.org/", large, ""), (102, None, None, ""), (103, "http://b.a.org/", "small", ""), (104, "u", "small", "")]
    space = Workspace(spark, "test")
    folder = f"{space.path}/warc"
    places = space.keep(warc.write_archives(spark.createDataFrame(rows, PAGES), folder, "2026-01-01T00:00:00Z"))
    index = space.keep(warc.build_index(places))
    out = {r.page_id: r for r in warc.read_captures(index, folder).collect()}
    assert len(out) == len(rows)
    for page, _, html, _ in rows:
        data = (html or "").encode()
        assert (out[page].payload_bytes, out[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert page == 100 or bytes(out[page].payload) == data
    assert (out[100].record_type, out[100].refers_to, out[101].record_type) == ("revisit", 101, "response")
    assert out[103].record_type == out[104].record_type == "response"
    assert sorted(x[0] for x in warc.find_captures(index, "https://b.a.org/")) == [101, 103]
    assert warc.find_captures(index, "http://nowhere.org/") == []


def test_archives_keep_rows_with_null_or_repeated_ids(spark):
    large, other = "é" * 700, "e" * 1400
    rows = [(1, "u", large, ""), (2, "u", large, ""), (1, "u", other, ""), (None, "v", large, ""), (None, "w", "small", ""), (2, "u", large, "")]
    space = Workspace(spark, "test")
    places = space.keep(warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), f"{space.path}/warc", "2026-01-01T00:00:00Z"))
    index = space.keep(warc.build_index(places))
    out = warc.read_captures(index, f"{space.path}/warc").collect()
    found = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to, (r.payload or b"").decode()) for r in out)
    stored = [(0, 5, "response", None, "small"), (0, 1400, "response", None, large), (1, 1400, "response", None, other)]
    assert sorted(found, key=str) == sorted([*stored, (1, 1400, "revisit", 2, ""), *[(2, 1400, "response", None, large)] * 2], key=str)
    assert sorted(x[0] or 0 for x in warc.find_captures(index, "u")) == [1, 1, 2, 2]


VECTORS = "vec_id long, embedding array<float>, label int, id string"
ODD = [(9001, None, 1, ""), (9002, [0.0] * 16, 1, ""), (9003, [float("nan")] * 16, 1, ""), (9004, [None] * 16, 1, ""), (9005, [1.0, 2.0], 1, "")]


def test_nearest_vectors_match_brute_force(spark):
    data = np.random.default_rng(1).normal(size=(600, 16)).astype(np.float32)
    data[1::50] = data[1]  # ties
    rows = spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(data)] + ODD, VECTORS)
    out = nearest_vectors(rows, rows.where("vec_id % 20 = 1"), k=5).orderBy("query_id", "rank").collect()
    exact = data.astype(float)
    asked = [i for i in range(600) if i % 20 == 1]
    assert len(out) == 5 * len(asked)
    for n, query in enumerate(asked):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        assert [r.vec_id for r in out[5 * n : 5 * n + 5]] == best
    assert nearest_vectors(rows.where("false"), rows.where("false")).count() == 0


@pytest.mark.parametrize("coarse", [11, 1])
def test_near_vectors_match_brute_force(spark, monkeypatch, coarse):
    monkeypatch.setattr(vector_graph, "COARSE", coarse)  # with 1, two centres are split by offsets
    numbers = np.random.default_rng(2)
    data = numbers.normal(size=(900, 16))
    data[100:400] = data[100] + 0.08 * numbers.normal(size=(300, 16))  # many near copies
    data[500:510] = data[500]
    labels = [1 + (i % 2) * (i >= 700) for i in range(900)]
    labels[505] = None
    data = data.astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), labels[i], "") for i, v in enumerate(data)] + ODD, VECTORS)
    out = {r.vec_id: r for r in near_vectors(rows).collect()}
    assert len(out) == 905 and all(out[r[0]].n_links == 0 and out[r[0]].kept for r in ODD)
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    linked &= np.array([[a == b and a is not None for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    found = np.array([out[i].n_links for i in range(900)])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum()
    assert out[505].n_links == 0 and out[509].component_id == 500
    assert sum(r.kept for r in out.values()) == len({r.component_id for r in out.values()})
    assert near_vectors(rows.where(F.lit(False))).count() == 0


def test_lost_pairs_show_beside_a_large_group_and_are_found(spark, monkeypatch):
    numbers = np.random.default_rng(3)
    data = numbers.normal(size=(500, 32))
    data[:300] = data[0] + 0.01 * numbers.normal(size=(300, 32))
    data[400:] = data[300:400] + 0.01 * numbers.normal(size=(100, 32))
    rows = spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(data)], VECTORS)
    sets = rows.selectExpr("vec_id as node", "label", "cast(embedding as array<double>) as vector", "1L as copies")
    counted = spark.range(300).selectExpr("id as node", "299L as links")
    assert vector_graph.audited_recall(sets, counted, 0.93) == pytest.approx(0.6)

    nothing = spark.createDataFrame([], "node long, root long, links long")
    monkeypatch.setattr(vector_graph, "_links", lambda *_: nothing)
    monkeypatch.setattr(vector_graph, "BLOCK", 120)
    out = {r.vec_id: r for r in near_vectors(rows).collect()}
    assert [out[i].n_links for i in range(500)] == [299] * 300 + [1] * 200
    assert [out[i].component_id for i in range(500)] == [0] * 300 + [*range(300, 400)] * 2

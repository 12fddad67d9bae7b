"""Components, embeddings and URLs against plain Python versions."""

import random

import numpy as np

from spendlens.llm import urls, vectors
from spendlens.llm.components import connected_components


def components_by_hand(edges):
    root = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components(spark):
    r = random.Random(1)
    edges = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(1, 60)] + [(7, 7)]
    edges += [(r.randint(1000, 1200), r.randint(1000, 1200)) for _ in range(90)]
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components_by_hand([e for e in edges if e[0] != e[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SPREAD", 20)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    r = np.random.default_rng(2)
    base = r.normal(size=(30, 8))
    rows = [(i, [float(x) for x in base[i % 30] + r.normal(size=8) * 0.12 * (i // 30)], i % 2) for i in range(150)]
    rows += [(150, rows[0][1], 0), (151, rows[0][1], None), (152, None, 0), (153, [0.0] * 8, 0), (154, [float("nan")] * 8, 0)]
    rows += [(155, [None] + [1.0] * 7, 0), (156, [1e-300] * 8, 0), (157, [2e300] * 8, 0), (158, [1.0] * 3, 0), (159, [], 0)]
    table = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<double>, label int, cell string")
    unit = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            scaled = np.array(v) / np.abs(v).max()
            unit[i] = scaled / np.linalg.norm(scaled), label
    links = [
        (a, b)
        for a in unit
        for b in unit
        if len(unit[a][0]) == len(unit[b][0]) and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98
    ]
    group = components_by_hand(links)
    got = vectors.link_vectors(table).collect()
    assert len(got) == len(rows)
    for x in got:
        assert x.component_id == group.get(x.vec_id, x.vec_id)
        assert x.n_links == max(0, sum(a == x.vec_id for a, _ in links) - 1)
        assert x.kept == (x.vec_id == x.component_id)
    assert vectors.link_vectors(table.limit(0)).count() == 0


RULES = [urls.Rule("block", "example.com", "/de/"), urls.Rule("block", "net"), urls.Rule("allow", "a.net", "/en/")]


def test_verdicts(spark):
    """Made-up addresses; the comment on each says what decides."""
    pages = [
        (1, "http://A.net/en/x", None, "a.net/en/", "allow"),  # longest rule
        (2, "http://a.net/fr/x", "", "net/", "block"),
        (3, "http://bnet/x", "", None, "allow"),  # no subdomain of net
        (4, "http://x.org/1", '<link rel="canonical" href="http://y.example.com/de/9">', None, "block"),  # alias
        (5, "http://z.org/2", '<meta http-equiv="refresh" content="0; url=http://x.org/1">', None, "block"),  # two steps
        (6, "http://w.org/3", '<link href="http://a.net/en/x" rel=canonical>', None, "allow"),
        (7, "http://w.org/4", '<link href="/3" rel=canonical>', None, "allow"),
        (8, None, None, None, "allow"),
        (9, "no address", None, None, "allow"),
        (10, "http://v.org/5?utm_source=x#top", None, None, "block"),  # redirect below, then allow has no say
        (10, "http://v.org/5?utm_source=x#top", None, None, "block"),
    ]
    table = spark.createDataFrame([(*p[:3], "x") for p in pages], "page_id long, url string, html string, address string")
    redirects = spark.createDataFrame([("https://www.v.org/5/", "http://q.net/"), (None, "x")], "url string, target string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in urls.judge_urls(table, RULES, redirects).collect())
    assert got == sorted((p[0], p[3], p[4]) for p in pages)
    assert urls.judge_urls(table.limit(0), RULES).count() == 0


def test_relative_links_are_resolved(spark):
    """Made-up targets on one page, and the addresses they stand for."""
    page = "http://x.org/a/b/c.html?q=1#top"
    wanted = {
        "new.html": "http://x.org/a/b/new.html",
        "../en/": "http://x.org/a/en/",
        "../../../..": "http://x.org/",
        "./d/./e?u=http://y.org/../z": "http://x.org/a/b/d/e?u=http://y.org/../z",
        "?id=3": "http://x.org/a/b/c.html?id=3",
        "#part": page,
        "/f/../g": "http://x.org/g",
        "//y.org/h": "http://y.org/h",
        "https://y.org": "https://y.org",
        "mailto:someone": "mailto:someone",
    }
    table = spark.createDataFrame([(page, t) for t in wanted], "url string, target string")
    rows = table.select("target", urls.resolved(table["url"], table["target"]).alias("to")).collect()
    assert {r.target: r.to for r in rows} == wanted
    refresh = '<meta http-equiv="refresh" content="0; url=../de/9">'
    pages = spark.createDataFrame([(1, "http://m.org/a/1", refresh), (2, "http://m.org/de/9", '<link rel=canonical href="//b.net/">')], "page_id long, url string, html string")
    assert [r.verdict for r in urls.judge_urls(pages, RULES).collect()] == ["block", "block"]


def test_allow_wins_among_aliases(spark):
    links = [("http://m.org/1", "http://a.net/en/x"), ("http://m.org/1", "http://b.net/")]
    pages = spark.createDataFrame([(1, "http://m.org/1", None)], "page_id long, url string, html string")
    (row,) = urls.judge_urls(pages, RULES, spark.createDataFrame(links, "url string, target string")).collect()
    assert row.verdict == "allow"


def test_link_targets_with_several_parameters(spark):
    html = '<link rel="canonical" href="http://m.org/p?a=1&amp;b=2&#38;c=3">'
    pages = spark.createDataFrame([("http://m.org/1", html)], "url string, html string")
    assert [r.target for r in urls.declared_links(pages).collect()] == ["http://m.org/p?a=1&b=2&c=3"]

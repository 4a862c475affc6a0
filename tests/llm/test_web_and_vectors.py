"""Web archives, address rules, vector search and the toxicity classifiers on small rows."""

import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stocktake.llm import top_k, toxicity, url_filter, warc


def test_archives_round_trip(spark):
    page = "<p>é" * 400
    rows = [(1, "http://a.example/\r\nX: y", page, 0), (2, None, page, 0), (3, "u", None, 0), (4, "u", "short", 0), (5, "u", "short", 0), (9, "u", page, 0)]
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string, digest int")).collect()}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        revisit = page_id in (1, 2)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)


def test_archives_of_odd_ids(spark):
    one, two = "<p>1" * 400, "<p>2" * 400
    rows = [(None, one), (None, "x"), (5, one), (5, two), (8, one), (9, two), (9, one), (9, one)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u"))
    got = [(r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.archive_pages(pages).collect()]
    wanted = [(i, hashlib.sha1(html.encode()).hexdigest(), *(("revisit", 9) if i in (5, 8) else ("response", None))) for i, html in rows]
    assert sorted(map(str, got)) == sorted(map(str, wanted))
    assert warc.archive_pages(pages.limit(0)).isEmpty()


def test_neighbouring_records_are_read_together():
    far = warc.GAP + 100
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 15 + far, 5), ("b", 0, 7)]
    assert list(warc.ranges(rows)) == [("a", 0, 15, [(0, 10), (10, 5)]), ("a", 15 + far, 20 + far, [(15 + far, 5)]), ("b", 0, 7, [(0, 7)])]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.com", "/d", "block")],
                                  "host string, path string, verdict string")
    expected = {
        "http://WWW.Example.NET/en/x?y": ("net", "allow"), "http://example.net/de": ("net", "block"), "http://example.net": (None, "allow"),
        "http://notexample.net.org/": (None, "allow"), "https://b.example.com/doc#/": ("b.example.com", "block"), None: (None, "allow"), "no address": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "r") for i, url in enumerate(expected)], "page_id long, url string, rule string")
    got = {row["page_id"]: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(expected)
    for i, (url, (host, verdict)) in enumerate(expected.items()):
        assert got[i]["verdict"] == verdict, url
        assert (got[i]["rule"] is None) == (host is None)


def brute_force_rule(url, rules):
    """The longest rule that fits an address, found by trying all of them."""
    rest = (url or "").partition("://")[2]
    address = rest.split("?")[0].split("#")[0]
    host, slash, path = address.partition("/")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if ("." + host.lower()).endswith("." + h) and (host or not h) and (slash + path).startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_rules_equal_brute_force(spark):
    random = np.random.default_rng(3)
    hosts = [".".join(random.choice(["a", "b", "ab"], random.integers(1, 5))) for _ in range(60)]
    paths = ["/" + "/".join(random.choice(["x", "y", "xy"], random.integers(0, 3))) for _ in range(60)]
    rules = {(h, p): str(v) for h, p, v in zip(hosts[:40], random.permutation(paths), random.choice(["allow", "block"], 40))}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{h}{p}{end}" for h in hosts for p, end in zip(paths[:12], ["", "?q", "#/z", "x"] * 3)]
    urls += ["http://" + "a." * 16000 + "b/x", "http://A.b", "://", "http:///x", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in
           url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: brute_force_rule(url, rules) for i, url in enumerate(urls)}
    none = url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), default="block")
    assert none.where("rule is null and verdict = 'block'").count() == len(urls)


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = {i: random.normal(size=4).round(1).tolist() for i in range(60)} | {i: [0.5, 0.5, 0.5, 0.5] for i in range(60, 90)}
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4), (104, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 90, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = top_k.top_k(table, F.col("vec_id") % 10 == 0, k=5)
    assert {tuple(row) for row in got.collect()} == expected


def test_top_k_of_large_components(spark):
    random = np.random.default_rng(6)
    vectors = {i: (random.normal(size=4) * 1e5).round().tolist() for i in range(40)}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    whole = {i: [1024 * int(x) for x in v] for i, v in vectors.items()}

    def nearest(whole):
        best = sorted((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in whole.items() if i)[:5]
        return [(0, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]

    assert sorted(map(tuple, top_k.top_k(table, F.col("vec_id") == 0, k=5).collect())) == nearest(whole)
    # Long vectors are scored exactly too, as long as no score is too large.
    long = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2e6, 0.0]), (2, [3e6, 0.0]), (3, [3e6, 1e30])], table.schema)
    assert [tuple(r) for r in top_k.top_k(long, F.col("vec_id") == 0, k=3).orderBy("rank").collect()] == [
        (0, 1, 2, 3_000_000 << 20), (0, 2, 3, 3_000_000 << 20), (0, 3, 1, 2_000_000 << 20)]
    with pytest.raises(PySparkException, match="beyond"):
        top_k.top_k(long, F.col("vec_id") == 3).collect()


def test_toxicity_on_unseen_documents(spark):
    """Made-up labels: documents with a made-up rude word are toxic."""
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        text = [f"word{n}" for n in random.integers(0, 300, 40)] + (["rudewort" + "abc"[i % 3]] if i % 4 == 0 else [])
        rows.append((i, " ".join(random.permutation(text)), int(i % 4 == 0), 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    chain = toxicity.train_chain(table.select("doc_id", "text"), table.filter("doc_id < 400").drop("text"), ["quality", "toxic"])
    unseen = table.filter("doc_id >= 400")
    got = {row["doc_id"]: row["toxic"] for row in toxicity.toxic_documents(unseen, chain).collect()}
    assert np.mean([got[i] == bool(toxic) for i, _, toxic, _ in rows[400:]]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.without_toxic(odd, chain).count() == 2


def test_missing_labels_reject_nothing(spark):
    """Made-up labels: none at all, of other documents only, and with one category never filled in."""
    docs = spark.createDataFrame([(i, f"word{i % 7} " + ("rudewort" if i % 4 == 0 else "kind")) for i in range(80)], "doc_id long, text string")
    schema = "doc_id long, quality int, toxic int"
    for labels in ([], [(1000, 1, 1), (1001, 0, 0)]):
        chain = toxicity.train_chain(docs, spark.createDataFrame(labels, schema), ["quality", "toxic"])
        assert toxicity.without_toxic(docs, chain).count() == 80
        assert toxicity.toxic_documents(docs, chain).filter("toxic").count() == 0
    known = spark.createDataFrame([(i, None, int(i % 4 == 0)) for i in range(60)], schema)
    chain = toxicity.train_chain(docs, known, ["quality", "toxic"])
    assert {row["doc_id"] for row in toxicity.without_toxic(docs, chain).collect()} == {i for i in range(80) if i % 4}

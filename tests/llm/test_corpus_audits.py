"""Line dedup, filter interactions and the dataset manifest against brute force, on small and odd rows."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktake.llm import filter_audit, line_dedup, merkle
from stocktake.llm.jobs import document_manifest

# Made-up lines: long and short ones, with odd white space, capitals and characters beyond ASCII.
MENU = "Home | About us | Contact"
NOTICE = "ÀÉ all rights reserved ÀÉ"


def sha(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with shared lines, copies, nulls, a null id and clashing column names."""
    texts = [f"{MENU}\nfirst text\n{MENU.upper()}\t", f"\t{MENU} \n\n{NOTICE}", f"{MENU}\r\nlast", None, "", "\n",
             f"{NOTICE}\n{NOTICE.replace('all', 'ALL')}", f"x\n{NOTICE}\x0b", " " + MENU, "short\nshort", "short", "short",
             " ".join(f"w{i}" for i in range(60)), " ".join(["same word"] * 40), "SHOUT " * 60 + "$", MENU, f"{MENU}"]
    rows = [(i, t, ["a", "b", None, ""][i % 4], ["en", None, ""][i % 3], i if i % 5 else None, "k") for i, t in enumerate(texts)]
    rows += [(1 << 40, texts[12], "a", "en", 7, "k"), (-5, texts[12], "b", "en", 7, "k"), (None, MENU, "a", None, 1, "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, dropped string").repartition(5)


def test_shared_lines_stay_in_one_document(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    for row in line_dedup.dedup_lines(docs).collect():
        lines = texts[row["doc_id"]].split("\n")
        kept = [x for x in lines if row["doc_id"] is None or len(holders[key(x)]) < 3 or row["doc_id"] == max(holders[key(x)])]
        assert (row["n_lines"], row["n_dropped"], row["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_line_dedup_with_more_frequent_lines_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_LINES", 2)
    lines = [f"a line that is long enough {i}" for i in range(9)]
    docs = spark.createDataFrame([(d, "\n".join(lines[:9 - d])) for d in range(9)] * 2, "doc_id long, text string")
    got = Counter((r["doc_id"], r["n_dropped"]) for r in line_dedup.dedup_lines(docs).collect())
    # Line i stands in the documents 0 to 8 - i.
    assert got == Counter({(d, sum(d < 8 - i for i in range(9 - d) if 9 - i >= 3)): 2 for d in range(9)})


def test_line_dedup_hashes_lines_once(spark):
    docs = spark.createDataFrame([(i, "a line that all of these documents share") for i in range(4)], "doc_id long, text string")
    plan = line_dedup.dedup_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "posexplode" not in plan and "Join" in plan


def test_line_dedup_splits_a_long_text_once(spark):
    docs = spark.createDataFrame([(i, "\n".join(["a shared line of some length"] + [str(j) for j in range(200_000)])) for i in range(3)],
                                 "doc_id long, text string")
    rows = line_dedup.dedup_lines(docs).select("doc_id", F.length("text").alias("n")).collect()
    assert len({r["n"] for r in rows}) == 2


def test_positional_popcount():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint64).astype(np.uint32)
    for n in (0, 1, 2, 3, 4, 5, 64, 1001):
        assert filter_audit.positional_popcount(words[:n]).tolist() == [sum(int(w) >> b & 1 for w in words[:n]) for b in range(32)]


def test_filter_interactions(spark, docs):
    rows = [(r["doc_id"], r["text"] or "", r["source"] or "") for r in docs.collect()]
    labels = spark.createDataFrame([(0, 1, 0), (9, 1, 1), (10, 1, None), (11, None, 1), (14, 0, 1), (14, 1, 0), (999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 9, 10, 14}, {9, 11, 14}
    smallest = {}
    for i, text, _ in rows:
        smallest[text] = min(smallest.get(text, 1 << 60), -1 << 63 if i is None else i)

    def fails(i, text):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        return {f for f, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text), i is not None and smallest[text] < i)) if failed}

    want = {}
    for part in {p for _, _, p in rows}:
        judged = [(i, fails(i, t)) for i, t, p in rows if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = judged
            for step, f in enumerate(order, 1):
                removed = [(i, x) for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                total[f] += len(removed)
                want[part, "".join(order), step] = [
                    len(left), len(removed), sum(f in x for _, x in judged) - len(removed), sum(x == {f} for _, x in judged),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed), f]
        for key in want:
            if key[0] == part:
                want[key][-1] = total[want[key][-1]]
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_interactions(docs, labels).collect()}
    assert got == want
    assert filter_audit.filter_interactions(docs.limit(0), labels.limit(0)).count() == 0


def test_words_are_counted_across_chunks(monkeypatch):
    monkeypatch.setattr(filter_audit, "CHUNK_BYTES", 7)
    text = b"  one two\tthree one\x0b\x0cfour-is-a-long-word \n two "
    assert filter_audit.word_counts(text) == (6, 4)


def brute_force_manifest(rows):
    """(leaf, subroot, root, proof, root from the altered row) by id, built level by level."""
    def fields(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(nodes):
        """The root and every leaf's way up: (siblings before, siblings after) at each level."""
        ways, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for way, i in zip(ways, at):
                way.append((nodes[i - i % 2:i], nodes[i + 1:i - i % 2 + 2]))
            nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
        return nodes[0], ways

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    trees = {}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: -1 << 63 if r[0] is None else r[0])
        trees[name] = tree([fields(*r) for r in groups[name]])
    root, top = tree([trees[name][0] for name in names])
    found = {}
    for name, above in zip(names, top):
        for row, way in zip(groups[name], trees[name][1]):
            i, source, lang, n, text = row
            altered = n is not None and i is not None and zlib.crc32(str(i).encode()) % 7 == 0
            node = fields(i, source, lang, n + altered if n is not None else None, text)
            for left, right in way + above:
                node = sha("".join(left + [node] + right))
            siblings = "".join(s for left, right in way + above for s in left + right)
            found[i] = (fields(*row), trees[name][0], root, sha(siblings), node, node == root)
    return found


@pytest.mark.parametrize("block_bits", [12, 2, 1])
def test_manifest(spark, docs, tmp_path, monkeypatch, block_bits):
    # Small blocks and small directories give even a few rows several passes.
    monkeypatch.setattr(merkle, "BLOCK_BITS", block_bits)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]) for r in docs.collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in document_manifest(spark, str(tmp_path)).collect()}
    assert got == brute_force_manifest(rows)
    assert {r[-1] for r in got.values()} == {True, False}


def test_manifest_of_repeated_ids_and_of_nothing(spark):
    leaves = spark.createDataFrame([("g", 1, sha("a"), None), ("g", 1, sha("a"), None), ("g", 1, sha("b"), None), ("g", 2, sha("c"), None)],
                                   "group string, id long, digest string, claim string")
    kept = min(sha("a"), sha("b"))
    rows = merkle.checked(leaves).collect()
    assert Counter((r["leaf"], r["verified"]) for r in rows) == Counter(
        (leaf, leaf in (kept, sha("c"))) for leaf in map(sha, "aabc"))
    assert merkle.checked(leaves.limit(0)).count() == 0

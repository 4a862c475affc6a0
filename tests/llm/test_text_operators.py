"""Operators on texts against brute force and other tokenizers, on small and odd rows."""

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktake.llm import bpe, chat, exact_dedup, near_dedup, packing, suffix_dedup
from stocktake.llm.store import Workspace

SCHEMA = "doc_id long, text string, kept string, component string"


@pytest.fixture(scope="module")
def words():
    return [f"w{i * 7919 % 1000}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark, words):
    """Made-up documents: copies, near copies, shared passages, empty and null texts, clashing column names."""
    long = " ".join(words[:150])
    texts = [long, long.upper(), " ".join(words[:75] + ["other"] + words[76:150]), None, "", " \n\t", "one two", "ONE two",
             "x" * 300, "start " + " ".join(words[100:130]) + " end", "é" * 80 + long[:200], long, "a\x00b 'll <|endoftext|>"]
    rows = [(i, t, "k", None) for i, t in enumerate(texts)] + [(13, " ".join(words[200:] * 20), None, "c")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {row["doc_id"]: (row["text"] or "").encode() for row in docs.collect()}


def lower(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def codecs():
    """This library's codec and an independent one of the same vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.load_ranks(file.read())
    return bpe.BytePairCodec(ranks), tiktoken.Encoding("test", pat_str=packing.WORDS, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=150, deadline=None)
@given(text=st.text(max_size=60) | st.text(alphabet=" 'stmdrevl1.\n\té", max_size=40) | st.text(alphabet="ab", min_size=130, max_size=300))
def test_bpe_equals_tiktoken(codecs, text):
    codec, other = codecs
    ids = next(iter(codec.encode([text])))
    assert ids.tolist() == other.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_exact_duplicates(docs):
    texts = {i: lower(t) for i, t in texts_of(docs).items()}
    for keep, pick in (("largest", max), ("smallest", min)):
        for row in exact_dedup.exact_duplicates(docs, keep=keep).collect():
            group = [i for i, t in texts.items() if t == texts[row["doc_id"]]]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (pick(group), len(group), row["doc_id"] == pick(group))
            assert row["text_sha256"] == hashlib.sha256(texts[row["doc_id"]]).hexdigest()


def test_drop_large_ids_beside_a_null(spark):
    ids = [(1 << 60) + 2 * i + 1 for i in range(50)]
    docs = spark.createDataFrame([(None, "x"), *((i, "x") for i in ids)], "doc_id long, text string").coalesce(1)
    left = exact_dedup.drop_ids(docs, spark.createDataFrame([(i,) for i in ids[10:]], "doc_id long"))
    assert {row["doc_id"] for row in left.collect()} == {None, *ids[:10]}


def test_near_duplicates(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        found = re.findall(rb"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(found[j:j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[2] == 0


def test_near_duplicates_of_one_template(spark):
    """Made-up form letters with two words filled in: similar only if both are at the same places."""
    places = list(combinations(range(5, 100, 10), 2))
    rows, first = [], {}
    for i in range(6000):
        text = [f"t{n}" for n in range(104)]
        at = places[i * 7919 % len(places)]
        for n in at:
            text[n] = f"name{i}at{n}"
        rows.append((i, " ".join(text)))
        first.setdefault(at, i)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {row["doc_id"]: row["component_id"] for row in got} == {i: first[places[i * 7919 % len(places)]] for i in range(6000)}


def test_near_duplicates_with_a_common_passage(spark, monkeypatch):
    """Made-up texts that share a rare passage but are not similar: no table holds all their pairs."""
    rows, save = [], Workspace.save

    def counted(self, df):
        table = save(self, df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(Workspace, "save", counted)
    monkeypatch.setattr(near_dedup, "frequent_shingles", lambda docs, text_col: np.empty(0, np.uint64))
    shared = " ".join(f"s{n}" for n in range(10))
    texts = [(i, f"{shared} " + " ".join(f"w{i}n{n}" for n in range(10))) for i in range(60)]
    texts += [(i + 60, f"{text} more") for i, text in texts[::20]]
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in got} == {i: i % 60 for i, _ in texts}
    assert max(rows) <= 5 * len(texts)


def test_repeated_passages(docs):
    seen, expected, left = set(), {}, {}
    for i, text in sorted(texts_of(docs).items()):
        marks = bytearray(len(text))
        windows = [text[j:j + 50] for j in range(len(text) - 49)]
        for j, window in enumerate(windows):
            if window in seen:
                marks[j:j + 50] = b"\1" * 50
        seen.update(windows)
        left[i] = bytes(c for c, mark in zip(text, marks) if not mark)
        expected[i] = (len(text), sum(marks), len(re.findall(b"\1+", bytes(marks))), hashlib.sha256(left[i]).hexdigest())
    got = {row["doc_id"]: tuple(row)[1:] for row in suffix_dedup.repeated_passages(docs).collect()}
    assert got == expected
    cut = suffix_dedup.without_repeats(docs)
    assert cut.columns == docs.columns
    assert {row["doc_id"]: row["text"] for row in cut.collect()} == {i: t.decode("utf-8", "ignore") for i, t in left.items()}


@settings(max_examples=60, deadline=None)
@given(runs=st.lists(st.lists(st.binary(max_size=5), min_size=1, max_size=8), min_size=1, max_size=6))
def test_merged_runs_are_sorted(runs):
    coded = [suffix_dedup.front_code(sorted(run)) for run in runs]
    assert [suffix for _, _, suffix in suffix_dedup.merged(coded)] == sorted(x for run in runs for x in run)


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    lengths = {i: len(other.encode(t.decode(), add_special_tokens=False).ids) + 1 for i, t in texts_of(docs).items()}
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        assert row["length"] == 256 or row["piece"] == 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    for i, length in lengths.items():
        pieces = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert sum(n for _, _, n in pieces) == length and [s for _, s, _ in pieces] == [sum(n for _, _, n in pieces[:k]) for k in range(len(pieces))]
    assert len(sequences) <= -(-sum(lengths.values()) // 256) + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.environ["TOKENIZER_DIR"]
    for result in (exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), suffix_dedup.repeated_passages(none),
                   packing.pack_documents(none, os.path.join(path, "byte_bpe_50k.json")),
                   bpe.token_digests(none, os.path.join(path, "byte_bpe_50k.tiktoken"))):
        assert result.collect() == []


def test_conversations_are_read_back(spark):
    """Made-up chat turns, some of which look like the template's control strings."""
    control = "<|im_end|><|im_start|>assistant ok\\"
    first = [("system", "be kind"), ("user", "hello")]
    talks = {1: first + [("assistant", control)], 2: first + [("assistant", "hi"), ("user", None)], 3: first, 4: first,
             5: [(None, "<"), ("assis\ntant", "|"), ("assistant", ""), ("assistant", "<|\\|")]}
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    branches = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, shard string"))
    got = {row["conv_id"]: row for row in chat.read_conversations(branches).collect()}
    for c, turns in talks.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assert got[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[c]["n_turns"], got[c]["loss_chars"]) == (len(turns), len(learned))
        assert got[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_very_long_conversation(spark):
    talk = (spark.range(40_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.col("id").cast("string").alias("text")))
    row = chat.read_conversations(chat.format_conversations(talk)).first()
    assert (row["n_turns"], row["loss_chars"]) == (40_000, sum(len(str(i)) for i in range(1, 40_000, 2)))
    assert chat.read_conversations(chat.format_conversations(talk.limit(0))).isEmpty()


def test_passages_of_texts_longer_than_a_chunk(spark, words):
    """Texts of several chunks, one of which repeats a passage across the border of two."""
    size = suffix_dedup.CHUNK_BYTES
    passage = " ".join(words)[:400]
    first = "".join(f"{i:x}." for i in range(size // 4))[:size - 200] + passage + "!" + "".join(f"{i:o}," for i in range(size // 5))
    second = "".join(f"{i}-" for i in range(size // 3))[:2 * size] + passage
    rows = suffix_dedup.repeated_passages(spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows} == {1: (len(first), 0, 0), 2: (len(second), 400, 1)}

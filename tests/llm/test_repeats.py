"""Repeated byte strings and passages against brute-force versions, on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shelfwise.llm import repeats
from shelfwise.llm.passage_dedup import remove_repeated_passages
from shelfwise.llm.suffix_dedup import remove_earlier_copies


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared passages, repeated words, odd blanks and non-ASCII letters."""
    rng = random.Random(5)
    words = ["ab", "the", "éa", "of", "漢字", "long" * 5, "x", "tion", "er", "zz|", "😀"]
    sentence = lambda n: " ".join(rng.choice(words) + str(rng.randint(0, 40)) for _ in range(n))
    shared = [sentence(60), sentence(36), sentence(35), sentence(34)]
    rows = [None, "", "  \n\t ", "a", "a " * 200, "b" * 300, "b" * 49, "b" * 50, sentence(35)]
    for _ in range(60):
        parts = [sentence(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), sentence(rng.randint(0, 20))]
        rows.append(rng.choice([" ", "\n", "  ", " "]).join(parts))
    rows += [rows[12], rows[12], rows[20].replace(" ", "\t\n")]
    return rows


def passages_by_hand(texts, length):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = defaultdict(int)
    for words in split:
        for i in range(len(words) - length + 1):
            count[tuple(words[i : i + length])] += 1
    for words in split:
        gone = {j for i in range(len(words) - length + 1) if count[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}
        yield len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)


def copies_by_hand(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, b in data:
        for j in range(len(b) - length + 1):
            least[b[j : j + length]] = min(i, least.get(b[j : j + length], i))
    for i, b in data:
        gone = {k for j in range(len(b) - length + 1) if least[b[j : j + length]] < i for k in range(j, j + length)}
        spans = sum(k - 1 not in gone for k in gone)
        yield i, (len(b), len(gone), spans, hashlib.sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest())


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 21])
def test_passages_match_brute_force(spark, texts, shard_bytes, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.repeats.SHARD_BYTES", shard_bytes)
    df = spark.createDataFrame([(i, t, "kept as is", 1) for i, t in enumerate(texts)], "doc_id long, text string, rest string, N_words int")
    out = remove_repeated_passages(df, 35)
    assert out.columns == ["doc_id", "text", "rest", "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()}
    assert got == dict(enumerate(passages_by_hand(texts, 35)))


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 21])
def test_earlier_copies_match_brute_force(spark, texts, shard_bytes, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.repeats.SHARD_BYTES", shard_bytes)
    rows = [((i * 37) % 101 - 40, t) for i, t in enumerate(texts)]
    out = remove_earlier_copies(spark.createDataFrame(rows, "doc_id long, text string"), 50)
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed_spans), hashlib.sha256(r.kept).hexdigest()) for r in out.collect()}
    assert got == dict(copies_by_hand(rows, 50))


def test_windows_of_common_minimisers_are_dealt_one_by_one(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    sent = {}
    for hot in (10_000, 1):
        rows = [(i, t) for i, t in enumerate(texts)]
        monkeypatch.setattr(repeats, "HOT", hot)
        df = spark.createDataFrame(rows, "doc_id long, text string")
        sent[hot] = sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_earlier_copies(df, 50).collect())
        words = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, 35).collect()}
        assert words == dict(enumerate(passages_by_hand(texts, 35)))
    assert sent[1] == sent[10_000]


def test_messages_grow_with_the_corpus():
    gigabyte = 1 << 30
    messages = [repeats.shard_count(size * gigabyte, repeats.SHARD_BYTES) ** 2 / size for size in (1, 4, 16, 30)]
    assert max(messages) < 1.05 * min(messages)


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0 and remove_earlier_copies(empty).count() == 0
    text = "made up for this test " * 10
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_earlier_copies(rows).collect())
    assert got == [(0, 0, 0), (0, 220, 220), (3, 220, 0), (3, 220, 0)]
    assert all(r.n_words == r.n_removed for r in remove_repeated_passages(rows).collect())

"""Common lines against a plain version, an index that forgets documents, and the filter behind it."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm import line_dedup
from shelfwise.llm.cuckoo import CuckooFilter
from shelfwise.llm.line_dedup import add_documents, drop_common_lines, index_lines, remove_documents

DOCS = "doc_id long, text string"
BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def by_hand(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        yield i, (len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.fixture()
def rows():
    """Made-up documents with lines in common, some only but for blanks or case, some just too short."""
    rng = random.Random(4)
    shared = ["All rights reserved by nobody", "x" * 19, "y" * 20, "É" * 20, "漢" * 19 + "A", "", "made up footer, page 12 of 30", "\x85" + "nel is no blank here" * 2]
    out = [(900, None), (901, ""), (902, "\n\n"), (903, shared[0]), (904, shared[0] + "\n" + shared[0])]
    for i in range(200):
        lines = [rng.choice([rng.choice(shared), f"own line number {i} {rng.random()}"]) for _ in range(rng.randint(1, 12))]
        lines = [rng.choice([x, x.upper() if x.isascii() else x, "\t " + x + " \r"]) for x in lines]
        out.append((i * 7 % 1009 - 30, "\n".join(lines)))
    return out


def cleaned(spark, rows, index):
    got = drop_common_lines(spark.createDataFrame(rows, DOCS), index).collect()
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got}


@pytest.mark.parametrize("lines", [100, 1 << 20])
def test_common_lines_match_a_plain_version(spark, monkeypatch, rows, lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", lines)
    assert cleaned(spark, rows, index_lines(spark.createDataFrame(rows, DOCS))) == dict(by_hand(rows))


def test_documents_can_be_added_and_deleted_again(spark, rows):
    first, second = rows[:120], rows[90:]
    index = index_lines(spark.createDataFrame(first, DOCS))
    both = add_documents(index, spark.createDataFrame(second, DOCS))
    assert cleaned(spark, rows, both) == dict(by_hand(rows))
    left = remove_documents(both, spark.createDataFrame(rows[60:], DOCS))
    assert cleaned(spark, rows[:60], left) == dict(by_hand(rows[:60]))
    assert left.counts.exceptAll(index_lines(spark.createDataFrame(rows[:60], DOCS)).counts).count() == 0


def test_odd_rows(spark):
    line = "a made-up line of more than twenty characters"
    odd = [(None, line, 1), (None, line, 2), (None, line + "\nb", 3), (4, line, 4), (4, line, 5), (None, None, 6)]
    df = spark.createDataFrame(odd, "doc_id long, text string, N_lines int")
    got = drop_common_lines(df, index_lines(df))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, ""), (0, ""), (0, ""), (0, "b"), (4, line), (4, line)]
    empty = df.where("false")
    assert drop_common_lines(empty, index_lines(empty)).count() == 0


def test_filter_keeps_and_forgets():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 30_000, np.uint64)
    known = CuckooFilter()
    for part in np.split(hashes[:20_000], [10, 5000, 5001]):
        known.insert(part)
    assert known.contains(hashes[:20_000]).all() and known.contains(hashes[20_000:]).mean() < 0.01
    known = CuckooFilter(known.stored())
    known.remove(hashes[:10_000])
    assert known.contains(hashes[10_000:20_000]).all() and known.contains(hashes[:10_000]).mean() < 0.01

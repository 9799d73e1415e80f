"""Texts cut for fill-in-the-middle training, against a plain version built on regular expressions."""

import hashlib
import random
import re

import pytest

from shelfwise.llm.fill_middle import fill_in_middle, original_text


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [3, 512])
def test_cuts_match_a_plain_version(spark, block):
    # Made-up texts with every kind of character, and marks inside some of them.
    rng = random.Random(3)
    pool = ["word", "A", " ", "\n", "é", "漢字", "😀", "1", "<", "<S", ">", "Z" * 40]
    texts = [None, "", "a", "é", "<P>", "x <M> y", "<P", "Q" * 2000, "😀" * 700, "\n" * 9]
    texts += ["".join(rng.choices(pool, k=rng.randint(0, 300))) for _ in range(300)]
    rows = [(i if i != 7 else None, t, "old", i) for i, t in enumerate(texts)] + [(5, "twice", None, 1)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, Form string, draws long").repartition(3)
    got = fill_in_middle(df, block=block).withColumn("back", original_text())
    assert got.columns == ["doc_id", "draws", "n_units", "form", "prefix_chars", "middle_chars", "output", "back"]
    want = sorted(((i, n, *by_hand(i, t), t or "") for i, t, _, n in rows), key=str)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_an_empty_table_stays_empty(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0

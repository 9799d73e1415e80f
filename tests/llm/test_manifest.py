"""Merkle manifests against a plain version that builds whole trees."""

import hashlib
import random

import pytest

from shelfwise.llm.manifest import build_manifest, verify

COLUMNS = ["doc_id", "source", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and the siblings of every leaf."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for own, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(d for i, (d, _) in enumerate(run) if i != own)
        nodes = [(h(*[d for d, _ in run]), [m for _, ms in run for m in ms]) for run in runs]
    return nodes[0][0], proofs


def by_hand(rows):
    leaf = {r[0]: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r]) for r in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf[i] for i in sorted(r[0] for r in rows if r[1] == s)]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    for s, upper in zip(sources, above, strict=True):
        for i, proof in zip(sorted(r[0] for r in rows if r[1] == s), trees[s][1], strict=True):
            yield i, (leaf[i], trees[s][0], root, proof + upper)


@pytest.mark.parametrize("levels", [1, 8])
def test_roots_and_witnesses(spark, levels):
    # Made-up rows: sources of 1, 2, 3, 4, 28 and about 100 rows, one of them null and one empty.
    sizes = {None: 4, "": 1, "a": 28, "é": 2, "z": 3, "big": 100, "𝒳": 10}
    names = [s for s, n in sizes.items() for _ in range(n)]
    random.Random(1).shuffle(names)
    rows = [(i * 7 - 50, s, random.Random(i).choice([None, "", "a\nb", "漢字", "-"])) for i, s in enumerate(names)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    manifest = build_manifest(df, COLUMNS, levels=levels)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.witness.hex()) for r in manifest.collect()}
    assert got == dict(by_hand(rows))
    changed = spark.createDataFrame([(i, s, None if i % 2 else t) for i, s, t in rows if i % 5], df.schema)
    checked = {r.doc_id: (r.folded_root, r.verified) for r in verify(changed, manifest, COLUMNS).collect()}
    root = next(iter(got.values()))[2]
    for i, _, text in rows:
        assert checked[i][1] == (i % 5 != 0 and (i % 2 == 0 or text is None))
        assert (checked[i][0] == root) == checked[i][1] and (checked[i][0] is None) == (i % 5 == 0)


def test_odd_tables(spark):
    one = spark.createDataFrame([(5, None, "alone", 1)], "doc_id long, source string, text string, Size int")
    row = build_manifest(one, COLUMNS).first()
    assert row.leaf == row.subroot == row.root and row.witness == b""
    assert build_manifest(one.where("false"), COLUMNS).count() == 0
    twice = spark.createDataFrame([(None, "s", "x"), (None, "s", "x"), (2, "s", "y"), (2, "t", "z")], "doc_id long, source string, text string")
    checked = verify(twice, build_manifest(twice, COLUMNS), COLUMNS)
    assert [r.verified for r in checked.collect()] == [True] * 4

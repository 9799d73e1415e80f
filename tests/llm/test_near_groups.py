"""Near-duplicate vectors and documents against all pairs compared by hand, on small made-up rows."""

import random

import numpy as np

from shelfwise.llm import jaccard_join, near_groups
from shelfwise.llm.jaccard_join import keep_one_of_similar, link_similar_documents
from shelfwise.llm.vector_dedup import link_similar_vectors


def components_by_hand(ids, linked):
    label = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_groups.link_within, "__defaults__", (7,))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4])).astype(np.float32).tolist() for i in range(150)]
    rows += [rows[0]] * 30 + [[x * 1e30 for x in rows[1]], [0.0] * 16, [1.0] * 3, [1.0] * 3]
    bad = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    ids = list(range(len(rows) + len(bad)))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, rows + bad, strict=True)), "vec_id long, embedding array<float>")
    unit = [np.array(v) / (np.linalg.norm(v) or 1) for v in rows]
    linked = [(ids[i], ids[j]) for i in range(len(rows)) for j in range(i) if len(rows[i]) == len(rows[j]) and unit[i] @ unit[j] >= 0.9]
    label = components_by_hand(ids, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar_vectors(df).collect()}
    assert got == {i: (sum(i in pair for pair in linked), label[i], label[i] == i) for i in ids}
    assert link_similar_vectors(df.where("false")).count() == 0


def test_documents_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWDED", 20)
    monkeypatch.setattr(jaccard_join, "SET_BLOCK", 9)
    rng = random.Random(6)
    sentence = lambda n: [f"w{rng.randint(0, 500)}" for _ in range(n)]
    texts = [None, "", " \n ", "one", "one", "two words", "a b c d e", "a b c d e f"]
    for group in range(14):
        base = sentence(rng.randint(30, 400))
        for _ in range(60 if group == 0 else rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 80)):
                words[rng.randrange(len(words))] = "new" + str(rng.random())
            texts.append(" ".join(words))
    texts += [texts[20]] * 5
    ids = list(range(len(texts)))
    rng.shuffle(ids)

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    linked = [(ids[i], ids[j]) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    label = components_by_hand(ids, linked)
    df = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    got = {r.doc_id: (r.n_links, r.class_id, r.kept) for r in link_similar_documents(df).collect()}
    assert got == {i: (sum(i in pair for pair in linked), label[i], label[i] == i) for i in ids}
    odd = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (4, "a b c"), (4, "a b c"), (5, None)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in keep_one_of_similar(odd).collect()) == [0, 3, 5]
    assert link_similar_documents(df.where("false")).count() == 0


def test_pairs_made_of_common_lines_are_found(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWDED", 12)
    rng = random.Random(12)
    lines = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(40)) for _ in range(65)]
    texts = []
    for _ in range(300):  # every line is in a third of the texts, and only the two of a pair share most of theirs
        own = sorted(rng.sample(range(65), 31))
        texts += [" ".join(lines[i] for i in own[:28] + own[a:b]) for a, b in ((28, 30), (30, 31))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_links, r.class_id) for r in link_similar_documents(df).collect()}
    missed = [i for i in got if got[i] != (1, i - i % 2)]
    assert len(missed) <= 2, missed

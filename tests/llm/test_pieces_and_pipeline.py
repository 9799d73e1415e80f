"""Piece lattices against all segmentations by hand, exact round trips, and the whole pipeline."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.jobs import tokenizer_file
from shelfwise.llm.piece_lattice import BYTES_SCORE, Pieces, decode_pieces, encode_batches, encode_pieces


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_best_segmentations_match_all_of_them(model):
    with open(model, "rb") as file:
        pieces = Pieces(file.read())

    def scores(word):
        if not word:
            return [0.0]
        own = [(n, pieces.known[word[:n]][0]) for n in range(1, len(word) + 1) if word[:n] in pieces.known]
        own += [] if word[0] in pieces.known else [(1, BYTES_SCORE)]
        return [score + rest for n, score in own for rest in scores(word[n:])]

    for word in (" the", " lattice", " repeated", " x漢𝄞y", " ", "  two"):
        found = pieces.segment(word, 5)
        assert [s for s, _ in found] == pytest.approx(sorted(scores(word), reverse=True)[:5])
        assert all(b"".join(pieces.text[i] for i in ids).decode() == word for _, ids in found)


def test_words_solved_together_match_single_searches(model):
    with open(model, "rb") as file:
        pieces = Pieces(file.read())
    rng = random.Random(3)
    words = ["".join(rng.choice("aehinorst漢é😀.") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    words = [" " + word for word in (*words, "  ", "no" * 2000, "𝄞" * 400, "reading")]
    ids, score, loss = pieces.best_ways(pa.array(words, pa.large_string()))
    for at, word in enumerate(words):
        best, *second = pieces.segment(word, 2)
        assert score[at] == pytest.approx(best[0])
        assert loss[at] == pytest.approx(best[0] - second[0][0] if second else float("inf"), abs=1e-6)
        assert b"".join(pieces.text[i] for i in ids[at].as_py()).decode() == word
    only_long, _, _ = pieces.best_ways(pa.array([" " + "no" * 2000], pa.large_string()))
    assert only_long[0] == ids[words.index(" " + "no" * 2000)]


def test_texts_come_back_whole(spark, model):
    rng = random.Random(8)
    alphabet = ["a", "the", " ", "  ", "\n", "\t", "▁", "é", "漢", "😀", "\x00", "<s>", "<0x41>", "."]
    texts = [None, "", " ", "   ", "a", *("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(80)), "long " * 20000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_pieces(df, model)
    rows = {r.doc_id: r for r in decode_pieces(encoded, model).collect()}
    assert [rows[i].text for i in range(len(texts))] == texts
    assert all(r.score >= o.score for r in rows.values() for o in r.others)
    changed = encoded.where(F.size("others") > 0).select("ids", F.explode("others").alias("other")).collect()
    assert changed
    with open(model, "rb") as file:
        pieces = Pieces(file.read())
    for r in changed:
        ids = list(r.ids)
        for change in sorted(r.other.changes, key=lambda c: -c.start):
            ids[change.start : change.start + change.length] = change.ids
        assert ids != r.ids and pieces.decode(ids) == pieces.decode(r.ids)


def test_memory_does_not_grow_with_the_batch(model):
    with open(model, "rb") as file:
        pieces = Pieces(file.read())
    rng = random.Random(4)  # made-up words, nearly all different
    texts = [" ".join("".join(rng.choices("aehinorst", k=7)) for _ in range(12_500)) for _ in range(40)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(40)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in encode_batches(pieces, iter([batch]), 1)) == 40
        assert tracemalloc.get_traced_memory()[1] < 250e6
    finally:
        tracemalloc.stop()


def test_pipeline_stages_keep_columns_and_shrink(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    number = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert after.columns == docs.columns, name
        assert after.select("doc_id").distinct().count() == after.count() <= number, name
        number, docs = after.count(), after
    assert 0 < number < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == number

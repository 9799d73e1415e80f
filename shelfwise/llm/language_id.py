"""Language identification with a string kernel.

Two texts are alike as far as they share letter n-grams of one to four bytes,
each counted once (a blended-spectrum presence kernel, normalised).  A few
hundred landmark texts span the feature space (Nyström), where kernel ridge
regression fits one classifier per language against the rest.  Since the
kernel is linear in the n-grams present, the fitted model folds into one
weight per n-gram and language, and scoring is one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrays import text_bytes
from shelfwise.llm.columns import rest_of, restore

GRAM_SIZES = (1, 2, 3, 4)
#: N-grams are hashed to so many features; the last stands for none.
FEATURES = 1 << 16
BATCH = 64
HASH_RANGE = 1 << 40
UNKNOWN = "und"
ADDED = ["lang_pred", "score"]


@dataclass
class LanguageModel:
    """One weight per n-gram feature and language."""

    languages: list[str]
    weights: np.ndarray


def _letters() -> np.ndarray:
    """Lower-case ASCII letters and all other UTF-8 bytes stay; everything else separates words."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for letter in range(ord("a"), ord("z") + 1):
        table[[letter, letter - 32]] = letter
    return table


LETTERS = _letters()


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which n-gram features each text has, each row scaled to length one."""
    texts = len(offsets) - 1
    padded = np.append(LETTERS[data], np.zeros(4, np.uint8)).astype(np.uint32)
    found = np.zeros((texts, FEATURES), np.float32)
    row = np.repeat(np.arange(texts) * FEATURES, np.diff(offsets))
    gram = np.zeros(len(data), np.uint32)
    for size in range(1, max(GRAM_SIZES) + 1):
        gram = (gram << np.uint32(8)) | padded[size - 1 : size - 1 + len(data)]
        feature = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(16)
        for back in range(1, size):  # an n-gram that would run on into the next text
            ends = offsets[1:] - back
            feature[ends[ends >= offsets[:-1]]] = FEATURES - 1
        found.reshape(-1)[row + feature] = 1
    found[:, FEATURES - 1] = 0
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def fit_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 300, landmarks: int = 240, ridge: float = 1e-3) -> LanguageModel:
    """Learn from at most ``per_language`` different whole texts of each language.

    Copies of a text count once.  The texts are chosen by their hashes, so the sample is the same on every
    run.  It is the only part of the corpus that reaches Spark's
    driver.  Rows with a null text or language are ignored.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((FEATURES, 1), np.float32))
    # About four times as many as needed, by hash, so that the sort below stays small however large the corpus is.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, 4 * per_language / n) * HASH_RANGE))])
    few = rows.where(F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE)) < share[F.col("lang")]).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text", F.lit(1))))
    sample = few.withColumn("place", place).where(F.col("place") <= per_language).orderBy("place", "lang").toArrow()
    data, offsets = text_bytes(sample["text"])

    def grams(start: int, end: int) -> np.ndarray:
        own = offsets[start : end + 1]
        return presence(data[own[0] : own[-1]], own - own[0])

    basis = grams(0, min(landmarks, len(sample)))
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    real = values > 1e-6 * values.max(initial=0) + 1e-12
    root = vectors[:, real] / np.sqrt(values[real])
    alike = [grams(at, min(at + BATCH, len(sample))) @ basis.T for at in range(0, len(sample), BATCH)]
    mapped = np.concatenate(alike) @ root
    target = np.where(np.array(sample["lang"].to_pylist())[:, None] == np.array(languages), 1.0, -1.0)
    ridge_matrix = mapped.T @ mapped + ridge * len(mapped) * np.eye(mapped.shape[1])
    weights = basis.T @ (root @ np.linalg.solve(ridge_matrix, mapped.T @ target))
    return LanguageModel(languages, weights.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    The whole text counts.  A text that is null or has no letter is ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            parts = []
            for at in range(0, batch.num_rows, BATCH):
                own = offsets[at : at + BATCH + 1]
                parts.append(presence(data[own[0] : own[-1]], own - own[0]) @ model.weights)
            values = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            known = batch["lettered"].to_numpy(zero_copy_only=False)
            best = np.where(known, names[values.argmax(axis=1)], UNKNOWN) if len(values) else []
            level = np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0) if len(values) else []
            yield pa.RecordBatch.from_arrays(
                [batch["text"], batch["rest"], pa.array(best, pa.string()), pa.array(level, pa.float64())], ["text", "rest", *ADDED]
            )

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(text_col).alias("text"), lettered.alias("lettered"), rest_of(docs, [text_col], ADDED).alias("rest"))
    schema = rows.drop("lettered").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return restore(rows.mapInArrow(score, schema), docs.columns, {text_col: "text"}, ADDED, "rest")

"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, as
``(spark, docs, folder)``, and returns a DataFrame.  All but the last return
documents with the columns they came with.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.exact_dedup import drop_exact_copies
from shelfwise.llm.jaccard_join import keep_one_of_similar
from shelfwise.llm.jobs import tokenizer_file
from shelfwise.llm.language_id import UNKNOWN, fit_languages, predict_languages
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.passage_dedup import remove_repeated_passages
from shelfwise.session import cut_lineage


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in some language: those without a letter go."""
    known = predict_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return known.select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_similar(docs, 0.8)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the 35-word passages that the corpus holds more than once."""
    left = remove_repeated_passages(docs, 35).select(docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2,048, in pieces of documents.

    What looks like a control token in a document stays text, so that no document ends a sequence.
    """
    return pack_documents(docs, tokenizer_file(), size=2048, end_id=1, plain_text=True)


STAGES = [
    ("language", with_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next begins and deleted once that is stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), replaces=docs)
    return STAGES[-1][1](spark, docs, folder)

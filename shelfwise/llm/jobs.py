"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.chat_format import format_conversations, read_back
from shelfwise.llm.exact_dedup import exact_groups
from shelfwise.llm.fill_middle import fill_in_middle, original_text
from shelfwise.llm.jaccard_join import link_similar_documents
from shelfwise.llm.language_id import fit_languages, predict_languages
from shelfwise.llm.line_dedup import drop_common_lines, index_lines
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.passage_dedup import remove_repeated_passages
from shelfwise.llm.piece_lattice import decode_pieces, encode_pieces
from shelfwise.llm.suffix_dedup import remove_earlier_copies
from shelfwise.llm.vector_dedup import link_similar_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def earlier_copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without the 50-byte strings that an earlier document holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_earlier_copies(docs, 50).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without passages of 35 words that the corpus holds twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, 35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, which of the documents with the same text stays."""
    return exact_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file(), size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then read the turns and the learned text back from the result."""
    read = read_back(format_conversations(conversations, tokenizer_file()))
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, its near duplicates of cosine 0.9 or more and their component."""
    return link_similar_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), 0.9)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its near duplicates by shared five-word sequences and their class."""
    return link_similar_documents(_table(spark, folder, "documents").select("doc_id", "text"), 0.8)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document, and a digest of the text decoded from the best."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, folder, "documents"), model, number=3)
    return decode_pieces(encoded, model).withColumn("text", F.sha2("text", 256)).withColumnRenamed("text", "decoded_sha256")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without the lines that three documents or more share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs, index_lines(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

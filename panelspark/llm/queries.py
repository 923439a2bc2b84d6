"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.decontamination import find_benchmark_passages
from panelspark.llm.main_text import extract_main_text
from panelspark.llm.line_dedup import remove_repeated_lines
from panelspark.llm.mixing import mix_sources
from panelspark.llm.nearest_vectors import find_nearest
from panelspark.llm.ngram_join import join_similar_documents
from panelspark.llm.quality_rules import RULES, abuse_rule, apply_quality_rules
from panelspark.llm.resampling import resample_documents
from panelspark.llm.snapshots import format_chats
from panelspark.llm.source_audit import audit_sources
from panelspark.llm.target_sample import sample_towards
from panelspark.llm.token_counts import count_tokens
from panelspark.llm.token_files import read_token_files, write_token_files
from panelspark.session import table_path
from panelspark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return format_chats(read_table(spark, root, "conversations"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overruns a context of 2048 tokens."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (place % 3 + 1).cast("int"))
    return documents.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document adds to a mix of one and a half times all words."""
    documents = read_table(spark, root, "documents")
    mix = mix_sources(documents, rotating_weights(documents))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document, with the figures it rests on."""
    documents = read_table(spark, root, "documents")
    return apply_quality_rules(documents, [*RULES, abuse_rule(documents, read_table(spark, root, "labels"))])


def token_digests(documents: DataFrame) -> DataFrame:
    """Write the documents' token files and return what the files hold, as a digest per document."""
    spark = documents.sparkSession
    folder = table_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), folder)
    length = F.octet_length("ids").cast("long") / 4
    return read_token_files(spark, folder).select(
        "doc_id", "start", length.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each document's ids."""
    return token_digests(read_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words lie in them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return join_similar_documents(read_table(spark, root, "documents"), width=3, percent=90)


def documents_without_shared_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    return remove_repeated_lines(read_table(spark, root, "documents"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A sample of the documents that resembles those labelled good and not toxic."""
    return resample_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return find_nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn into the sample."""
    return sample_towards(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the terms that mark each of them."""
    return audit_sources(read_table(spark, root, "documents"))

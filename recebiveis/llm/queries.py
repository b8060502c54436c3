"""Runnable jobs over a folder of corpus tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.llm.bpe_automaton import with_token_ids
from recebiveis.llm.collocations import collocations
from recebiveis.llm.decontaminate import with_leaks
from recebiveis.llm.language import declared_language, fit_trigrams, host_of, identify, plain_text
from recebiveis.llm.line_dedup import dedup_lines
from recebiveis.llm.ngram_join import similar_documents
from recebiveis.llm.page_diff import main_text
from recebiveis.llm.repeat_groups import without_repeats
from recebiveis.llm.repetition import with_repetition
from recebiveis.llm.sharding import write_shards
from recebiveis.llm.source_divergence import divergence_report
from recebiveis.llm.token_index import read_token_shards, write_token_shards
from recebiveis.session import new_run_path
from recebiveis.sources.tables import table_location

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 40


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to succinct shards and check them as read back."""
    path = new_run_path(spark, "token_shards")
    write_token_shards(corpus_table(spark, folder, "documents"), tokenizer_path(), path, END_OF_DOCUMENT)
    return read_token_shards(spark, path)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_ids(docs, tokenizer_path(), decode=True).select(
        "doc_id",
        F.col("tokens.n").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("tokens.decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has, as a digest."""
    kept = dedup_lines(corpus_table(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition figures and whether the quality rules keep it."""
    scored = with_repetition(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept longest_repeat".split()
    return scored.select("doc_id", *[f"repetition.{name}" for name in names])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(corpus_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its distance and place."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page: one row each, with ``doc_id`` or ``page_id`` set."""
    docs, pages = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "pages")
    nothing, host = F.lit(None), host_of(F.col("url"))
    texts = docs.select(
        "doc_id",
        nothing.cast("long").alias("page_id"),
        "text",
        nothing.cast("string").alias("declared"),
        nothing.cast("string").alias("suffix"),
        F.col("source").alias("host"),
    )
    sites = pages.select(
        nothing.cast("long").alias("doc_id"),
        "page_id",
        plain_text(F.col("html")).alias("text"),
        declared_language(F.col("html")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
    )
    return identify(texts.unionByName(sites), fit_trigrams(docs), ["doc_id", "page_id"])


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long byte strings that occur elsewhere too, as a digest."""
    kept = without_repeats(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word n-grams."""
    return similar_documents(corpus_table(spark, folder, "documents"), size=3, percent=90)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of nearly equal bytes; where each one is, with a checksum as read back."""
    path = new_run_path(spark, "balanced_shards")
    written = write_shards(corpus_table(spark, folder, "documents").select("doc_id", "text"), path, SHARDS)
    return written.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from every other source's, and the terms that mark it."""
    return divergence_report(corpus_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The word pairs and triples of each language that hold together most firmly."""
    return collocations(corpus_table(spark, folder, "documents"))

"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and,
but for the last, returns the columns of ``docs``; ``run`` writes the result of
each to the shared work folder and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.llm.bpe_automaton import with_token_ids
from recebiveis.llm.decontaminate import with_leaks
from recebiveis.llm.line_dedup import dedup_lines
from recebiveis.llm.ngram_join import similar_documents
from recebiveis.llm.queries import corpus_table, tokenizer_path
from recebiveis.llm.repetition import MIN_WORDS, with_repetition
from recebiveis.session import new_run_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return with_repetition(docs).filter("repetition.kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has, and documents that this leaves too short for the quality rules."""
    left = dedup_lines(docs)
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    kept = left.filter((F.col("n_dropped") == 0) | (words >= MIN_WORDS))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    others = similar_documents(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return with_leaks(docs, corpus_table(spark, sf_dir, "benchmark")).filter(F.size("leaks") == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents: their ids as little-endian unsigned 32-bit integers."""
    coded = with_token_ids(docs.select("doc_id", "lang", "source", "text"), tokenizer_path())
    return coded.select("doc_id", "lang", "source", F.col("tokens.n").alias("n_tokens"), F.col("tokens.ids").alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("bpe encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the written result."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

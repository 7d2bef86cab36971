"""Turn the documents table into packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written as Parquet and read back as the next stage's input.  All but the last
return the columns of ``docs``.  A document without a doc_id gets a negative one
made from its content, so that no stage loses or skips it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, stored
from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.language import fit_languages, held_out, identify_language
from txnrisk.llm.near_duplicates import duplicate_classes
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.pii import fit_span_model, redact


def identified(docs: DataFrame) -> DataFrame:
    """The documents, with an id made from their content where they have none."""
    made = -F.pmod(F.xxhash64(*docs.columns), F.lit((1 << 62) - 1)) - 1
    return docs.withColumn("doc_id", F.coalesce("doc_id", made).cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus teaches, and set ``lang`` to the one found."""
    docs = identified(docs)
    found = identify_language(docs, fit_languages(docs.where(~held_out()))).where("not rejected").dropDuplicates(["doc_id"])
    return docs.join(found.select("doc_id", "lang_pred"), "doc_id").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the smallest id."""
    docs = identified(docs)
    kept = duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or with other numbers and names."""
    docs = identified(docs)
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    clean = redact(docs, fit_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens: one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("personal_data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, data_dir)

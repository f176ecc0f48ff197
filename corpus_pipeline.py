"""From raw documents to tokens: clean, deduplicate, remove secrets, mix languages, encode.

Each stage takes (spark, docs, folder) and works on all rows that the one before it kept.
All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.byte_bpe import encode_texts
from churnforge.llm.near_duplicates import without_copies
from churnforge.llm.quality_rules import quality_rules
from churnforge.llm.reports import RANKS_FILE, mix_languages
from churnforge.llm.secret_scan import masked, scan_versions
from churnforge.llm.storage import stored


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns, with another text and its length."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    # The planner would move a filter below the rules and so run them twice for each text; it leaves explode in place.
    text = F.explode(F.expr("if(kept, array(if(n_lost_words > 0, clean_text, text)), array())"))
    return _with_text(quality_rules(docs), text, docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with [secret] in place of each secret."""
    found = scan_versions(docs)
    return _with_text(found, masked(F.col("text"), F.col("secret_spans")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of scarce languages more often."""
    mixed = mix_languages(docs, spark.read.parquet(f"{folder}/labels.parquet"), least=1.0)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).drop("text")


STAGES = [("quality rules", clean), ("near-duplicates", deduplicate), ("secrets", remove_secrets), ("mixing", mix), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)

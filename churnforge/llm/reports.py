"""One report for each operator over its whole table; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.byte_bpe import encode_texts
from churnforge.llm.hard_negatives import hard_negatives
from churnforge.llm.license_scan import find_licenses
from churnforge.llm.manifest import folded, row_digest, siblings, with_proofs
from churnforge.llm.mixing import copies, fit_rates, learn_domains, with_domains
from churnforge.llm.near_duplicates import near_duplicates
from churnforge.llm.ngram_model import fit, score_texts
from churnforge.llm.page_text import extract_text
from churnforge.llm.quality_rules import quality_rules
from churnforge.llm.secret_scan import RULES, scan_versions
from churnforge.llm.similar_vectors import similar_vectors
from churnforge.llm.toxicity import learn, score_toxicity
from churnforge.llm.vector_search import nearest_vectors

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks, keep_ids=False).drop("text")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return quality_rules(_table(spark, folder, "documents").select("doc_id", "text")).drop("text", "clean_text")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and where they are."""
    found = scan_versions(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secret_spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secret_spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; the one with the least id is kept."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = documents.withColumn("held_out", held_out)
    scored = score_texts(documents, fit(documents.where("not held_out")))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


TOXIC_FROM = 0.7


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn(documents, _table(spark, folder, "labels").where(~held_out), "doc_id", "toxic")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")


#: Wanted share of each language in the tokens of a corpus.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def mix_languages(documents: DataFrame, labels: DataFrame, least: float = 0.0) -> DataFrame:
    """The documents with mix_rate and mix_copies, which bring languages to their shares. Languages
    are learned from documents that labels calls good, and hold for all by their text alone."""
    domains = learn_domains(documents, labels.where("quality = 1"), tuple(LANGUAGE_SHARES), domain="lang")
    found = with_domains(documents, domains)
    rate = fit_rates(found, list(LANGUAGE_SHARES.values()), least)
    return found.withColumn("mix_rate", rate).withColumn("mix_copies", copies(F.col("mix_rate"), "doc_id", "text"))


def weigh_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the wanted shares of languages."""
    found = mix_languages(_table(spark, folder, "documents").select("doc_id", "text", "lang"), _table(spark, folder, "labels"))
    return found.select("doc_id", F.col("mix_tokens").alias("n_words"), F.col("mix_domains").alias("language_chances"), F.col("mix_rate").alias("rate"), F.col("mix_copies").alias("copies"))


def list_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried on documents of which half
    have lost their line ends since."""
    documents = _table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    now = F.when(changed & F.contains("text", F.lit("\n")), row_digest(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    rows = documents.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), now.alias("leaf_now"))
    proof = F.col("proof")
    proved = with_proofs(rows, "leaf", "source", "doc_id").withColumn("folded_root", folded(F.coalesce("leaf_now", "leaf"), proof))
    return proved.select("doc_id", "leaf", proof["subroot"].alias("subroot"), proof["root"].alias("root"), F.sha2(siblings(proof), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == proof["root"]).alias("verified"))


def mine_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with one label in seven taken to be wrong."""
    vectors = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0, label=label)


def group_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector; the one with the least id is kept."""
    found = similar_vectors(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))

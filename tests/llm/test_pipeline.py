"""The first stage of the corpus pipeline on small rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_cleaning_keeps_good_texts_and_drops_bad_lines(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good + "\nPlease accept cookies", "too short", None, ""]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.clean(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(0, good, "en", "web", len(good)), (1, good, "en", "web", len(good))]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS quality") == 1 and "Filter" not in plan


def test_mixing_reaches_the_wanted_shares_without_dropping_texts(spark, tmp_path):
    # Invented languages, each with syllables of its own; nine tenths of the texts are in one.
    syllables = {"en": ["tha", "ing", "wor"], "de": ["sch", "ein", "ung"], "es": ["los", "cio", "que"], "fr": ["eau", "oix", "lle"]}
    pick = random.Random(3)
    langs = ["en"] * 540 + ["de", "es", "fr"] * 20
    texts = [" ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(50)) for lang in langs]
    rows = [(i, text, lang, "web", len(text)) for i, (text, lang) in enumerate(zip(texts, langs))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("texts")).collect()
    total = sum(r.n for r in mixed)
    assert {r.lang: r.n / total for r in mixed} == pytest.approx({"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, abs=0.02)
    assert sum(r.texts for r in mixed) == len(rows)

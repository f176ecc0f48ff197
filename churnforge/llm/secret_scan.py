"""Secrets in every version of every file, each distinct text scanned once.

A ledger holds, for each content address and rule version, what the scan found.
A run scans only texts whose address the ledger lacks under the present rules,
appends their findings, and joins the ledger back to all paths. Everything is
built from SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.storage import fresh_path


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  #: the part whose length counts
    least: int = 0


#: Matches are leftmost and don't overlap within a kind; those with too short a part are dropped.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"(ghp|gho|ghs|ghu|glpat|xoxb|xoxp)[_-][A-Za-z0-9-]{20,}"),
)

SPANS = "array<struct<start:long,kind:int,end:long>>"


def rule_version(rules: tuple[Rule, ...]) -> str:
    """Changes with any rule, so that all texts are scanned again under the new ones."""
    import hashlib

    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Where a rule matches, in code points: the text between matches tells how far apart they are."""
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("part"),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["part"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, step)["spans"]).otherwise(F.array().cast(SPANS))


def scan_versions(df: DataFrame, text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add secret_spans array<struct<start, kind, end>> to each row, sorted: code points, end
    exclusive, kind the rule's number. A null text counts as empty.

    `ledger` is the folder of earlier runs' findings, which grows by this run's; without
    one the run starts a new ledger. A column named secret_spans is replaced; all others
    stay, and so does every row.
    """
    spark, version = df.sparkSession, rule_version(rules)
    ledger = ledger or fresh_path(spark, "secret-ledger")
    df = df.drop("secret_spans")
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    address = F.unhex(F.sha2(own, 256))
    blobs = df.select(address.alias("blob"), own.alias("text"))
    try:
        seen = spark.read.parquet(ledger).where(F.col("rules") == version)
        blobs = blobs.join(seen, "blob", "left_anti")
    except Exception as missing:  # a new ledger
        if "PATH_NOT_FOUND" not in str(missing):
            raise
    spans = F.array_sort(F.concat(*(_spans(F.col("text"), i, rule) for i, rule in enumerate(rules))))
    blobs.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rules"), spans.alias("secret_spans")).write.mode("append").parquet(ledger)
    found = spark.read.parquet(ledger).where((F.col("rules") == version) & (F.size("secret_spans") > 0))
    # Two runs at once may both add a text.
    found = found.dropDuplicates(["blob"]).select(F.col("blob").alias("secret_blob"), "secret_spans")
    names = [F.col(f"`{c}`") for c in df.columns]
    return df.withColumn("secret_blob", address).join(found, "secret_blob", "left").select(*names, F.coalesce("secret_spans", F.array().cast(SPANS)).alias("secret_spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by [secret]; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(x["start"] - done["at"], F.lit(0)).cast("int"))
        new = F.when(x["start"] >= done["at"], F.concat(done["text"], gap, F.lit("[secret]"))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), new.alias("text"))

    whole = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)

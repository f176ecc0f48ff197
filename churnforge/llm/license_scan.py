"""License notices in texts: names by their wording, passages by MinHash over overlapping windows.

A notice such as "released under the MIT or the GPL, version 2" is found by its words, and the
version beside a name decides between versions of one license. Passages of the licenses' own
texts are looked for in windows as long as themselves, of which each overlaps the next by
seven eighths. A window and a passage meet if any of BANDS minhashes is equal: at a similarity
of one half all but one in 60,000 do. Exact containment of the passage's five-word shingles
then decides. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import bound
from churnforge.llm.license_texts import PASSAGES

SHINGLE, BANDS, CONTAINED = 5, 16, 0.75

#: Licenses and the names they go by, in lower case without punctuation; longer names come first.
NAMES = {
    "AGPL": r"(?:gnu )?(?:affero general public license|affero gpl|agpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public license|(?:lesser|library) gpl|lgpl)",
    "GPL": r"(?:gnu )?(?:general public license|gpl)",
    "GFDL": r"(?:gnu )?(?:free documentation license|gfdl|fdl)",
    "MPL": r"(?:mozilla public license|mpl)",
    "EPL": r"(?:eclipse public license|epl)",
    "CDDL": r"(?:common development and distribution license|cddl)",
    "Apache": r"(?:apache software license|apache license|apache(?= (?:version|v|[12]))|asl)",
    "Artistic": r"(?:perl )?artistic license",
    "BSL": r"(?:boost software license|boost license|bsl)",
    "CC0": r"(?:creative commons (?:cc0|zero)|cc0|cc zero)",
    "CC-BY-NC-SA": r"(?:creative commons attribution non ?commercial share ?alike|(?:cc|creative commons) by nc sa)",
    "CC-BY-NC-ND": r"(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?|(?:cc|creative commons) by nc nd)",
    "CC-BY-NC": r"(?:creative commons attribution non ?commercial|(?:cc|creative commons) by nc)",
    "CC-BY-SA": r"(?:creative commons attribution share ?alike|(?:cc|creative commons) by sa)",
    "CC-BY-ND": r"(?:creative commons attribution no ?deriv(?:ative)?s?(?: works)?|(?:cc|creative commons) by nd)",
    "CC-BY": r"(?:creative commons attribution|(?:cc|creative commons) by)",
    "BSD-2-Clause": r"(?:(?:2|two) clause bsd|(?:simplified|freebsd) bsd|bsd (?:2|two) clause|simplified bsd)",
    "BSD-3-Clause": r"(?:(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd (?:3|three) clause)",
    "BSD": r"bsd",
    "MIT": r"(?:mit|expat|x11)",
    "ISC": r"isc",
    "Zlib": r"zlib(?: libpng)?",
    "Unlicense": r"unlicense",
    "WTFPL": r"(?:wtfpl|do what the fuck you want to public license)",
}
#: A version before or behind a name. Words are split at points, so 2.1 is "2 1".
NUMBER = r"[1-9](?: [0-9](?= |$))?"
BEFORE = rf"(?:version {NUMBER}(?: or (?:any )?later)? of the )?"
BEHIND = rf"(?:(?: license| international| unported| generic)*(?: as published by the free software foundation)?(?: either)?(?: version | ver | v ?|v| ){NUMBER}(?= |$))?"
NAMED = rf"{BEFORE}(?:{'|'.join(NAMES.values())}){BEHIND}(?= |$)"
#: What makes a name a notice, not a mere mention.
LEAD = (
    r"(?:(?:this \w+ is )?(?:(?:dual |double )?(?:licensed|released|distributed|available|published|provided|redistribute it and or modify it) )?under (?:either )?(?:of )?(?:the |an? )?(?:(?:terms(?: and conditions)?|conditions) of (?:either )?(?:the |an? )?)?"
    r"|subject to the terms of the |spdx license identifier |licen[sc]e )"
)
NOTICE = rf"(?<= ){LEAD}{NAMED}(?:(?: license)?(?: and or| or| and)(?: at your option)?(?: under)?(?: the| an?)? {NAMED})*"


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order."""
    run = lambda found: lambda x, i: F.xxhash64(x, *(F.get(found, i + k) for k in range(1, SHINGLE)))
    runs = lambda found: F.slice(F.transform(found, run(found)), F.lit(1), F.greatest(F.size(found) - SHINGLE + 1, F.lit(0)))
    return bound(_words(text), runs)


def _bands(shingles: Column) -> Column:
    return F.array(*(F.xxhash64(F.lit(k), F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(k))))) for k in range(BANDS)))


def _license(name: Column) -> Column:
    """The license that a name with its version stands for, such as GPL-2.0; without a version, GPL."""
    family = F.coalesce(*(F.when(name.rlike(rf"(?:^| ){pattern}(?=v?[0-9]| |$)"), F.lit(license)) for license, pattern in NAMES.items()))
    bare = F.regexp_replace(name, r"(?:cc0|x11|[23] clause|clause [23])", "")
    major, minor = (F.regexp_extract(bare, r"(?:^| |v|l)([1-9])(?: ([0-9]))?(?= |$)", k) for k in (1, 2))
    version = F.when((major == "") | family.rlike("^(BSD|MIT|ISC|Zlib|Unlicense|WTFPL)"), "").otherwise(F.concat(F.lit("-"), major, F.lit("."), F.when(minor == "", "0").otherwise(minor)))
    return F.concat(family, version)


def _named(rows: DataFrame) -> DataFrame:
    """(id, text_key, license, at, contained) of notices that name their license."""
    # Every notice has one of these words; the words of other texts need not be split.
    rows = rows.where(F.col("text").rlike(r"(?i)licen[sc]e|\bunder\b"))
    line = F.concat(F.lit(" "), F.array_join(_words(F.col("text")), " "))
    place = lambda x, notice: F.regexp_count(F.left(x, F.instr(x, F.concat(F.lit(" "), notice)) - 1), F.lit(" "))
    notices = bound(line, lambda x: F.transform(F.array_distinct(F.regexp_extract_all(x, F.lit(NOTICE), F.lit(0))), lambda y: F.struct(y.alias("notice"), place(x, y).alias("at"))))
    rows = rows.select("id", "text_key", F.inline(notices))
    rows = rows.select("id", "text_key", "at", F.explode(F.regexp_extract_all("notice", F.lit(rf"(?<= ){NAMED}"), F.lit(0))).alias("name"))
    return rows.select("id", "text_key", _license(F.col("name")).alias("license"), "at", F.lit(1.0).alias("contained"))


def _passages(rows: DataFrame, passages: dict[str, list[str]]) -> DataFrame:
    """(id, text_key, license, at, contained) of windows that hold a passage."""
    wanted = rows.sparkSession.createDataFrame([(k, p) for k, v in passages.items() for p in v], "license string, notice string").select("license", _shingles(F.col("notice")).alias("template"))
    known = wanted.collect()
    every = sorted({x for row in known for x in row.template})
    sizes = F.array(*(F.lit(x) for x in sorted({len(row.template) for row in known})))
    bands = wanted.select("license", "template", F.explode(_bands(F.col("template"))).alias("band"))

    rows = rows.select("id", "text_key", _shingles(F.col("text")).alias("shingles"))
    # Only windows that share a shingle with some passage can match. They are cut before they
    # become rows, so that none carries its whole text along.
    hits = bound(F.col("shingles"), lambda x: F.filter(F.transform(x, lambda y, i: F.when(y.isin(every), i)), lambda i: i.isNotNull()))
    rows = rows.where(F.exists("shingles", lambda x: x.isin(every))).select("*", hits.alias("hits")).select("*", F.explode(sizes).alias("size"))
    step, last = F.greatest(F.floor(F.col("size") / 8).cast("int"), F.lit(1)), F.greatest(F.size("shingles") - F.col("size"), F.lit(0))
    around = lambda i: F.transform(F.sequence(F.lit(0), F.ceil(F.col("size") / step).cast("int")), lambda k: F.greatest(F.lit(0), F.least(last, (F.floor(i / step).cast("int") - k) * step)))
    starts = F.array_distinct(F.flatten(F.transform("hits", around)))
    windows = rows.select("id", "text_key", "size", F.inline(F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice("shingles", i + 1, F.col("size")).alias("window")))))
    met = windows.select("*", F.explode(_bands(F.col("window"))).alias("band")).join(F.broadcast(bands), "band")
    contained = F.size(F.array_intersect("window", "template")) / F.size(F.array_distinct("template"))
    return met.where(F.col("size") == F.size("template")).select("id", "text_key", "license", "at", contained.alias("contained")).where(F.col("contained") >= CONTAINED)


def find_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", passages: dict[str, list[str]] = PASSAGES) -> DataFrame:
    """(id, license, contained, at) for each row and license that it holds: the largest share of
    a passage's shingles in a window, or 1 for a notice by name, and the first such place in
    words, from 0. A license without a version is left out where the text has one with it.

    A null text has no license. Rows that are repeated have repeated results only
    if their ids or texts differ. Each passage needs five words at least.
    """
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    met = _named(rows).unionByName(_passages(rows, passages))
    best = F.max(F.struct("contained", (-F.col("at")).alias("before"))).alias("best")
    found = met.groupBy("id", "text_key", "license").agg(best).groupBy("id", "text_key").agg(F.collect_list(F.struct("license", "best")).alias("all"))
    exact = lambda x: F.exists("all", lambda y: F.regexp_like(y["license"], F.concat(F.lit("^"), x["license"], F.lit("-[0-9]"))))
    found = found.select("id", F.explode(F.filter("all", lambda x: ~exact(x))).alias("one"))
    return found.select("id", F.col("one.license").alias("license"), F.col("one.best.contained").alias("contained"), (-F.col("one.best.before")).alias("at"))

"""Line-first quality rules: drop bad lines, then texts that lose too much.

Everything is built from SQL functions. Each text's words, lines and three-word
windows stay in arrays of its own row, so nothing is shuffled and a long text
costs its own length only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import bound

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Least words of a text, and the largest percentage of its words in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: A line fails with more symbols, or more exclamation marks, than this share of its words,
MAX_SYMBOLS, MAX_SHOUTS = 0.3, 0.5
#: or if it is a row of links: so many separators, and at least this share of its words.
MIN_SEPARATORS, SEPARATOR_SHARE = 3, 0.2
#: or if at least this share of its words are phrases that belong to the page rather than to its text.
PHRASE_SHARE = 0.2
#: Largest share of its words that a text may lose with its failed lines.
MAX_LOSS = 0.5
#: Placeholder text counts with all its words that follow.
LOREM = (
    "lorem ipsum dolor sit amet consectetur adipiscing adipisicing elit sed do eiusmod tempor incididunt ut labore et dolore magna aliqua enim ad minim veniam quis nostrud exercitation ullamco laboris nisi aliquip ex ea"
    " commodo consequat duis aute irure in reprehenderit voluptate velit esse cillum eu fugiat nulla pariatur excepteur sint occaecat cupidatat non proident sunt culpa qui officia deserunt mollit anim id est laborum"
)
BOILERPLATE = rf"(?i)\b(enable javascript|accept (all )?cookies|lorem ipsum(?:[\s,.]++(?:{'|'.join(LOREM.split())})\b)*+|all rights reserved|click here to (subscribe|continue))\b"


def _count(text: Column, letters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def line_passes(line: Column) -> Column:
    """Whether a line's punctuation, links and phrases are those of running text."""
    words = F.regexp_count(line, F.lit(WORD))
    separators = _count(line, "|»•·")
    return ~(
        (_count(line, SYMBOLS) > MAX_SYMBOLS * words)
        | (_count(line, "!") > MAX_SHOUTS * words)
        | ((separators >= MIN_SEPARATORS) & (separators >= SEPARATOR_SHARE * words))
        | (line.rlike(BOILERPLATE) & (F.regexp_count(F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " "), F.lit(WORD)) >= PHRASE_SHARE * words))
    )


def _repeated(words: Column) -> Column:
    """How many words lie in windows of three words that the text has twice or more."""
    mask = F.pow(F.lit(2), F.ceil(F.log2(F.size(words) + 1))).cast("long") - 1
    three = F.lit(3).cast("long")

    def repeated(m: Column) -> Column:
        # A window's hash with its place in the lowest bits: sorted, equal windows are neighbours.
        window = lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(m)).bitwiseOR(i.cast("long"))
        runs = F.sort_array(F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
        same = lambda r, x, i: F.coalesce(x.bitwiseXOR(F.get(r, i)).between(F.lit(0), m), F.lit(False))
        near = bound(runs, lambda r: F.filter(r, lambda x, i: same(r, x, i - 1) | same(r, x, i + 1)))
        places = F.sort_array(F.transform(near, lambda x: x.bitwiseAND(m)))
        covered = bound(places, lambda p: F.transform(p, lambda x, i: F.least(three, F.coalesce(F.get(p, i + 1) - x, three))))
        return F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)

    return bound(mask, repeated)


def quality_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """Judge each row's whole text; a null text has no words and fails.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), base_failed,
    clean_text (the lines that pass, in order), n_lost_words (long) and kept. Columns of
    these names are replaced; all others stay, and so does every row.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "n_lost_words", "kept"]
    df = df.drop(*({*added, "quality"} - {text}))
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    arrays = F.struct(F.regexp_extract_all(own, F.lit(WORD), F.lit(0)).alias("words"), F.filter(F.split(own, "\n"), lambda x: F.translate(x, SPACES, "") != "").alias("lines"))
    counted = bound(arrays, lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.length(F.translate(own, SPACES, "")).cast("long").alias("word_chars"),
        _count(own, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated(x["words"]).alias("n_repeat_words"),
        F.array_join(F.filter(x["lines"], line_passes), "\n").alias("clean_text"),
    ))
    lost = bound(counted, lambda x: F.struct(
        *(x[name].alias(name) for name in added[:6]),
        ((x["n_words"] < MIN_WORDS) | (100 * x["n_repeat_words"] > MAX_REPEATED * x["n_words"])).alias("base_failed"),
        (x["n_words"] - F.regexp_count(x["clean_text"], F.lit(WORD))).alias("n_lost_words"),
    ))
    judged = bound(lost, lambda x: F.struct(*(x[name].alias(name) for name in added[:8]), (~x["base_failed"] & (x["n_lost_words"] <= MAX_LOSS * x["n_words"])).alias("kept")))
    rest = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*rest, judged.alias("quality")).select(*rest, *(F.col("quality")[name].alias(name) for name in added))

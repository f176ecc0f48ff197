"""Batch ingest of the raw CSV export lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnforge.functions.columns import DATA_COLS
from churnforge.session import scratch_dir
from churnforge.sources.exports import header_problems, read_ingest, write_ingest
from churnforge.sources.tables import read_table


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and extra header names of each export file, ignoring order."""
    return header_problems(read_table(spark, folder, "export_lines"))


EXPORT_HEADER_CHECK_SQL = """
WITH h AS (SELECT file_name, list_distinct(list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                                                         lambda x: trim(x))) AS names
           FROM export_lines WHERE line_no = 1),
e AS (SELECT unnest(['""" + "', '".join(DATA_COLS) + """']) AS name)
SELECT file_name, name AS "column", 'missing' AS status FROM h, e WHERE NOT list_contains(names, name)
UNION ALL
SELECT file_name, n AS "column", 'extra' FROM (SELECT file_name, unnest(names) AS n FROM h)
WHERE n NOT IN (SELECT name FROM e)
"""


def export_file_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed subscriber records parsed from the export lines; rejects and bad files are written aside."""
    out = out or scratch_dir(spark, f"export_ingest-{uuid.uuid4().hex[:12]}")
    write_ingest(read_table(spark, folder, "export_lines"), out)
    return read_ingest(spark, out)


# Header positions per valid file, then each field by its header position; tokens NA, NaN, null, N/A and
# the empty field are missing; integers and decimals must match their patterns; Y must be 0 or 1.
_FIELDS = "list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: trim(x))"
_COLS = [f"V{i}" for i in range(1, 21)] + ["Y"]
_DOUBLES = {"V8", "V10", "V11", "V13", "V14", "V16", "V17", "V19"}


def _field(c: str) -> str:
    v = f"f[list_position(h, '{c}')]"
    return f"CASE WHEN {v} IN ('NA', 'NaN', 'null', 'N/A', '') THEN NULL ELSE {v} END"


EXPORT_FILE_INGEST_SQL = """
WITH hdr AS (SELECT file_name, """ + _FIELDS + """ AS h FROM export_lines WHERE line_no = 1),
good AS (SELECT * FROM hdr WHERE len(h) = 21 AND len(list_distinct(h)) = 21
         AND len(list_filter(h, lambda x: x NOT IN (""" + ", ".join(f"'{c}'" for c in _COLS) + """))) = 0),
body AS (SELECT l.file_name, l.line_no, """ + _FIELDS + """ AS f, g.h FROM export_lines l JOIN good g USING (file_name)
         WHERE l.line_no > 1 AND trim(regexp_replace(l.line, '\\r$', '')) <> ''),
vals AS (SELECT file_name, line_no, len(f) AS n, """ + ", ".join(f"{_field(c)} AS s_{c}" for c in _COLS) + """ FROM body)
SELECT file_name, line_no, """ + ", ".join(
    f"s_{c}::DOUBLE AS {c}" if c in _DOUBLES else f"s_{c}::BIGINT AS {c}" for c in _COLS) + """
FROM vals
WHERE n = 21 AND """ + " AND ".join(
    f"(s_{c} IS NULL OR regexp_full_match(s_{c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))" if c in _DOUBLES
    else f"(s_{c} IS NULL OR (regexp_full_match(s_{c}, '[+-]?[0-9]+') AND TRY_CAST(s_{c} AS BIGINT) IS NOT NULL))"
    for c in _COLS) + """ AND s_Y IS NOT NULL AND s_Y IN ('0', '1', '+0', '+1', '-0')
"""

"""Raw export parsing on lines built here; the dirty cases are made up for the test."""

from churnforge.functions.columns import DATA_COLS
from churnforge.sources.exports import header_problems, parse_lines

HEADER = ",".join(DATA_COLS)
GOOD = "49,113,647,3007297272,0,1,11,237.8,109,40.43,246.9,107,20.99,225.2,112,10.13,9.9,4,2.67,1,1"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parse_rules(spark):
    reordered = ",".join(["Y"] + DATA_COLS[:-1])
    files = {
        "a.csv": [HEADER + "\r", GOOD + "\r", GOOD.replace("237.8", " NA "), GOOD.replace(",647,", ",N/A,"),
                  GOOD.replace(",109,", ",97O,"), GOOD[:-2] + ",2", GOOD + "," + GOOD, GOOD[:20], "   ",
                  GOOD.replace("237.8", "NaN").replace(",647,", ",,")],
        "b.csv": [reordered, "0," + GOOD[:-2]],
        "c.csv": [HEADER.replace(",V19", ""), GOOD],
    }
    acc, rej, bad = parse_lines(_lines(spark, files))
    got = {(r.file_name, r.line_no): r for r in acc.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 10), ("b.csv", 2)}
    assert got[("a.csv", 2)].V8 == 237.8 and got[("a.csv", 2)].Y == 1
    assert got[("a.csv", 3)].V8 is None and got[("a.csv", 4)].V3 is None
    assert got[("a.csv", 10)].V8 is None and got[("a.csv", 10)].V3 is None
    assert got[("b.csv", 2)].Y == 0 and got[("b.csv", 2)].V1 == 49
    reasons = {(r.file_name, r.line_no): r.reason for r in rej.collect()}
    assert reasons == {("a.csv", 5): "bad integer", ("a.csv", 6): "bad label", ("a.csv", 7): "field count",
                       ("a.csv", 8): "field count"}
    assert [r.file_name for r in bad.collect()] == ["c.csv"]


def test_header_problems(spark):
    files = {"ok.csv": [",".join(reversed(DATA_COLS))], "bad.csv": [HEADER.replace(",V19", "") + ",V21,V21"]}
    got = sorted((r.file_name, r.column, r.status) for r in header_problems(_lines(spark, files)).collect())
    assert got == [("bad.csv", "V19", "missing"), ("bad.csv", "V21", "extra")]


def test_ingest_against_reference_sql(spark, sf01, odd_dir):
    from churnforge.plans import ingest_reports as I
    from oracle import assert_same
    for folder in (sf01, odd_dir):
        assert_same(I.export_file_ingest(spark, folder), I.EXPORT_FILE_INGEST_SQL, folder)
        assert_same(I.export_header_check(spark, folder), I.EXPORT_HEADER_CHECK_SQL, folder)

"""Byte-level ingest: offsets, terminators, charsets and malformed lines."""

import datetime as dt

from pyspark.sql import functions as F

from shiftbook import schemas
from shiftbook.sources import inbox, punch_lines, roster_lines
from shiftbook.sources.lines import parse_lines


def _lines(spark, files):
    """files: {path: [raw bytes of each line]} -> (files df with file_seq, feed_lines df)."""
    listing = [(p, dt.datetime(2024, 1, 31, 6, i), sum(len(x) for x in ls)) for i, (p, ls) in enumerate(files.items())]
    feed_files = spark.createDataFrame(listing, schemas.FEED_FILES)
    feed_lines = spark.createDataFrame(
        [(p, i, bytearray(x)) for p, ls in files.items() for i, x in enumerate(ls)], schemas.FEED_LINES
    )
    manifest = inbox.file_manifest(feed_files)
    _lines.feed_lines = feed_lines
    return manifest, inbox.read_lines(manifest, feed_lines)


def test_terminators_and_skips(spark):
    _, lines = _lines(
        spark,
        {
            "/in/a.txt": [b"0000000001230240131054500\r\n", b"0000000001230240131140201\n", b"EOF"],
            "/in/b.txt": [b"0000000001230240131054500"],
        },
    )
    got = {(r["path"], r["line_no"]): (bytes(r["content"]), r["skipped"]) for r in lines.collect()}
    assert got[("/in/a.txt", 0)] == (b"0000000001230240131054500", False)
    assert got[("/in/a.txt", 1)] == (b"0000000001230240131140201", False)
    assert got[("/in/a.txt", 2)] == (b"EOF", True)
    assert got[("/in/b.txt", 0)] == (b"0000000001230240131054500", False)


def test_manifest_order_breaks_ties_by_path(spark):
    same = dt.datetime(2024, 1, 31, 6, 0)
    files = spark.createDataFrame(
        [("/in/b.txt", same, 1), ("/in/a.txt", same, 1), ("/in/c.txt.bak", same, 1), ("/in/0.txt", same.replace(hour=5), 1)],
        schemas.FEED_FILES,
    )
    got = [r["path"] for r in inbox.file_manifest(files).orderBy("file_seq").collect()]
    assert got == ["/in/0.txt", "/in/a.txt", "/in/b.txt"]


def test_punch_parsing_and_reasons(spark):
    _, lines = _lines(
        spark,
        {
            "/in/p.txt": [
                b"0000000001230240131054500\n",
                b"0000000001230240131004501\n",
                b"00000000012302401310545\n",
                b"00000000X1230240131054500\n",
                b"0000000001230240231054500\n",
                b"0000000001230240131247100\n",
                b"0000000001230240131096300\n",
                b"0000000001230240131054502\n",
                b"\x85\r00000001230240131054500\n",
            ]
        },
    )
    parsed = punch_lines.parse_punch_lines(lines.filter(~F.col("skipped")))
    got = {r["line_no"]: r for r in parsed.collect()}
    assert got[0]["reason"] is None and got[0]["employee_id"] == 123 and got[0]["work_date"] == dt.date(2024, 1, 31)
    assert got[0]["clock"] == "0545" and got[0]["direction"] == 0
    assert got[1]["clock"] == "0045" and got[1]["direction"] == 1
    assert [got[i]["reason"] for i in range(2, 7)] == ["short", "bad_number", "bad_date", "bad_clock", "bad_clock"]
    assert got[7]["reason"] is None and got[7]["direction"] == 2
    assert got[8]["reason"] is None and got[8]["employee_id"] == 123


# Names, numbers and dates in these lines are made up for the test.
def _roster_line(emp=b"00123", name=b"KOWALSKI JAN", code=b"   ", date=b"31.01.2024", extra=b""):
    return emp + b" " + name.ljust(30) + b" 100001 2 " + code + b" " + date + b" 102 100" + extra + b"\r\n"


def test_roster_parsing_names_and_codes(spark):
    _, lines = _lines(
        spark,
        {
            "/in/r.txt": [
                _roster_line(),
                _roster_line(emp=b"00124", name=b"O'NEIL ANNA MARIA", code=b"010"),
                _roster_line(emp=b"00125", name=b"\x8cLIWA \xa6ONIA", code=b"X1 "),
                _roster_line(emp=b"00126", name=b"NOWAK  PIOTR", code=b" 10"),
                _roster_line(emp=b"0012A"),
                _roster_line(date=b"31-02-2024"),
                _roster_line(date=b"31/01/2024", code=b"000", extra=b" EXTRA FIELDS"),
                b"00127 SHORT\n",
                _roster_line(name=b"\x81BC DEF"),
                _roster_line(date=b"31\x8501\x852024"),
            ]
        },
    )
    parsed = roster_lines.parse_roster_lines(lines.filter(~F.col("skipped")))
    got = {r["line_no"]: r for r in parsed.collect()}
    assert got[0]["full_name"] == "KOWALSKI JAN" and got[0]["absence_code"] == "0"
    assert got[0]["cost_center"] == "100001" and got[0]["worker_type"] == "2"
    assert got[0]["schedule_code"] == "102" and got[0]["plant"] == "100" and got[0]["work_date"] == dt.date(2024, 1, 31)
    assert got[1]["full_name"] == "O NEIL ANNA" and got[1]["absence_code"] == "010"
    assert got[2]["full_name"] == "ŚLIWA ŚONIA" and got[2]["absence_code"] == "0"
    assert got[3]["full_name"] == "NOWAK" and got[3]["absence_code"] == "10"
    assert got[4]["reason"] == "bad_number"
    assert got[5]["reason"] == "bad_date"
    assert got[6]["reason"] is None and got[6]["absence_code"] == "000"
    assert got[7]["reason"] == "short"
    assert got[8]["full_name"] == "\ufffdBC DEF"
    assert got[9]["reason"] is None and got[9]["work_date"] == dt.date(2024, 1, 31)


def test_route_by_first_line(spark):
    files, lines = _lines(
        spark,
        {
            "/in/roster.txt": [_roster_line()],
            "/in/badge.txt": [b"0000000001230240131054500\n"],
            "/in/header.txt": [b"READER EXPORT FILE\n", b"0000000001230240131054500\n"],
            "/in/blank_first.txt": [b"\n", _roster_line()],
        },
    )
    routes = {r["path"]: r["kind"] for r in inbox.route_files(files, _lines.feed_lines).collect()}
    assert routes == {
        "/in/roster.txt": "roster",
        "/in/badge.txt": "punch",
        "/in/header.txt": "roster",
        "/in/blank_first.txt": "punch",
    }


def test_only_rejects_keep_their_bytes(spark):
    """A made-up good line and one with a letter of another charset in its number."""
    good, bad = b"0000000001230240131054500", b"00000000012\xb30240131054500"
    _, lines = _lines(spark, {"/in/a.txt": [good, bad]})
    rows = parse_lines(lines.withColumn("kind", F.lit("punch"))).orderBy("line_no").collect()
    assert [(r["reason"], r["content"] and bytes(r["content"])) for r in rows] == [(None, None), ("bad_number", bad)]


def test_a_line_is_dated_once(spark):
    """Each layout's date is worked out in one place, however many fields and checks use it."""
    text = "string(id)"
    lines = spark.range(1).selectExpr(
        f"{text} path", "int(id) line_no", "int(id) file_seq", f"{text} kind", f"binary({text}) content", "id > 5 skipped"
    )
    plan = parse_lines(lines)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("as date)") == 2

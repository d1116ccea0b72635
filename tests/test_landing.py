import datetime as dt

from rosterstar.plans.evidence import count_type_evidence
from rosterstar.sources.landing import HEADER, classify_lines

# Made-up extract lines exercising each landing rule.
LINES = [
    (1, HEADER),
    (2, '1,"Doe, Jane ""JJ""",F,1980-01-02,2005-06-07,Active,,21,1,1,1,1,1,5001,1'),
    (3, "2,Smith,M,1980-01-02,2005-06-07,Active,2010-01-01,21.0,1.0,1.0,1.0,1.0,1.0,5001.0,1.0\r"),
    (4, ""),
    (5, "3,Bad,M,31/02/1988,2005-06-07,Active,,21,1,1,1,1,1,5001,1"),
    (6, "4,Short,M,1980-01-02,2005-06-07,Active,,21,1,1,1,1,1,5001"),
    (7, "5,Long,M,1980-01-02,2005-06-07,Active,,21,1,1,1,1,1,5001,1,9"),
    (8, "6,Text,M,1980-01-02,2005-06-07,Active,,x,1,1,1,1,1,5001,1"),
    (9, "7,Big,M,1980-01-02,2005-06-07,Active,,2147483648,1,1,1,1,1,5001,1"),
    (10, "8,Leap,M,2023-02-29,2005-06-07,Active,,21,1,1,1,1,1,5001,1"),
    (11, ",No id,M,,,,,,,,,,,,"),
]


def classified(spark, header=HEADER):
    rows = [("f.csv", n, header if n == 1 else line, dt.datetime(2026, 1, 5, 2)) for n, line in LINES]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string, landed_at timestamp")
    return {r.line_no: r for r in classify_lines(df).collect()}


def test_kinds_reasons_and_values(spark):
    c = classified(spark)
    assert c[1].kind == "header" and c[1].header_ok
    assert c[2].kind == "valid" and c[2].name == 'Doe, Jane "JJ"' and c[2].wef_date is None
    assert c[3].kind == "valid" and c[3].qual_id == 21 and c[3].level_id == 1
    assert c[4].kind == "blank"
    assert [c[n].reason for n in (5, 6, 7, 8, 9, 10)] == ["bad_date", "field_count", "field_count", "bad_integer", "bad_integer", "bad_date"]
    assert c[11].kind == "valid" and c[11].id is None and c[11].name == "No id"


def test_header_with_byte_order_mark_is_not_ok(spark):
    assert not classified(spark, "﻿" + HEADER)[1].header_ok
    assert not classified(spark, HEADER.upper())[1].header_ok
    assert classified(spark, HEADER + "\r")[1].header_ok


def test_text_after_a_closing_quote_is_kept_and_line_ends_are_strict(spark):
    # Made-up lines; expected values follow from the rules for a line.
    rest = "M,1980-01-02,2005-06-07,Active,,21,1,1,1,1,1,5001"
    rows = [("f.csv", 2, f'1,"Doe" Jr,{rest},1', None), ("f.csv", 3, f"2,Doe,{rest},1\r\r", None), ("f.csv", 4, f'3,"a,b",{rest},1\r', None)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string, landed_at timestamp")
    got = {r.line_no: (r.kind, r.reason, r.name) for r in classify_lines(lines).collect()}
    assert got == {2: ("valid", None, '"Doe" Jr'), 3: ("invalid", "bad_integer", "Doe"), 4: ("valid", None, "a,b")}


def _python_reason(text):
    """Brute-force version of the landing rules with Python's csv module."""
    import csv
    import re

    fields = next(csv.reader([text]))
    if len(fields) != 15:
        return "field_count"
    for i in (0, 7, 8, 9, 10, 11, 12, 13, 14):
        v = fields[i]
        if v == "":
            continue
        if not re.fullmatch(r"-?[0-9]+(\.0)?", v):
            return "bad_integer"
        n = int(v[:-2] if v.endswith(".0") else v)
        limit = 2**63 if i == 0 else 2**31
        if not -limit <= n < limit:
            return "bad_integer"
    for i in (3, 4, 6):
        v = fields[i]
        if v == "":
            continue
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                raise ValueError
            dt.date.fromisoformat(v)
        except ValueError:
            return "bad_date"
    return None


def test_classification_matches_python_csv_on_odd_rows(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/landing_lines.parquet")
    got = {(r.file, r.line_no): r.reason for r in classify_lines(lines).where("kind in ('valid', 'invalid')").collect()}
    want = {}
    for r in lines.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        want[(r.file, r.line_no)] = _python_reason(text)
    assert got == want


def test_only_whole_files_are_admitted(spark, sf01, tmp_path):
    """Statuses of real files against a plain count, and each status on made-up files."""
    from zlib import crc32

    from rosterstar.plans.landing import admit_landed_files, file_admission

    # Made up for the test: files that arrived whole, cut, changed, longer, not at all, and without a declaration.
    texts = {"whole": ["﻿id", "é\r", ""], "cut": ["a"], "changed": ["a", "b"], "longer": ["a", "b"], "stray": ["a"]}
    total = lambda lines: sum(crc32(x.encode()) for x in lines)
    lines = spark.createDataFrame([(f, i, x) for f, t in texts.items() for i, x in enumerate(t, 1)], "file string, line_no long, line string")
    declared = {"whole": texts["whole"], "cut": ["a", "b"], "changed": ["a", "c"], "longer": ["a"], "absent": ["a"]}
    manifest = spark.createDataFrame([(f, len(t), total(t)) for f, t in declared.items()] * 2, "file string, line_count long, crc_total long")
    found = {r.file: tuple(r)[1:] for r in file_admission(lines, manifest).collect()}
    assert found == {"whole": (3, 3, "complete"), "cut": (1, 2, "truncated"), "changed": (2, 2, "altered"), "longer": (2, 1, "altered"), "absent": (0, 1, "missing"), "stray": (1, None, "undeclared")}

    files = admit_landed_files(spark, sf01, str(tmp_path / "zone")).collect()
    landed = {}
    for r in spark.read.parquet(f"{sf01}/landing_lines.parquet").select("file", "line").toLocalIterator():
        landed.setdefault(r.file, []).append(r.line)
    declared = {r.file: r for r in spark.read.parquet(f"{sf01}/landing_manifest.parquet").collect()}
    assert {r.file for r in files} == landed.keys() | declared.keys()
    whole = {f for f, t in landed.items() if f in declared and (len(t), total(t)) == (declared[f].line_count, declared[f].crc_total)}
    assert whole == {r.file for r in files if r.status == "complete"} and whole


def test_type_evidence_counts_without_sorting_values(spark):
    # Made-up lines of two fields; the last has three.
    lines = ["a,b", "1,x", ",2020-02-30", "-2.5,2020-02-29", "", "y,7", "1,2,3"]
    df = spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(lines, 1)], "file string, line_no bigint, line string")
    found = count_type_evidence(df, ["a", "b"])
    assert "Sort [" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "date", 0, 3, "1", "f.csv", 2), ("a", "decimal", 2, 1, "y", "f.csv", 6), ("a", "integer", 1, 2, "-2.5", "f.csv", 4),
        ("b", "date", 1, 3, "x", "f.csv", 2), ("b", "decimal", 1, 3, "x", "f.csv", 2), ("b", "integer", 1, 3, "x", "f.csv", 2)]

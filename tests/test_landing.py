"""Landing CSV parsing checked against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import os
import re

from pyspark.sql import functions as F

from ledgerline.schemas import FOLDER_FIELDS, expected_header
from ledgerline.sources import landing
from pyspark.sql.types import LongType
from ledgerline.functions import csvtext

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def py_value(text, dtype):
    """Brute-force typing of one field, the rule the Spark expressions implement."""
    if text is None or text == "":
        return None
    kind = dtype.typeName()
    try:
        if kind == "string":
            return text
        if kind in ("long", "integer"):
            if not INT.match(text):
                return None
            v = int(text)
            bits = 63 if kind == "long" else 31
            return v if -(2**bits) <= v < 2**bits else None
        if kind == "double":
            return float(text) if DEC.match(text) else None
        if kind == "date":
            return dt.date.fromisoformat(text) if DATE.match(text) else None
        if kind == "timestamp":
            if not TS.match(text):
                return None
            base, _, frac = text.partition(".")
            value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
            return value.replace(microsecond=int((frac + "000000")[:6])) if frac else value
        if kind == "boolean":
            return {"true": True, "false": False}.get(text.lower())
    except ValueError:
        return None
    raise AssertionError(kind)


def py_fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))


def test_parse_lines_matches_python(spark, data_root):
    tables = f"{data_root}/odd"
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    lines = spark.read.parquet(f"{tables}/landing_lines.parquet")
    folders = {r.file_path: r.folder for r in files.collect()}
    expected = {}
    for r in lines.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_number <= 1 or text == "":
            continue
        fields = FOLDER_FIELDS[folders[r.file_path]]
        raw = py_fields(text)
        values = tuple(py_value(raw[i] if i < len(raw) else None, t) for i, (_, t) in enumerate(fields))
        expected[(r.file_path, r.line_number)] = values
    for folder, fields in FOLDER_FIELDS.items():
        got = landing.parse_folder(files, lines, folder).collect()
        for row in got:
            key = (row.file_path, row.line_number)
            assert tuple(row)[2:] == expected.pop(key), key
    assert expected == {}


def test_malformed_lines_match_python(spark, data_root):
    tables = f"{data_root}/odd"
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    lines = spark.read.parquet(f"{tables}/landing_lines.parquet")
    folders = {r.file_path: r.folder for r in files.collect()}
    expected = set()
    for r in lines.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_number <= 1 or text == "":
            continue
        fields = FOLDER_FIELDS[folders[r.file_path]]
        raw = py_fields(text)
        if len(raw) != len(fields):
            expected.add((r.file_path, r.line_number, len(raw), "field_count"))
        elif any(v != "" and py_value(v, t) is None for v, (_, t) in zip(raw, fields)):
            expected.add((r.file_path, r.line_number, len(raw), "bad_value"))
    got = {(r.file_path, r.line_number, r.field_count, r.reason) for r in landing.malformed_lines(files, lines).collect()}
    assert got == expected
    assert expected, "the odd tables hold malformed lines"


def test_header_check(spark):
    files = spark.createDataFrame(
        [("p/a.csv", "loans"), ("p/b.csv", "loans"), ("p/c.csv", "deposits"), ("p/d.csv", "customers")],
        "file_path string, folder string",
    )
    good = expected_header("loans")
    swapped = good.replace("loan_type,loan_amount", "loan_amount,loan_type")
    lines = spark.createDataFrame(
        [("p/a.csv", 1, "\ufeff" + good + "\r"), ("p/b.csv", 1, swapped), ("p/c.csv", 1, expected_header("deposits"))],
        "file_path string, line_number int, line string",
    )
    got = {r.file_path: r.header_ok for r in landing.header_check(files, lines).collect()}
    assert got == {"p/a.csv": True, "p/b.csv": False, "p/c.csv": True}


def test_read_landing_folder_numbers_lines(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "loans" / "2026").mkdir(parents=True)
    (root / "customers").mkdir()
    header = expected_header("loans")
    # Made-up loan lines for the test, one with a quoted comma and CRLF ends.
    (root / "loans" / "2026" / "a.csv").write_text(header + "\r\n" + '1,2,"home, big",5.0\r\n\r\n3,4,auto\n')
    (root / "customers" / "empty.csv").write_text("")
    (root / "customers" / "header.csv").write_text(expected_header("customers") + "\n")
    os.utime(root / "customers" / "header.csv", (0, 0))
    files, lines = landing.read_landing_folder(spark, str(root))
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_number, r.line) for r in lines.collect())
    assert got[-1] == ("header.csv", 1, expected_header("customers"))
    got = got[:-1]
    assert got == [("a.csv", 1, header + "\r"), ("a.csv", 2, '1,2,"home, big",5.0\r'), ("a.csv", 3, "\r"), ("a.csv", 4, "3,4,auto")]
    folders = {r.file_name: r.folder for r in files.collect()}
    assert folders == {"a.csv": "loans", "header.csv": "customers"}
    parsed = landing.parse_folder(files, lines, "loans").orderBy("line_number").collect()
    assert [(r.loan_id, r.loan_type, r.loan_amount) for r in parsed] == [(1, "home, big", 5.0), (3, "auto", None)]
    assert parsed[1].interest_rate is None


def test_typed_fields_edge_values(spark):
    from ledgerline.functions.csvtext import typed_field
    from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, TimestampType

    df = spark.createDataFrame(
        [("3000000000", "3000000000", "12,50", "16/03/1947", "2026-01-14 04:49:03.5", "TRUE"),
         ("zz", "-7", "N/A", "2024-02-30", "2026-01-14", "yes")],
        "a string, b string, c string, d string, e string, f string",
    )
    out = df.select(
        typed_field(F.col("a"), LongType()).alias("a"),
        typed_field(F.col("b"), IntegerType()).alias("b"),
        typed_field(F.col("c"), DoubleType()).alias("c"),
        typed_field(F.col("d"), DateType()).alias("d"),
        typed_field(F.col("e"), TimestampType()).alias("e"),
        typed_field(F.col("f"), BooleanType()).alias("f"),
    ).collect()
    assert tuple(out[0]) == (3000000000, None, None, None, dt.datetime(2026, 1, 14, 4, 49, 3, 500000), True)
    assert tuple(out[1]) == (None, -7, None, None, None, None)


def test_line_ends_and_long_quoted_fields(spark):
    text = "x" * 100_000
    lines = ["\r\r", "12\r", f'1,"{text}, ""{text}""",3']
    rows = spark.createDataFrame([(n, x) for n, x in enumerate(lines)], "n int, line string")
    found = rows.select(
        csvtext.strip_line_end(F.col("line")).alias("clean"),
        csvtext.typed_field(F.col("line"), LongType()).alias("number"),
        F.size(csvtext.split_fields(F.col("line"))).alias("fields"),
    ).collect()
    assert found[0].clean == "\r" and found[1].number is None and found[2].fields == 3


def test_fields_split_outside_quotes(spark):
    # Made-up lines for the test.
    expected = {
        "": [""],
        "a,,b": ["a", "", "b"],
        '"a, b",c': ["a, b", "c"],
        '1,a "b, c" d,3': ["1", "a b, c d", "3"],
        '"say ""a, b"", twice",""': ['say "a, b", twice', ""],
        '5" pipe,2': ['5" pipe', "2"],
        '"\u0001c,\u0001",\u0001m': ["\u0001c,\u0001", "\u0001m"],
        '"' + 'x""' * 20_000 + '",1': ['x"' * 20_000, "1"],
    }
    rows = spark.createDataFrame([(line,) for line in expected], "line string")
    found = {r.line: r.fields for r in rows.select("line", csvtext.split_fields(F.col("line")).alias("fields")).collect()}
    assert found == expected


def test_files_with_blanks_and_signs_in_their_names(spark, tmp_path):
    folder = tmp_path / "root" / "loans"
    folder.mkdir(parents=True)
    for name in ("a.csv", "b b%1+2.csv"):
        (folder / name).write_text("loan_id\n1\n")
    files, lines = landing.read_landing_folder(spark, str(tmp_path / "root"))
    assert landing.lines_of(lines, files.select("file_path")).count() == 4

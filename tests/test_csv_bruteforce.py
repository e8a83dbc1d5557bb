"""CSV jobs over the export lines against Python's csv module on the rebuilt files."""

import csv
import io
import math
import re

import regex

from conftest import SF
from firmlens.plans import csv_files
from firmlens.schema import CANONICAL_COLUMNS, LEGACY_COLUMNS, LEGACY_RATING_COLUMNS, RATING_COLUMNS

_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WS = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")


def rating(v):
    if v is None:
        return None
    t = _WS.sub("", v)
    if not _NUM.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def files_of(spark, kind):
    rows = (spark.read.parquet(f"{SF}/export_lines.parquet")
            .filter(f"file_name LIKE '%/{kind}-%'").orderBy("file_name", "line_no").collect())
    files = {}
    for r in rows:
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        files.setdefault(r.file_name, []).append((r.line_no, line))
    return files


def test_header_records_match_python_csv(spark):
    expected, long_records = {}, set()
    for f, lines in files_of(spark, "raw").items():
        records = [r for r in csv.reader(io.StringIO("\n".join(t for _, t in lines), newline="")) if r]
        header = records[0]
        for i, rec in enumerate(records[1:], 1):
            named = {h: (rec[j] if j < len(rec) else None) for j, h in enumerate(header)}
            expected[(f, i)] = tuple(named.get(c) or "" for c in CANONICAL_COLUMNS)
            if len(rec) > len(header):
                long_records.add((f, i))
    got = {(r.file_name, r.record_no): tuple(r[c] or "" for c in CANONICAL_COLUMNS)
           for r in csv_files.run_scan_csv_header(spark, SF).collect()}
    assert got == expected
    kept = {(r.file_name, r.record_no) for r in csv_files.run_scan_csv_skip_bad(spark, SF).collect()}
    assert kept == set(expected) - long_records


def _typed(columns, ratings, fields):
    out = []
    for i, c in enumerate(columns):
        v = fields[i] if i < len(fields) else None
        v = None if v in ("", "NULL") else v
        out.append(rating(v) if c in ratings else v)
    return tuple(out)


def test_typed_lines_match_python_csv(spark):
    canon, legacy = {}, {}
    for f, lines in files_of(spark, "clean").items():
        for n, t in lines:
            if t == "":
                continue
            fields = next(csv.reader([t]))
            canon[(f, n)] = _typed(CANONICAL_COLUMNS, RATING_COLUMNS, fields)
            legacy[(f, n)] = _typed(LEGACY_COLUMNS, LEGACY_RATING_COLUMNS, fields)
    got = {(r.file_name, r.line_no): tuple(r[c] for c in CANONICAL_COLUMNS)
           for r in csv_files.run_csv_to_parquet(spark, SF).collect()}
    assert got == canon
    got_legacy = {(r.file_name, r.line_no): tuple(r[c] for c in LEGACY_COLUMNS)
                  for r in csv_files.run_scan_csv_legacy_layout(spark, SF).collect()}
    assert got_legacy == legacy


def test_people_load(spark):
    rows = spark.read.parquet(f"{SF}/load_people.parquet").collect()
    got = csv_files.run_load_people_table(spark, SF)
    assert got.columns == ["id", "first_name", "last_name", "email", "age", "city"]
    assert dict(got.dtypes)["age"] == "int"

    def age(v):
        if v is None:
            return None
        t = _WS.sub("", v)
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        x = int(t)
        return x if -2**31 <= x < 2**31 else None

    expected = sorted((r.id, r.first_name, r.last_name, r.email, age(r.age), r.city) for r in rows)
    assert sorted(tuple(r) for r in got.collect()) == expected

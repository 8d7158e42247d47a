"""Landing-file parsing against Python's csv module, on made-up files with awkward layouts.

Every file below is invented for the tests.
"""

import csv
import io
import re

import pytest
from pyspark.sql import functions as F

from rostermill.sources import csv_files

WS = " \t\n\r\x0b\x0c                 　﻿"

FILES = {
    1: "Name,Email,Company\nAn,an@x.vn,Acme\nBinh,binh@y.vn,\"Beta, Inc\"\n",
    2: "﻿ Full Name , E-mail ,  \r\n\"Lê \"\"Út\"\"\",ut@z.vn,extra,more\r\n\r\n  ,  \r\nChâu\r\n",
    3: "h1,h2\n\"multi\nline\",x\n,,\n\"a\",\"\"\n",
    4: "",
    5: "\n\n",
    6: "name,name,phone\nfirst,second,0912\nonly\n",
    7: "a,b\r\n1,2\r\n3,4",
    8: " , \nx,y\n",
}


def py_scan(text):
    """Brute-force reference: header = first non-empty line's record, blank records skipped."""
    text = text[1:] if text.startswith("﻿") else text
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not recs:
        return []
    headers = [(i, h.strip(WS)) for i, h in enumerate(recs[0])]
    headers = [(i, h) for i, h in headers if h]
    if not headers:
        return []
    out = []
    n = 0
    for r in recs[1:]:
        if all(c.strip(WS) == "" for c in r):
            continue
        n += 1
        raw = {}
        for i, h in headers:
            if i < len(r):
                raw[h] = r[i]
        out.append((n, tuple(sorted(raw.items()))))
    return out


@pytest.fixture(scope="module")
def files(spark):
    rows = [(k, f"f{k}.csv", "text/csv", len(v.encode()), v) for k, v in FILES.items()]
    return spark.createDataFrame(rows, "upload_id long, file_name string, media_type string, size_bytes long, content string")


def test_csv_scan_matches_reference_parser(spark, files):
    got = {}
    for r in csv_files.csv_scan(files).collect():
        got.setdefault(int(r["batch_id"]), []).append((r["row_number"], tuple(sorted(r["raw"].items()))))
    for k, text in FILES.items():
        assert sorted(got.get(k, [])) == py_scan(text), k


def test_repeated_header_keeps_later_cell(spark, files):
    rows = {r["row_number"]: r["raw"] for r in csv_files.csv_scan(files.filter("upload_id = 6")).collect()}
    assert rows[1] == {"name": "second", "phone": "0912"}
    assert rows[2] == {"name": "only"}


def test_file_gate_reasons(spark):
    rows = [
        (1, "a.csv", "text/csv", 0, ""),
        (2, "b.csv", "text/csv", 30 * 1024 * 1024, "x,y\n1,2\n"),
        (3, "c.xlsx", "application/vnd.ms-excel", 10, "x,y\n1,2\n"),
        (4, "d.txt", "TEXT/PLAIN; charset=utf-8", 10, "x,y\n1,2\n"),
        (5, "e.CSV", None, 10, " , \n1,2\n"),
        (6, "f", "text/csv", 10, "x\n"),
        (6, "f", "text/csv", 10, "x\n"),
    ]
    df = spark.createDataFrame(rows, "upload_id long, file_name string, media_type string, size_bytes long, content string")
    got = {r["upload_id"]: (r["accepted"], r["reason"]) for r in csv_files.file_gate(df).collect()}
    assert got == {1: (False, "empty"), 2: (False, "too_large"), 3: (False, "not_csv"), 4: (True, None),
                   5: (False, "no_header"), 6: (True, None)}


def test_preview_fills_missing_cells(spark, files):
    p = csv_files.preview_rows(files.filter("upload_id = 2"))
    got = {(r["row_number"], r["position"]): r["cell"] for r in p.collect()}
    assert got == {(1, 1): 'Lê "Út"', (1, 2): "ut@z.vn", (2, 1): "Châu", (2, 2): ""}


def test_headers_positions(spark, files):
    h = csv_files.file_headers(files.filter("upload_id = 2")).orderBy("position").collect()
    assert [(r["position"], r["header"]) for r in h] == [(1, "Full Name"), (2, "E-mail")]


def test_no_python_in_parse_plan(spark, files):
    plan = csv_files.csv_scan(files)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)

"""Landing files of uploaded CSV text: gate, parse, preview.

Each landing row holds a whole file in ``content``. Parsing is done with
built-in regex and array functions, one file per row, so it runs inside
Spark's generated code and parallelizes over files:

1. records: runs of quoted sections and non-newline characters (a quoted
   section may hold commas, doubled quotes and line breaks, RFC-4180);
   empty lines produce no record;
2. cells: each record is prefixed with a comma and split into
   ``,cell`` matches, a quoted cell only when its closing quote ends the cell;
3. the first record is the header (trimmed, blank headers dropped), records
   whose cells are all blank are skipped, and the rest are numbered 1.. in
   file order.

Patterns use possessive quantifiers and unrolled quote loops, so matching
neither backtracks nor recurses per character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions.text import UNICODE_SPACE_CLASS, js_trim

MAX_FILE_BYTES = 20 * 1024 * 1024

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
RECORD_PATTERN = f'(?:{_QUOTED}|[^"\\r\\n]++)++'
CELL_PATTERN = f',({_QUOTED}(?=,|$)|[^,]*+)'
_BLANK = f"^{UNICODE_SPACE_CLASS}*$"


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    quoted = cell.rlike('^"[\\s\\S]*"$') & (F.length(cell) >= 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def _cells(record: Column) -> Column:
    """Cells of one record as array<string>, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1), _unquote)


def parsed_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_records`` (array<array<string>>, header first) to each landing file row."""
    text = F.regexp_replace(F.col(content), "^\\uFEFF", "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return files.withColumn("_records", F.transform(records, _cells))


def _header_entries(records: Column) -> Column:
    """Kept headers as array<struct<idx int, name string>>: trimmed, blank ones dropped."""
    first = F.coalesce(F.get(records, 0), F.array().cast("array<string>"))
    entries = F.transform(first, lambda h, i: F.struct(i.alias("idx"), js_trim(h).alias("name")))
    return F.filter(entries, lambda e: e["name"] != "")


def _is_blank_record(cells: Column) -> Column:
    return F.forall(cells, lambda c: c.rlike(_BLANK))


def file_headers(files: DataFrame, file_col: str = "upload_id") -> DataFrame:
    """(file, position, header) of every kept header, position 1-based among kept headers."""
    p = parsed_files(files)
    return p.select(file_col, F.posexplode(_header_entries(F.col("_records"))).alias("_pos", "_h")).select(
        file_col, (F.col("_pos") + 1).cast("int").alias("position"), F.col("_h.name").alias("header")
    )


def csv_scan(files: DataFrame, file_col: str = "upload_id") -> DataFrame:
    """One row per data record: (batch_id, row_number, raw map header -> cell).

    batch_id is the file id as text. A missing trailing cell gives no entry,
    cells past the headers are dropped, a repeated header keeps its later
    cell, and files without a header line yield no rows.
    """
    p = parsed_files(files).withColumn("_headers", _header_entries(F.col("_records")))
    data = F.filter(F.slice(F.col("_records"), 2, 1 << 30), lambda r: ~_is_blank_record(r))
    rows = p.filter(F.size("_headers") > 0).select(
        F.col(file_col).cast("string").alias("batch_id"),
        "_headers",
        F.posexplode(data).alias("_pos", "_cells"),
    )
    entries = F.filter(
        F.transform(F.col("_headers"), lambda h: F.struct(h["name"].alias("key"),
                                                          F.get(F.col("_cells"), h["idx"]).alias("value"))),
        lambda e: e["value"].isNotNull(),
    )
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, 1 << 30), lambda o: o["key"] == e["key"]),
    )
    return rows.select(
        "batch_id",
        (F.col("_pos") + 1).cast("long").alias("row_number"),
        F.map_from_entries(last_wins).alias("raw"),
    )


def file_gate(files: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Accept or reject each landing file with the first failing reason.

    'empty' (no bytes or no content), 'too_large', 'not_csv' (neither a .csv
    name nor a CSV or plain-text media type), 'no_header' (no non-blank header).
    """
    f = parsed_files(files.dropDuplicates(["upload_id"]))
    name_ok = F.lower(F.col("file_name")).endswith(".csv")
    media = F.lower(F.coalesce(F.col("media_type"), F.lit("")))
    media_ok = media.contains("csv") | media.contains("text/plain")
    reason = (
        F.when((F.col("size_bytes") == 0) | F.coalesce(F.length("content") == 0, F.lit(True)), F.lit("empty"))
        .when(F.col("size_bytes") > max_bytes, F.lit("too_large"))
        .when(~(name_ok | media_ok), F.lit("not_csv"))
        .when(F.size(_header_entries(F.col("_records"))) == 0, F.lit("no_header"))
    )
    return f.select("upload_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def preview_rows(files: DataFrame, limit: int = 20) -> DataFrame:
    """First ``limit`` rows of each file, one row per (row, header) cell, '' for a missing cell."""
    scanned = csv_scan(files).filter(F.col("row_number") <= limit)
    headers = file_headers(files).withColumn("batch_id", F.col("upload_id").cast("string")).drop("upload_id")
    j = scanned.join(headers, "batch_id")
    return j.select(
        "batch_id", "row_number", "position", "header",
        F.coalesce(F.try_element_at(F.col("raw"), F.col("header")), F.lit("")).alias("cell"),
    )

"""CSV export of the lead listing: spreadsheet-safe cells, header first, global order kept.

The export is built as one text column per line. Writing it keeps the global
order across part files (the frame is range-sorted on the line number), and
can be forced into a single file. The file starts with a byte-order mark and
lines end with CRLF, which spreadsheet programs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.contact import phone_valid
from rostermill.functions.csv_cells import bool_text, csv_line, iso_timestamp
from rostermill.operators.frames import with_global_position
from rostermill.operators.listing import LeadQuery, filter_leads, sort_columns, with_scores

EXPORT_HEADER = (
    "ID", "Full name", "Email", "Company", "Title", "Industry", "Company size", "Phone", "Phone valid",
    "Status", "Created at", "Rule score", "AI score", "AI reason",
)
BOM = "\ufeff"


def export_lines(leads: DataFrame, scores: DataFrame, q: LeadQuery) -> DataFrame:
    """(line_no, line): line 0 is the header, line k the k-th lead in the listing order."""
    rows = with_scores(filter_leads(leads, q), scores)
    cells = [
        F.col("id"), F.col("full_name"), F.col("email"), F.col("company_name"), F.col("title"),
        F.col("industry"), F.col("company_size"), F.col("phone"), bool_text(phone_valid(F.col("phone"))),
        F.col("status"), iso_timestamp(F.col("created_at")), F.col("rule_score"), F.col("ai_score"),
        F.col("ai_reason"),
    ]
    body = rows.select(*sort_input_columns(q), csv_line(cells).alias("line"))
    numbered = with_global_position(body, sort_columns(q), "line_no").select("line_no", "line")
    header = numbered.sparkSession.createDataFrame([(0, ",".join(EXPORT_HEADER))], "line_no long, line string")
    return header.unionByName(numbered)


def sort_input_columns(q: LeadQuery) -> list[str]:
    base = ["id", "full_name", "company_name", "status", "created_at", "updated_at"]
    if q.sort in ("rule_score", "ai_score"):
        base.append(q.sort)
    return base


def write_csv(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write (line_no, line) as UTF-8 text with a BOM and CRLF line ends, in line order.

    Part files follow the global order of line_no; ``single_file`` writes one
    part file instead (all lines pass through one task, for small exports).
    """
    out = lines.select(
        "line_no", F.when(F.col("line_no") == 0, F.concat(F.lit(BOM), F.col("line"))).otherwise(F.col("line")).alias("value")
    ).orderBy("line_no")
    if single_file:
        out = out.coalesce(1)
    out.select("value").write.option("lineSep", "\r\n").text(path)

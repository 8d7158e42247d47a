"""Person records from a contact-search provider, flattened into the raw rows an import maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators.frames import with_group_position

# Fixed mapping of flattened person fields to lead fields.
PERSON_MAPPING = {
    "name": "fullName",
    "email": "email",
    "organization_name": "companyName",
    "title": "title",
    "industry": "industry",
    "employees": "companySize",
    "phone": "phone",
}
FLAT_COLUMNS = tuple(PERSON_MAPPING)


def flatten_people(people: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per record: nulls become '', organization fields lifted, first phone only.

    No trimming or case change; the head count is written as decimal text.
    """

    def text(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(""))

    return people.select(
        F.col("id").alias("source_id"),
        text(F.col("name")).alias("name"),
        text(F.col("email")).alias("email"),
        text(F.col("organization.name")).alias("organization_name"),
        text(F.col("title")).alias("title"),
        text(F.col("organization.industry")).alias("industry"),
        text(F.col("organization.estimated_num_employees").cast("string")).alias("employees"),
        text(F.get(F.col("phone_numbers"), 0).getField("raw_number")).alias("phone"),
        *keep,
    )


def raw_map() -> F.Column:
    """The flat fields as the header -> cell map staged rows carry."""
    return F.create_map(*[x for k in FLAT_COLUMNS for x in (F.lit(k), F.col(k))])


def people_staged_rows(people: DataFrame) -> DataFrame:
    """Staged rows per search label: batch = label, rows numbered 1.. by (fetched_at, id).

    Numbering is distributed (see :func:`with_group_position`), so a search
    that returned a large share of all records is not sorted in one task.
    Records repeated with the same id and fetch time keep their input order
    through a per-row id.
    """
    f = flatten_people(people, keep=("search_label", "fetched_at")).withColumn(
        "_arrival", F.monotonically_increasing_id())
    numbered = with_group_position(
        f, ["search_label"], [F.col("fetched_at"), F.col("source_id"), F.col("_arrival")], "row_number")
    return numbered.select(
        F.col("search_label").alias("label"),
        "row_number",
        raw_map().alias("raw"),
        "fetched_at",
        "source_id",
        "email",
    )

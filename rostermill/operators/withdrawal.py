"""Taking back what one kind of source supplied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators.graph import connected_components


def people_of(leads: DataFrame) -> DataFrame:
    """(lead_id, person): leads joined by merges, directly or through others, are one person, named by its smallest lead id.

    A pointer to an unknown lead joins nothing.
    """
    ids = leads.select(F.col("id").alias("lead_id")).distinct()
    merges = leads.select("id", "merged_into_id").join(ids.withColumnRenamed("lead_id", "merged_into_id"), "merged_into_id", "left_semi")
    joined = connected_components(merges, "id", "merged_into_id").withColumnRenamed("node", "lead_id")
    return ids.join(joined, "lead_id", "left").select("lead_id", F.coalesce("component", "lead_id").alias("person"))


def supplied_leads(leads: DataFrame, sources: DataFrame, source_type: str) -> DataFrame:
    """Leads of every person that ``source_type`` supplied: (lead_id, removed, sources_left).

    ``sources_left`` counts the person's provenance rows of other types; without any, the person is to be removed. Merges
    move provenance to the kept lead, so a person's leads stay or go together.
    """
    own = F.col("source_type") == source_type
    counts = sources.groupBy("lead_id").agg(F.count_if(own).alias("_own"), F.count_if(~own).alias("_other"))
    people = people_of(leads)
    of_person = people.join(counts, "lead_id").groupBy("person").agg(F.sum("_own").alias("_own"), F.sum("_other").alias("sources_left"))
    return people.join(of_person.filter("_own > 0"), "person").select(
        "lead_id", (F.col("sources_left") == 0).alias("removed"), "sources_left")

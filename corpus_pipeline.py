"""Corpus preparation from raw documents to token ids, stage by stage.

Every stage takes the documents that the one before kept. Its result is written
as Parquet to the shared checkpoint folder and read again, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm import chunk_reuse, language, seed_extend, shingle_join, templates
from rostermill.llm.shared import read_table, saved, saved_result


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _told_apart(docs: DataFrame, key: str) -> DataFrame:
    """The distinct documents with a number of their own in column ``key``.

    That is doc_id, as long as it is there and no other text has it. Other
    rows get a negative hash of id and text, and of rows that agree in both one stays. Only those
    rows are looked at twice; the rest is neither copied nor shuffled.
    """
    digest = F.xxhash64("doc_id", "text")
    clash = saved(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null")
                  .select("doc_id"), "ids-of-several-rows")
    unclear = docs.join(clash, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null")).select(docs.columns)
    own = unclear.withColumn(key, -1 - F.abs(F.shiftright(digest, 1))).dropDuplicates([key])
    return docs.filter("doc_id is not null").join(clash, "doc_id", "left_anti").select(
        "*", F.col("doc_id").cast("long").alias(key)).unionByName(own)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no known language is recognised, and label those without a language."""
    models = language.fit_languages(docs.filter(~language.held_out()))
    found = _free(docs, "found")
    judged = docs.withColumn(found, language.recognised(F.col("text"), models)).filter(~F.col(f"{found}.rejected"))
    return judged.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows without an id are compared too and stay only if no row with an id is alike. Of rows that agree in
    id and text one stays, and different texts with one id are judged apart.
    """
    key = _free(docs, "key")
    rows = _told_apart(docs, key)

    def others() -> DataFrame:
        groups = saved(shingle_join.near_duplicate_documents(rows, id_col=key).select(key, "component_id"), "groups")
        order = F.struct(F.col(key) < 0, key)  # rows without a clear id come last
        kept = groups.groupBy("component_id").agg(F.min_by(key, order).alias(key))
        return groups.select(key).join(kept.select(key), key, "left_anti")

    return rows.join(saved_result(spark, others, "near-duplicates"), key, "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that already stand in an earlier document, those without a clear id being the earliest."""
    key = _free(docs, "key")
    rows = _told_apart(docs, key).select(key, "text", F.struct(*docs.columns).alias("row"))
    cut = seed_extend.remove_repeats(rows.withColumn("row", F.col("row").dropFields("text", "n_chars")), id_col=key)
    again = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[again.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, whatever their id."""
    key = _free(docs, "key")
    rows = docs.withColumn(key, F.xxhash64("text"))
    leaks = templates.contaminated_documents(rows, read_table(spark, sf_dir, "benchmark"), id_col=key)
    return rows.join(saved(leaks.select(key).distinct(), "contaminated"), key, "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return chunk_reuse.encode_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns (doc_id, ids)."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

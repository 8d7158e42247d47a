"""Every stage of the corpus pipeline on rows made up for the tests, with columns whose names the stages use too."""

import random

import pytest

import corpus_pipeline

EXTRA = "score double, rejected boolean, n_words int, n_removed int, key long, found string, id long, n_chars long"
VALUES = (0.5, True, 7, 8, 9, "f", 10, 11)


def words(seed, n=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", *VALUES) for i, t in rows],
                                 f"doc_id long, text string, lang string, source string, {EXTRA}").repartition(3)


def kept(docs, found):
    assert found.columns == docs.columns and found.schema["n_words"].dataType == docs.schema["n_words"].dataType
    rows = found.collect()
    assert all((r.score, r.rejected, r.n_words, r.n_removed, r.key, r.found, r.id) == VALUES[:-1] for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_near_duplicates_are_told_apart_by_row(spark):
    a, b, c = words(1), words(2), words(3)
    docs = documents(spark, [(1, a), (1, a), (2, a + " end"), (1, b), (None, b), (None, c), (None, c), (4, None)])
    found = corpus_pipeline.without_near_duplicates(spark, docs, "")
    rest = kept(docs, found)
    assert len(rest) == 4 and {t for _, t in rest} in ({a, b, c, None}, {a + " end", b, c, None})


def test_repeats_are_cut_from_rows_with_unclear_ids(spark):
    shared = words(4, 60)
    texts = [(1, f"{words(5)} {shared}"), (1, words(6)), (None, f"{shared} {words(7)}"), (3, f"{words(8)} {shared} {words(9)}")]
    docs = documents(spark, texts)
    found = kept(docs, corpus_pipeline.without_repeats(spark, docs, ""))
    assert sum(shared in t for _, t in found) == 1
    assert (1, words(6)) in found and all(t.replace(shared, "").split() == f.replace(shared, "").split()
                                          for (_, t), (_, f) in zip(sorted(texts, key=str), found))


def test_leaks_go_whatever_their_id(spark, scratch):
    item, clean = words(10), words(11)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, f"say {item}"), (1, clean), (None, item), (None, clean), (2, None)])
    found = kept(docs, corpus_pipeline.without_benchmarks(spark, docs, scratch))
    assert found == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(12)
    say = lambda sounds: " ".join("".join(rng.choice(sounds) for _ in range(3)) for _ in range(40))
    rows = [(i, say(["ka", "lo", "mi"]) if i % 2 else say(["sch", "er", "ung"])) for i in range(200)]
    docs = documents(spark, [*rows, (900, "xqzvw pfgxz jqxvk " * 30), (901, None), (None, rows[1][1])])
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id < 150, if(doc_id % 2 = 1, 'aa', 'bb'), null) as lang",
                               *docs.columns[3:])
    found = corpus_pipeline.in_known_language(spark, labelled, "")
    assert {r.doc_id for r in found.collect()} == {*range(200), None}
    assert {(r.doc_id % 2, r.lang) for r in found.filter("doc_id is not null").collect()} == {(1, "aa"), (0, "bb")}


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_empty_tables(spark, scratch, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, []).limit(0)
    assert corpus_pipeline.STAGES[stage][1](spark, docs, scratch).count() == 0

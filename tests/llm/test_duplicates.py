"""Similarity joins and passage removal against brute force; all rows are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from brute import components, shingles, without_repeats

import corpus_pipeline
from rostermill.llm import seed_extend
from rostermill.llm.cap_filters import near_duplicate_vectors
from rostermill.llm.seed_extend import remove_repeats
from rostermill.llm.shared import runs_hash, utf8, words_of
from rostermill.llm.shingle_join import choose_boundary, near_duplicate_documents


def edited_texts(seed, n, words):
    rng, rows = random.Random(seed), []
    for i in range(n):
        text = [rng.choice(words) for _ in range(int(2 ** rng.uniform(0, 8)))]
        if rows and rng.random() < 0.6:
            text = rng.choice(rows)[1].split(" ")
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            if rng.random() < 0.3:
                text = text + rng.choice(rows)[1].split(" ")
        rows.append((i, " ".join(text)))
    return rows


ODD = [(1000, None), (1001, ""), (1002, " \n "), (1003, "A b"), (1004, "a B"), (1005, "x " * 3000), (1006, "y")]


@pytest.mark.parametrize("seed", [1, 2])
def test_document_components_are_exact(spark, seed):
    rows = edited_texts(seed, 250, [f"w{i}" for i in range(40)]) + ODD
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = components(sets, links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    found = near_duplicate_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), wanted[i]) for i in sets}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_documents(docs).count() == remove_repeats(docs).count() == 0


def test_boundary_follows_cost():
    assert choose_boundary({}) == 0
    assert choose_boundary({4: (1000, 4000), 5: (1000, 5000)}) >= 5


def test_repeated_passages_are_removed_exactly(spark):
    rng = random.Random(9)
    rows = edited_texts(5, 200, [f"Wörd{i}," for i in range(60)]) + ODD
    rows = [(i, t and t.replace(" ", rng.choice([" ", "\n", "  "]))) for i, t in rows]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, id string").repartition(4)
    wanted = without_repeats(rows)
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: (found[i].text or "").split() for i in found} == {i: wanted[i][0] for i in wanted}
    assert {i: found[i].n_removed for i in found} == {i: wanted[i][1] for i in wanted}
    texts = dict(rows)
    assert all(r.text == texts[i] for i, r in found.items() if not r.n_removed) and found[3].id == "kept"


def test_copies_of_a_row_are_not_repeats(spark):
    text = " ".join(f"w{i}" for i in range(50))
    found = remove_repeats(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 50)]


def test_a_phrase_in_many_surroundings_is_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(seed_extend, "COMMON_SHARE", 1)  # the phrase's windows all meet in one task
    phrases = [" ".join(f"p{i}{c}" for c in "abcdefgh") for i in range(5000)]
    data, offsets, _ = utf8(pa.array(phrases))
    phrase = phrases[int(runs_hash(words_of(data, offsets).hash, 8)[::8].argmin())]
    rng = random.Random(4)
    around = lambda: " ".join(f"{rng.getrandbits(40):x}" for _ in range(12))
    rows = [(i, f"{around()} {phrase} {around()}") for i in range(24000)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(12))
    assert found.filter("n_removed > 0").count() == 0


def test_one_row_of_each_group_of_near_duplicates_is_kept(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, one), (1, one), (2, one), (3, two), (None, two), (None, two), (2, three), (None, "d e f"), (None, "d e f"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        map(str, [(1, one), (3, two), (2, three), (None, "d e f"), (5, None)]))


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    for i in range(1, 300, 2):
        x[i] = x[rng.integers(0, i)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])
    x = x.astype(np.float32)
    label = rng.integers(0, 3, 300)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a in range(300) for b in range(a + 1, 300) if label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    rows = [(i, x[i].tolist(), int(label[i])) for i in range(300)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, x[0].tolist(), None),
           (404, [None] * 16, 1), (405, [1.0], 1), (406, [], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    found = {r.vec_id: r for r in found.collect()}
    wanted = components([*range(300), *(r[0] for r in odd)], links)
    assert {i: r.component_id for i, r in found.items()} == wanted
    assert sum(r.n_links for r in found.values()) == 2 * len(links)
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_picking_seeds_takes_little_more_memory_than_they_do():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    texts = pa.array([" ".join(rng.choices(words, k=1000)) for _ in range(900)])
    tracemalloc.start()
    text, start, picked, windows = seed_extend.picked_seeds(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) == 900 * (1000 - 19) and text[-1] == 899 and start[-1] == 980
    assert peak < 2.2 * sum(x.nbytes for x in (text, start, picked, windows))

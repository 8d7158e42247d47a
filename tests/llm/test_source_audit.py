"""Divergence of sources against a plain count of every term; all documents are made up."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rostermill.llm import source_audit
from rostermill.llm.source_audit import source_divergence, terms_of

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or ""].add(source or "")
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        def share(count):
            below = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // below for t in kept}
        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            marks = [(whole[t] - own[s][t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(marks, key=lambda x: (x[0], x[1].encode()))[:top])):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("held", [1 << 20, 40])
def test_divergence_equals_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(source_audit, "HELD", held)  # the small one hands stripes on after every few documents
    monkeypatch.setattr(source_audit, "CELLS", 64)
    rng = random.Random(held)
    words = ["the", "The", "ÉTÉ", "été", "l'eau", "a1b", "naïve", "語", "x-y", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choice(words[: 5 + i % 24]) for _ in range(rng.randrange(40))), rng.choice(["en", "fr", None, ""]),
             rng.choice(["web", "Web", "book", None])) for i in range(400)]
    rows += [(None, "en", "empty"), ("", "de", "a"), (None, "de", "b"), ("the " * 30000, "en", "book"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "text string, lang string, source string, n int, rank int, item int")
    found = source_divergence(docs.repartition(5), min_docs=8, top=6)
    assert {tuple(r) for r in found.collect()} == plain(rows, 8, 6)
    assert found.count() == len(plain(rows, 8, 6)) and source_divergence(docs.limit(0)).count() == 0


def test_terms_end_at_signs_digits_and_texts():
    texts = ["Ab1cd", "", None, "ef", "gh\x7fé-", "zz"]
    text, terms = terms_of(pa.array(texts).slice(0))
    assert list(zip(text.tolist(), terms.to_pylist())) == [(0, "ab"), (0, "cd"), (3, "ef"), (4, "gh"), (4, "é"), (5, "zz")]

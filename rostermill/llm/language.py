"""Language identification with one character model per language.

Each language has a character model of order four with interpolated Kneser-Ney
smoothing. Four characters fit one 64-bit number, so the models of all
languages share sorted arrays of such keys with one column of log
probabilities per language; a lookup is a binary search. A text gets the
language in which it has the lowest cross-entropy per character, and is
rejected when even that is higher than genuine text shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.shared import blocks

ORDER = 4
#: About so many labelled documents per language train the models; their whole texts are used.
TRAINING_DOCS = 1500
#: About so many other labelled documents per language set the limit of rejection.
CALIBRATION_DOCS = 300
UNKNOWN = "und"
_SHIFT = np.uint64(16)
_LETTER = None


def _letters() -> np.ndarray:
    global _LETTER
    if _LETTER is None:
        _LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTER


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, key) of every gram, and the letters of each text.

    Texts are lower-cased and every run of characters other than letters
    becomes one space. A text is preceded by ORDER - 1 spaces, so each of its
    characters ends one gram.
    """
    pad = " " * (ORDER - 1)
    lowered = [pad + (t or "").lower() for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    text = np.repeat(np.arange(len(lowered)), sizes)
    n_letters = np.bincount(text, letter, len(lowered)).astype(np.int64)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = letter | (place < ORDER - 1)
    keep[1:] |= letter[:-1]
    codes, text, place = np.where(letter, np.minimum(codes, 0xFFFF), 32)[keep].astype(np.uint64), text[keep], place[keep]
    if len(codes) < ORDER:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), n_letters
    key = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        key = (key << _SHIFT) | codes[i : i + len(key)]
    whole = place[ORDER - 1 :] >= ORDER - 1
    return text[ORDER - 1 :][whole], key[whole], n_letters


@dataclass
class LanguageModels:
    """Sorted key arrays by order with a log probability (or back-off weight) per language."""

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    spread: float
    limit: float = np.inf

    def log_probs(self, key: np.ndarray) -> np.ndarray:
        """Natural log probability of the last character of each gram, a column per language."""
        out = np.zeros((len(key), len(self.languages)), np.float32)
        left = np.arange(len(key))
        for n in range(ORDER, 0, -1):
            known, values = self.grams[n]
            at = np.minimum(np.searchsorted(known, key), len(known) - 1)
            hit = known[at] == key
            out[left[hit]] += values[at[hit]]
            left, key = left[~hit], key[~hit]
            if not len(left):
                return out
            if n > 1:
                known, values = self.contexts[n]
                context = key >> _SHIFT
                at = np.minimum(np.searchsorted(known, context), len(known) - 1)
                hit = known[at] == context
                out[left[hit]] += values[at[hit]]
                key = key & np.uint64((1 << 16 * (n - 1)) - 1)
        out[left] += self.unseen
        return out

    def judge(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Best language, its score from 0 to 1, cross-entropy and whether the text is rejected."""
        text, key, letters = text_grams(texts)
        grams = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        logs = self.log_probs(key)
        entropy = np.stack([-np.bincount(text, logs[:, i], len(texts)) / grams
                            for i in range(len(self.languages))], 1)
        best = entropy.argmin(1)
        low = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp(np.minimum(10 * (low[:, None] - entropy), 0)).sum(1)
        none = letters == 0
        return {
            "language": np.where(none, UNKNOWN, np.array(self.languages, object)[best]),
            "score": np.where(none, 0.0, score), "cross_entropy": np.where(none, np.nan, low),
            "rejected": none | (low > self.limit + 4 * self.spread / np.sqrt(grams)),
        }


def _estimate(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney probabilities from the gram counts of each language."""
    languages = sorted(counts)
    levels = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):  # below the highest order, a gram counts once per character before it
        mask = np.uint64((1 << 16 * n) - 1)
        levels[n] = {x: np.unique(levels[n + 1][x][0] & mask, return_counts=True) for x in languages}
    grams, contexts, lower, unseen, spread = {}, {}, None, None, 0.0
    for n in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([k for k, _ in levels[n].values()]))
        heads = np.unique(keys >> _SHIFT)
        probs, weights = np.zeros((len(keys), len(languages))), np.ones((len(heads), len(languages)))
        for i, x in enumerate(languages):
            own, count = levels[n][x]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            head, inverse = np.unique(own >> _SHIFT, return_inverse=True)
            total, kinds = np.bincount(inverse, count), np.bincount(inverse)
            weights[np.searchsorted(heads, head), i] = discount * kinds / total
            probs[np.searchsorted(keys, own), i] = (count - discount) / total[inverse]
        below = lower[np.searchsorted(grams[n - 1][0], keys & np.uint64((1 << 16 * (n - 1)) - 1))] if n > 1 else (
            np.full((1, len(languages)), 1 / (len(keys) + 1)))
        lower = probs + weights[np.searchsorted(heads, keys >> _SHIFT)] * below
        grams[n], contexts[n] = (keys, np.log(lower).astype(np.float32)), (heads, np.log(weights).astype(np.float32))
        if n == 1:
            unseen = np.log(weights[0] / (len(keys) + 1)).astype(np.float32)
    for i, x in enumerate(languages):
        own, count = counts[x]
        logs = grams[ORDER][1][np.searchsorted(grams[ORDER][0], own), i].astype(float)
        mean = np.average(logs, weights=count)
        spread = max(spread, float(np.sqrt(np.average((logs - mean) ** 2, weights=count))))
    return LanguageModels(languages, grams, contexts, unseen, spread)


def fit_languages(labelled: DataFrame, training: int = TRAINING_DOCS, calibration: int = CALIBRATION_DOCS,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Learn the models from the labelled rows of ``labelled``.

    Rows without text or label teach nothing. Of each language, about ``training`` and
    ``calibration`` rows are taken by a hash of their id; Spark counts their
    grams and only the summed counts, whose number depends on these bounds
    and not on the table, reach the driver. A language with fewer rows than that has them shared out
    in the same proportion. None when no row is labelled.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return None
    total = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], float(r["count"]))])[F.col("lang")]
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) * total
    taught = F.least(F.lit(float(training)), total * training / (training + calibration))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                text, key, _ = text_grams(batch.column(0).to_pylist())
                names, number = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
                for i, name in enumerate(names):
                    keys, n = np.unique(key[number[text] == i], return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                           pa.array(n.astype(np.int64))], names=["lang", "key", "n"])

    found = (rows.filter(place < taught).select("text", "lang").mapInArrow(count, "lang string, key long, n long")
             .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    lang, key, n = (found.column(i).to_numpy() for i in range(3))
    by_key = np.argsort(key.view(np.uint64), kind="stable")
    lang, key, n = lang[by_key], key.view(np.uint64)[by_key], n[by_key]
    if not len(key):
        return None
    models = _estimate({x: (key[lang == x], n[lang == x]) for x in np.unique(lang)})
    other = rows.filter((place >= taught) & (place < taught + calibration))
    high = identify(other, models, "id").filter("lang_pred != 'und'").agg(
        F.percentile_approx("cross_entropy", [0.5, 0.999], 10_000)).first()[0]
    if high:  # as far again above the highest genuine texts as those are above the middle
        models.limit = 2 * high[1] - high[0]
    return models


def recognised(text: Column, models: LanguageModels | None) -> Column:
    """Language of a whole text as a struct (lang_pred, score, cross_entropy, rejected).

    A text that is null or has no letter gets ``und`` with score 0 and is
    rejected; so does every text when nothing was learned. Only the texts go
    to Python and only the verdicts come back.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(models)

    @F.arrow_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def judge(texts: pa.Array) -> pa.Array:
        found = []
        for batch in blocks(pa.record_batch([texts], names=["text"]), "text", 1 << 20):
            n = batch.num_rows
            got = shared.value.judge(batch.column(0).to_pylist()) if shared.value else {
                "language": np.full(n, UNKNOWN, object), "score": np.zeros(n), "cross_entropy": np.full(n, np.nan),
                "rejected": np.ones(n, bool)}
            found.append(pa.StructArray.from_arrays(
                [pa.array(got["language"], pa.string()), pa.array(got["score"]),
                 pa.array(got["cross_entropy"], from_pandas=True), pa.array(got["rejected"])],
                ["lang_pred", "score", "cross_entropy", "rejected"]))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([
            ("lang_pred", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()), ("rejected", pa.bool_())]))

    return judge.asNondeterministic()(text)  # else a filter on the result has it computed twice


def identify(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: (<id_col>, lang_pred, score, cross_entropy, rejected).

    See ``recognised`` for texts without letters. One pass without a shuffle; repeated rows are kept.
    """
    return docs.select(F.col(id_col), recognised(F.col(text_col), models).alias("_found")).select(id_col, "_found.*")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2

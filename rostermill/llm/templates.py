"""Benchmark decontamination that also catches questions asked again with other numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Windows of template words, and of the words themselves, are looked up by hash, and where a
document follows an item, the values behind the placeholders are compared: one
value of the item must stand for one value of the document; places where it does not are not followed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import blocks, mix, utf8, words_of

WINDOW = 10
#: Shorter items are looked up whole; those of fewer words than this only word for word.
SHORTEST = 5
#: Share of an item's words that a document must follow to count as contaminated.
COVERAGE = 0.5
#: A document that holds so many words of an item in a row counts too, however long the item is.
PASSAGE = 20
#: Benchmark text that is told to all tasks at once; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l gal s sec min h hr hrs ms kmh kph mph w kw kwh v a hz khz mhz ghz "
    "kb mb gb tb c f k pa j cal kcal usd eur gbp percent dollar dollars cent cents euro euros pound pounds second seconds "
    "minute minutes hour hours day days week weeks month months year years meter meters metre metres mile miles "
    "kilometer kilometers kilometre kilometres gram grams kilogram kilograms liter liters litre litres degree degrees"
).split()

_SIGNS = np.zeros(256, bool)
_SIGNS[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_STOPS = np.isin(np.arange(256), list(b".!?:;\n\r"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))

#: Words that often begin a sentence and are no names, however they are written.
OPENERS = (
    "what who whom whose when where which why how the this that these those there is are was were does did can could should "
    "would if then and but or for from with of to at by as it its they we you your his her their our my each every all some "
    "find calculate compute suppose given after before because while during although however"
).split()


class Template(NamedTuple):
    """Template words of several texts: text number, hash (or placeholder), hash of the word itself, and
    whether a name may as well be a plain word, since it begins a sentence."""

    text: np.ndarray
    word: np.ndarray
    value: np.ndarray
    either: np.ndarray


def _among(hashes: np.ndarray, words: list[str]) -> np.ndarray:
    data, offsets, _ = utf8(pa.array(words))
    known = np.sort(words_of(data, offsets).hash)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def template_words(texts: pa.Array) -> Template:
    """Reduce texts to templates.

    Punctuation is dropped and A-Z lower-cased. A word with a digit is a number, a
    known unit right after a number is a unit, and any other capitalised word is a name, except
    for OPENERS. At the beginning of a sentence it can be a plain word too.
    """
    data, offsets, _ = utf8(texts)
    kept = ~_SIGNS[data]
    origin = np.flatnonzero(kept)
    clean = _LOWER[data[kept]]
    words = words_of(clean, np.concatenate([[0], np.cumsum(kept)])[offsets])
    if not len(words.hash):
        return Template(words.text, words.hash, words.hash, np.zeros(0, bool))
    digits = np.concatenate([[0], np.cumsum((clean >= 48) & (clean < 58))])
    number = digits[words.end] > digits[words.start]
    first, last = origin[words.start], origin[words.end - 1]
    after = data[np.minimum(first + 1, len(data) - 1)]
    capital = ((data[first] >= 65) & (data[first] < 91)) | ((data[first] == 0xC3) & (after >= 0x80) & (after < 0x9F))
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
    begins = np.ones(len(first), bool)
    begins[1:] = (words.text[1:] != words.text[:-1]) | (stops[first[1:]] > stops[last[:-1]])
    unit = np.zeros(len(first), bool)
    unit[1:] = _among(words.hash, UNITS)[1:] & number[:-1] & (words.text[1:] == words.text[:-1])
    name = capital & ~number & ~unit & ~_among(words.hash, OPENERS)
    word = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words.hash)))
    return Template(words.text, word, words.hash, name & begins)


def _again(found: Template) -> np.ndarray:
    """For every placeholder, how many words ago its value last stood in the same text (else more than any window)."""
    back = np.full(len(found.word), 1 << 30)
    slots = np.flatnonzero(found.word <= UNIT)
    order = slots[np.lexsort((slots, found.value[slots], found.text[slots]))]
    old, new = order[:-1], order[1:]
    same = (found.text[old] == found.text[new]) & (found.value[old] == found.value[new])
    back[new[same]] = (new - old)[same]
    return back


def _telling(plain: np.ndarray, bound: np.ndarray, size: int) -> np.ndarray:
    """Whether a window is more than a list of placeholders: half of its words are plain or repeat an earlier
    value, which binds them as well as a word does; the repeated ones count up to the number of plain ones."""
    return 2 * (plain + np.minimum(plain, bound)) >= size


def _covered(fits: np.ndarray, same: np.ndarray, again: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` fitting words that are telling, those the same in both texts being plain."""
    if len(fits) < size:
        return np.zeros(len(fits), bool)
    count = lambda x: np.convolve(x, np.ones(size, int), "valid")
    bound = sum((~same & (again <= k))[k : len(same) - size + k + 1].astype(int) for k in range(size))
    run = (count(fits) == size) & _telling(count(same), bound, size)
    return np.convolve(run, np.ones(size, int)) > 0


def _agreeing(value: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Which slots hold what more than half of the slots with the same item value hold in the document."""
    _, own, slots = np.unique(value, return_inverse=True, return_counts=True)
    _, pair, equal = np.unique(np.stack([value, there]), axis=1, return_inverse=True, return_counts=True)
    return 2 * equal[pair.ravel()] > slots[own]


def _grown(found: Template, literal: bool, length: int, at: np.ndarray, run: np.ndarray,
           *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """(at, hash, last word, *more) of runs that start at ``at``, grown to ``length`` words.

    In templates, a run whose new word is either a name or a plain word goes on as both.
    """
    last = at + length - 1
    word = (found.value if literal else found.word)[last]
    if not literal:
        both = np.flatnonzero(found.either[last])
        word = np.concatenate([word, found.value[last[both]]])
        at, run, *more = (np.concatenate([x, x[both]]) for x in (at, run, *more))
    return at, run * _STEP + word, word, *more


class Items:
    """Benchmark items with the hashes of their windows in sorted arrays, by window size.

    Every window is filed by its words, and by its template unless that is mostly
    placeholders, which would match any table of numbers. All beginnings of
    windows are marked too, so a document's words are only followed as far as some window goes.
    """

    def __init__(self, ids: list, texts: list[str | None], window: int = WINDOW):
        self.ids = ids
        self.found = found = template_words(pa.array(texts, pa.string()))
        self.ends = np.searchsorted(found.text, np.arange(len(ids) + 1))
        size = np.minimum(window, np.diff(self.ends))
        self.sizes = size
        self.begun = np.zeros(1 << int(np.clip(np.ceil(np.log2(128 * len(found.word) + 1)), 16, 26)), bool)
        filed = defaultdict(list)
        start = np.arange(len(found.word))
        start = start[start + size[found.text] <= self.ends[1:][found.text]]
        self.again = _again(found)
        for literal in (True, False):
            at = start if literal else start[size[found.text[start]] >= SHORTEST]
            run, plain, bound = np.full(len(at), literal, np.uint64), np.zeros(len(at), int), np.zeros(len(at), int)
            for length in range(1, window + 1):
                at, run, word, plain, bound = _grown(found, literal, length, at, run, plain, bound)
                plain, bound = plain + (word > UNIT), bound + ((word <= UNIT) & (self.again[at + length - 1] < length))
                self.begun[self._mark(run)] = True
                own = size[found.text[at]]
                done = (own == length) & (literal | _telling(plain, bound, length))
                filed[length].append((mix(run[done]), at[done]))
                at, run, plain, bound = (x[own > length] for x in (at, run, plain, bound))
        self.windows = {}
        for length, parts in filed.items():
            run, at = (np.concatenate(x) for x in zip(*parts))
            if len(run):
                order = np.argsort(run, kind="stable")
                self.windows[length] = run[order], at[order]

    def _mark(self, run: np.ndarray) -> np.ndarray:
        return mix(run) & np.uint64(len(self.begun) - 1)

    def _lines(self, found: Template) -> np.ndarray:
        """Distinct (text, item, place of the item's first word) of all common windows, in order."""
        ends = np.searchsorted(found.text, found.text, "right")
        lines = [np.zeros((0, 3), np.int64)]
        for literal in (True, False):
            at, run = np.arange(len(found.word)), np.full(len(found.word), literal, np.uint64)
            for length in range(1, max(self.windows, default=0) + 1):
                inside = at + length <= ends[at]
                at, run, _ = _grown(found, literal, length, at[inside], run[inside])
                begun = self.begun[self._mark(run)]
                at, run = at[begun], run[begun]
                if length in self.windows:
                    known, place = self.windows[length]
                    full = mix(run)
                    left, right = np.searchsorted(known, full), np.searchsorted(known, full, "right")
                    n = right - left
                    here = place[np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())]
                    item = self.found.text[here]
                    lines.append(np.stack([found.text[np.repeat(at, n)], item, np.repeat(at, n) - here + self.ends[item]], 1))
        return np.unique(np.concatenate(lines), axis=0)

    def _followed(self, found: Template, item: int, shift: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(followed, same) of an item's words when its first word stands at ``shift`` in a text from ``begin`` to ``end``."""
        first, size = self.ends[item], self.ends[item + 1] - self.ends[item]
        low, high = max(0, begin - shift), min(size, end - shift)
        own, other = slice(first + low, first + high), slice(shift + low, shift + high)
        word, value, there = self.found.word[own], self.found.value[own], found.value[other]
        same = value == there
        slot = (word <= UNIT) & (word == found.word[other])
        again = self.again[own]
        fits, window = same | slot, self.sizes[item]
        judged = np.flatnonzero(_covered(fits, same, again, window) & slot)
        if len(judged):
            fits[judged] = _agreeing(value[judged], there[judged])
        followed = _covered(fits, same, again, window) | _covered(same, same, again, window)
        return tuple(np.pad(x, (low, size - high)) for x in (followed, same))

    def followed(self, found: Template) -> Iterator[tuple[int, int, float, bool, bool]]:
        """(text, item, share of the item's words followed, whether values differ, whether PASSAGE words in a row are
        the same) for every pair with a common window."""
        lines = self._lines(found)
        for (text, item), group in groupby(lines.tolist(), lambda x: x[:2]):
            begin, end = np.searchsorted(found.text, [text, text + 1])
            followed, changed, quoted = False, False, False
            for _, _, shift in group:
                here, same = self._followed(found, item, shift, begin, end)
                followed, changed = followed | here, changed or bool((here & ~same).any())
                quoted = quoted or len(same) >= PASSAGE and np.convolve(same, np.ones(PASSAGE, int), "valid").max() == PASSAGE
            yield text, item, float(followed.mean()), changed, bool(quoted)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, window: int = WINDOW,
                           id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats: (<id_col>, <item_col>, coverage, changed).

    ``coverage`` is the share of the item's words that the document follows with
    consistent values, in windows of ``window`` template words; a lower share is reported only
    if PASSAGE words in a row are the same; ``changed`` tells that
    numbers, names or units differ. Documents are not shuffled. The benchmark is
    told to all tasks in parts of bounded size, each a pass over the documents. Null and
    empty texts match nothing. Items of fewer than SHORTEST words, and windows that are mostly
    numbers and names, are found word for word only.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text")).filter("text is not null")
    rows = docs.select(id_col, text_col)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    kinds = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}", items.schema["item"].dataType.simpleString()
    item_type = items.select("item").limit(0).toArrow().schema.field(0).type

    def search(part: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items([r[0] for r in own], [r[1] for r in own], window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in blocks(whole, text_col):
                    found = [x for x in shared.value.followed(template_words(batch.column(1))) if x[2] >= coverage or x[4]]
                    text, item, share, changed, _ = zip(*found) if found else ((),) * 5
                    yield pa.record_batch([
                        batch.column(0).take(pa.array(text, pa.int64())),
                        pa.array([shared.value.ids[i] for i in item], item_type), pa.array(share, pa.float64()),
                        pa.array(changed, pa.bool_())], names=[id_col, item_col, "coverage", "changed"])

        return rows.mapInArrow(run, f"{kinds[0]}, `{item_col}` {kinds[1]}, coverage double, changed boolean")

    out = search(0)
    for part in range(1, parts):
        out = out.unionByName(search(part))
    return out

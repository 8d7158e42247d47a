"""Text normalizers as native Spark column expressions.

Every function takes and returns a ``Column`` and compiles to built-in
expressions (regexp_replace, translate, lower, split, ...), so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by a JavaScript-style trim: TAB, VT, FF, SPACE, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE, BOM, plus the line terminators LF, CR, LS and PS.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"
)

_TRIM_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"

# Combining diacritical marks block, dropped after canonical decomposition.
_COMBINING_MARKS = "[\\u0300-\\u036F]"


def js_trim(c: Column) -> Column:
    """Trim every kind of Unicode white space from both ends (Spark's trim only removes U+0020)."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = js_trim(c)
    return F.when(t != "", t)


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, minus combining marks, is one other character.

    Built by rule from the Unicode database at import time: for each code point
    in the Basic Multilingual Plane, decompose (NFD), drop U+0300-U+036F and keep
    the mapping when a single different character remains. d-stroke is added,
    as it has no decomposition but folds to d for matching.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        rest = "".join(x for x in unicodedata.normalize("NFD", ch) if not 0x300 <= ord(x) <= 0x36F)
        if rest != ch and len(rest) == 1:
            src.append(ch)
            dst.append(rest)
    src += ["đ", "Đ"]
    dst += ["d", "D"]
    return "".join(src), "".join(dst)


def fold_diacritics(c: Column) -> Column:
    """Decompose accented letters, drop combining marks, map đ/Đ to d/D.

    Letters without a canonical decomposition (ß, ø, ł) are kept. Input that is
    already decomposed loses its combining marks the same way, so composed and
    decomposed text fold to the same result. Case is kept.
    """
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(c, src, dst), _COMBINING_MARKS, "")


def base_normalize(c: Column) -> Column:
    """Fold, lowercase, collapse every run outside [a-z0-9] to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(fold_diacritics(c)), "[^a-z0-9]+", " "))


def normalize_person_name(c: Column) -> Column:
    """Canonical person name: base form, empty result becomes null."""
    b = base_normalize(c)
    return F.when(b != "", b)


def sort_name_tokens(c: Column) -> Column:
    """Sort the space-separated tokens of a normalized name, so reversed names compare equal."""
    return F.when(c.isNotNull(), F.array_join(F.array_sort(F.split(c, " ")), " "))


# Vietnamese legal-form prefix, removed once from the start of a company name.
COMPANY_PREFIX_PATTERN = (
    "^(cong ty|cty)( (co phan|cp|tnhh|trach nhiem huu han|mtv|lien doanh))*\\s*"
)

# Trailing English legal suffix words, removed while more than one word remains.
COMPANY_SUFFIX_WORDS = (
    "inc", "incorporated", "llc", "ltd", "limited", "corp", "corporation", "co",
    "company", "jsc", "plc", "gmbh", "sa", "ag", "group", "holdings",
)


def normalize_company(c: Column) -> Column:
    """Canonical company name.

    Base form; the Vietnamese legal prefix is stripped once (no word boundary,
    so 'ctyabc' gives 'abc'); trailing legal suffix words are stripped while
    more than one word remains. The leading space in the suffix pattern means
    the first word can never be removed. An empty result falls back to the
    base form; an empty base form is null.
    """
    s = base_normalize(c)
    no_prefix = F.trim(F.regexp_replace(s, COMPANY_PREFIX_PATTERN, ""))
    suffix = "( (" + "|".join(COMPANY_SUFFIX_WORDS) + "))+$"
    stripped = F.regexp_replace(no_prefix, suffix, "")
    return F.when(s == "", F.lit(None)).when(stripped == "", s).otherwise(stripped)


def fold_for_match(c: Column) -> Column:
    """Rule matching form: null becomes '', then folded and lowercased, punctuation kept."""
    return F.lower(fold_diacritics(F.coalesce(c, F.lit(""))))


def ellipsize(c: Column, limit: int = 60) -> Column:
    """Text over ``limit`` code points becomes its first ``limit`` plus an ellipsis."""
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("…"))).otherwise(c)

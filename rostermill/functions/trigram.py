"""Trigram set similarity and the candidate tier of a lead pair.

Trigrams follow the usual padded-word definition: every space-separated word
w contributes the distinct 3-character substrings of '  ' || w || ' '; the
trigram set of a text is the union over its words. Similarity is the Jaccard
ratio |A ∩ B| / |A ∪ B|, 0 when both sets are empty or either text is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier bounds, inclusive: tier 1 needs a similar name and a similar company;
# tier 2 a near-equal name with a weaker company match.
TIER1_NAME = (11, 20)      # 0.55
TIER1_COMPANY = (3, 10)    # 0.30
TIER2_NAME = (9, 10)       # 0.90
TIER2_COMPANY = (1, 5)     # 0.20


def trigrams(c: Column) -> Column:
    """Distinct padded-word trigrams of a normalized text, as array<string>; null text gives null."""
    words = F.filter(F.split(c, " "), lambda w: w != "")
    per_word = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.length(w) + 1),
            lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, 3),
        ),
    )
    return F.when(c.isNotNull(), F.array_distinct(F.flatten(per_word)))


def shared_count(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard ratio of two distinct-element arrays; 0 when both are empty or either is null."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.when(a.isNull() | b.isNull() | (union == 0), F.lit(0.0)).otherwise(inter / union)


def trigram_similarity(x: Column, y: Column) -> Column:
    return jaccard(trigrams(x), trigrams(y))


def meets(inter: Column, union: Column, bound: tuple[int, int]) -> Column:
    """inter/union >= num/den, compared exactly on integers (no float rounding at the bound)."""
    num, den = bound
    return inter * den >= union * num


def candidate_tier(name_sim: Column, company_sim: Column) -> Column:
    """1 for similar name and company, 2 for near-equal name with a weaker company, else null.

    Bounds are compared with a small tolerance so that ratios computed in double
    precision (11/20, 3/10, 9/10, 1/5 exactly) meet their bound.
    """
    eps = 1e-9

    def ge(c: Column, bound: tuple[int, int]) -> Column:
        return c >= (bound[0] / bound[1]) - eps

    return (
        F.when(ge(name_sim, TIER1_NAME) & ge(company_sim, TIER1_COMPANY), F.lit(1))
        .when(ge(name_sim, TIER2_NAME) & ge(company_sim, TIER2_COMPANY), F.lit(2))
        .otherwise(F.lit(None).cast("int"))
    )


def min_overlap(size: Column, bound: tuple[int, int]) -> Column:
    """ceil(size * num / den) in integer arithmetic: fewest shared grams a match can have."""
    num, den = bound
    return F.floor((size * num + (den - 1)) / den).cast("int")


def prefix_length(size: Column, bound: tuple[int, int]) -> Column:
    """Prefix-filter length: size - ceil(t * size) + 1 grams guarantee a shared gram for any match."""
    return size - min_overlap(size, bound) + 1

"""Document fingerprints by winnowing: the smallest k-gram hash of every window, with its position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a gram.
GRAM_WORDS = 5
#: Grams in a window. Two texts that share GRAM_WORDS + WINDOW_GRAMS - 1 words in a row share a fingerprint entry.
WINDOW_GRAMS = 4
_LOW = (1 << 32) - 1


def winnow(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """Array of the selected grams of a text as (hash, position), in text order.

    Words are runs without ASCII white space; position counts them from 0. The window's smallest hash is selected, the
    rightmost on ties. A text with fewer words than a gram is one gram; null counts as empty. Equal texts, also those that
    differ in white space only, have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    grams = _widened(F.transform(words, lambda w: F.xxhash64(w)), gram_words, lambda a, b: F.xxhash64(a, b))
    # The upper half orders by hash; the lower half falls with the position, so that the rightmost of equal hashes is smallest.
    placed = F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~_LOW)).bitwiseOR(F.lit(_LOW) - i))
    picked = F.array_distinct(_widened(placed, window, lambda a, b: F.least(a, b)))
    return F.transform(
        picked,
        lambda x: F.struct(F.shiftright(x, 32).cast("int").alias("hash"), (F.lit(_LOW) - x.bitwiseAND(_LOW)).cast("int").alias("position")),
    )


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of the hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    a, b = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / F.greatest(either, F.lit(1)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as comma-joined hash:position, hashes in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.hex(x["hash"].cast("long").bitwiseAND(_LOW)), F.lit(":"), x["position"].cast("string"))), ",")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times in an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _widened(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine every run of `width` values into one, from runs that at most double in each step.

    A shorter array gives one value, an empty one none.
    """

    def step(shift: int) -> Callable[[Column], Column]:
        def paired(x: Column) -> Column:
            count = F.greatest(F.size(x) - shift, F.lit(1))
            start = F.greatest(F.least(F.lit(shift + 1), F.size(x)), F.lit(1))
            return F.zip_with(F.slice(x, F.lit(1), count), F.slice(x, start, count), combine)

        return paired

    reached = 1
    while reached < width:
        shift = min(reached, width - reached)
        values = _bind(values, step(shift))
        reached += shift
    return values

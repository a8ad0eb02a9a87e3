"""One-permutation MinHash fingerprints of texts, as column expressions.

Every shingle of five words is hashed once. The hash's high bits choose one of
128 bins and each bin keeps its smallest hash. An empty bin takes over the value
of a filled bin chosen by a hash of the two bins' numbers (optimal
densification): the same choice for every text, uniform over the filled bins.
The low eight bits of each bin are packed into longs. Two unrelated bins agree by
chance once in 256, which the estimate corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomlens.llm.expressions import let

SHINGLE_WORDS = 5
BINS = 128
BIN_BITS = 7
VALUE_BITS = 8
VALUES_PER_LONG = 64 // VALUE_BITS
#: Bins looked at one by one before all filled bins are ranked.
PROBES = 5
CHANCE = 2.0 ** -VALUE_BITS


def _shingle_hashes(text: Column) -> Column:
    """Hashes of all shingles; a text of fewer words is one shingle, one without words has none."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0)))
        each = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(hashes) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), shingles)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _bin_minima(hashes: Column) -> Column:
    """The smallest hash of every filled bin: in sorted order, the first of its run."""
    def first_of_runs(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))

    return let(F.sort_array(hashes), first_of_runs)


def _densified(minima: Column) -> Column:
    """One long per bin, in bin order, with the bin's value in its low bits.

    An empty bin looks at a few bins in an order drawn by hash. If all are empty
    too, the filled bin with the smallest hash is next. The order depends on the
    empty bin's number alone, as agreement between texts requires.
    """
    low = (1 << VALUE_BITS) - 1

    def slot(number: Column, value: Column) -> Column:
        return F.shiftleft(number, VALUE_BITS).bitwiseOR(value.bitwiseAND(F.lit(low)))

    def fill(bins: Column) -> Column:
        def borrowed(number: Column) -> Column:
            def looked_up(attempt: int) -> Column:
                probe = F.xxhash64(number, F.lit(attempt)).bitwiseAND(F.lit(BINS - 1))
                return F.get(minima, (F.array_position(bins, probe) - 1).cast("int"))

            ranked = F.transform(minima, lambda h: F.xxhash64(number, _bin(h)).bitwiseAND(F.lit(~low)).bitwiseOR(h.bitwiseAND(F.lit(low))))
            return slot(number, F.coalesce(*(looked_up(k) for k in range(PROBES)), F.array_min(ranked)))

        numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))
        return F.transform(F.array_except(numbers, bins), borrowed)

    filled = F.transform(minima, lambda h: slot(_bin(h), h))
    return F.sort_array(F.concat(filled, let(F.transform(minima, _bin), fill)))


def _packed(slots: Column) -> Column:
    low = (1 << VALUE_BITS) - 1

    def word(k: Column) -> Column:
        part = F.slice(slots, k * VALUES_PER_LONG + 1, VALUES_PER_LONG)
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda acc, s: F.shiftleft(acc, VALUE_BITS).bitwiseOR(s.bitwiseAND(F.lit(low))))

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // VALUES_PER_LONG - 1)), word)


def minhash_fingerprint(text: Column) -> Column:
    """The text's fingerprint as an array of 16 longs.

    Null counts as empty, and a text without words has an empty array. Case
    and the kind and amount of white space between words do not matter.
    """
    minima = _bin_minima(_shingle_hashes(F.coalesce(text, F.lit(""))))
    return let(minima, lambda m: F.when(F.size(m) > 0, let(_densified(m), _packed)).otherwise(F.array().cast("array<bigint>")))


def fingerprint_text(fingerprint: Column) -> Column:
    """The packed fingerprint as lowercase hex digits; empty for a text without words."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    def differing(x: Column) -> Column:
        x = x.bitwiseOR(F.shiftrightunsigned(x, 4))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda acc, n: acc + n)
    agreeing = 1 - apart / F.lit(float(BINS))
    estimate = F.greatest(F.lit(0.0), (agreeing - CHANCE) / (1 - CHANCE))
    both, either = (F.size(a) == 0) & (F.size(b) == 0), (F.size(a) == 0) | (F.size(b) == 0)
    return F.when(both, 1.0).when(either, 0.0).otherwise(estimate)

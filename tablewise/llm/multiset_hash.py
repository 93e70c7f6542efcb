"""Order-free fingerprints of documents: sums of wide vectors hashed from their parts.

A fingerprint is a vector of numbers modulo powers of two.  Adding the vector of a
paragraph inserts it, subtracting removes it, and the order of paragraphs does not
matter.  The first lanes hold full-range hashes of paragraphs and tell whether two
texts are equal.  The others count, for single bits of the hashes of clauses, how
often each is set; from them the share of common clauses can be estimated.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lanes for equality, each a sum modulo 2**32.
WIDE_LANES = 8
#: Numbers that each hold four bit counts, 16 bits apart and modulo 2**14.
COUNT_WORDS = 32
EACH_COUNT = 0x0001_0001_0001_0001
COUNT_LIMIT = 0x3FFF_3FFF_3FFF_3FFF


def fingerprint(text: Column) -> Column:
    """The vector of a text: the sum of those of its paragraphs and clauses.

    An empty text is one empty paragraph; a NULL text has no vector.  Each lane hashes its
    number before the part, so that parts which collide in one lane differ in the others.
    """
    paragraphs = F.split(text, "\n")
    wide = F.aggregate(
        paragraphs,
        F.array_repeat(F.lit(0).cast("long"), WIDE_LANES),
        lambda total, part: F.transform(total, lambda lane, i: (lane + F.pmod(F.xxhash64(i, part), F.lit(2**32))) % 2**32),
    )
    clauses = F.filter(F.split(text, r"[\p{P}\p{S}\n]+\s*"), lambda s: s != "")
    hashes = F.transform(clauses, lambda s: F.array(F.xxhash64(F.lit(1), s), F.xxhash64(F.lit(2), s)))

    def add(total: Column, pair: Column) -> Column:
        bits = lambda i: F.call_function("shiftrightunsigned", F.get(pair, F.shiftright(i, 4)), i.bitwiseAND(15))
        return F.transform(total, lambda lane, i: (lane + bits(i).bitwiseAND(F.lit(EACH_COUNT))).bitwiseAND(F.lit(COUNT_LIMIT)))

    counts = F.aggregate(hashes, F.array_repeat(F.lit(0).cast("long"), COUNT_WORDS), add)
    return F.concat(wide, F.array(F.size(clauses).cast("long")), counts)


def insert(total: Column, part: Column) -> Column:
    """The vector of a text after more paragraphs, whose vector is ``part``, have joined it."""
    return _by_lane(total, part, lambda a, b: (a + b) % 2**32, lambda a, b: (a + b).bitwiseAND(F.lit(COUNT_LIMIT)))


def delete(total: Column, part: Column) -> Column:
    """The vector of a text without the paragraphs whose vector is ``part``: the inverse of :func:`insert`."""
    # One more than the greatest count is lent to each of the four, so that none borrows from the next.
    lent = F.lit(EACH_COUNT << 14)
    return _by_lane(total, part, lambda a, b: F.pmod(a - b, F.lit(2**32)), lambda a, b: (a + lent - b).bitwiseAND(F.lit(COUNT_LIMIT)), sign=-1)


def _by_lane(one: Column, other: Column, wide, counts, sign: int = 1) -> Column:
    return F.transform(
        F.arrays_zip(one.alias("a"), other.alias("b")),
        lambda x, i: F.when(i < WIDE_LANES, wide(x["a"], x["b"])).when(i == WIDE_LANES, x["a"] + sign * x["b"]).otherwise(counts(x["a"], x["b"])),
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common clauses of two fingerprints, 0 to 1.

    A bit of a clause's hash counts as +1 or -1, so the mean square of a lane estimates
    the size of a multiset, and that of a difference of lanes the size of what differs.
    Counts are known modulo 2**14, so a lane is taken as the value nearest to 0 that fits:
    the true one unless single clauses are repeated more than about 2**14 times.
    """
    start, number = WIDE_LANES + 2, F.lit(WIDE_LANES)
    centred = lambda x: F.pmod(x + 2**14, F.lit(2**15)) - 2**14
    unpack = lambda v: F.flatten(
        F.transform(
            F.slice(v, start, COUNT_WORDS),
            lambda x: F.array(*(centred(2 * F.shiftright(x, s).bitwiseAND(0x3FFF) - F.get(v, number)) for s in (0, 16, 32, 48))),
        )
    )
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    apart = square(F.zip_with(unpack(one), unpack(other), lambda a, b: a - b))
    size = square(unpack(one)) + square(unpack(other))
    close = F.when(size > 0, F.greatest(F.lit(0.0), 1 - apart / size)).otherwise(1.0)
    return F.when(one == other, 1.0).otherwise(close)


def as_text(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), ".")

"""Document fingerprints that follow edit distance: order MinHash.

A text is a sequence of word k-mers. The i-th occurrence of a k-mer is an
element of its own, so repetitions count. A hash deals the elements into bins
and orders each bin; the ``per_bin`` smallest elements of a bin are put back
into text order and hashed together. Texts agree in a bin if they share these
elements and their order, so moved passages lower the likeness, unlike in
plain MinHash.

Everything is an expression of Spark's own array functions. Arrays hold whole
numbers into which hash and position are packed, so that sorting them is cheap.

In scripts written without spaces every character counts as a word.

Defined cases: a null text is empty; texts without words have an empty
fingerprint, and a likeness of 1 to each other and 0 to any other text; texts
of fewer than ``k`` words have one shorter k-mer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
K = 3
PER_BIN = 2
# 2**6 bins. Packed numbers hold 36 bits of hash, of which the first 6 name the bin, above 27 bits of position.
BIN_BITS = 6
POSITION_BITS = 27
HASH_BITS = 36
MARK_BITS = 18


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _packed(hashed: Column, position: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(hashed, 64 - HASH_BITS), POSITION_BITS)
    return high.bitwiseOR(position.cast("bigint"))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS + HASH_BITS - BIN_BITS)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _kmers(words: Column, k: int) -> Column:
    """Hash and position of every k-mer, sorted, so that equal k-mers stand together in text order."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))
    return F.sort_array(F.transform(places, lambda i: _packed(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i)))


def _occurrence(kmers: Column, i: Column) -> Column:
    """How many equal k-mers stand before place ``i``: the largest step back that stays among them, bit by bit."""
    def same(back: Column) -> Column:
        return (back <= i) & (_hash(F.get(kmers, F.greatest(i - back, F.lit(0)))) == _hash(F.get(kmers, i)))

    steps = F.array(*[F.lit(1 << b) for b in range(POSITION_BITS - 1, -1, -1)])
    count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
    return F.when(same(F.lit(1)), count).otherwise(F.lit(0))


def _smallest(kmers: Column, per_bin: int) -> Column:
    """The ``per_bin`` smallest elements of each bin, bin after bin."""
    elements = F.sort_array(F.transform(
        kmers, lambda x, i: _packed(F.xxhash64(_hash(x), _occurrence(kmers, i)), _position(x))))
    return _with(elements, lambda e: F.filter(
        e, lambda x, i: (i < per_bin) | (_bin(F.get(e, F.greatest(i - per_bin, F.lit(0)))) != _bin(x))))


def _marks(smallest: Column, per_bin: int) -> Column:
    """One number per bin that is not empty: the bin and the hash of its elements in text order."""
    def mark(x: Column, i: Column) -> Column:
        held = F.filter(F.slice(smallest, i + 1, per_bin), lambda y: _bin(y) == _bin(x))
        # Position above hash, to sort by the text; then the hash alone.
        turned = F.sort_array(F.transform(
            held, lambda y: F.shiftleft(_position(y), HASH_BITS).bitwiseOR(_hash(y))))
        order = F.xxhash64(F.transform(turned, lambda y: y.bitwiseAND(F.lit((1 << HASH_BITS) - 1))))
        value = F.shiftleft(_bin(x), MARK_BITS).bitwiseOR(F.shiftrightunsigned(order, 64 - MARK_BITS))
        first = (i == 0) | (_bin(F.get(smallest, F.greatest(i - 1, F.lit(0)))) != _bin(x))
        return F.when(first, value.cast("int"))

    return F.array_compact(F.transform(smallest, mark))


def order_minhash(text: Column, k: int = K, per_bin: int = PER_BIN) -> Column:
    """The fingerprint of a text as a sorted array of numbers, at most one for each bin."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $1 ")
    words = F.filter(F.split(spaced, r"\s+"), lambda w: w != "")
    return _with(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<int>")).otherwise(
        _with(_kmers(w, k), lambda kmers: _with(_smallest(kmers, per_bin), lambda s: _marks(s, per_bin)))))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, six for each bin that is not empty."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in which two fingerprints agree, from 0 to 1."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)

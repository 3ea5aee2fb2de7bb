"""Document fingerprints by one-permutation MinHash, in built-in expressions only.

Every shingle is hashed once. The top bits of a hash name its bin, and a bin keeps its smallest
hash. An empty bin borrows from the first filled bin of a probe sequence of its own, which is the
same for all documents (optimal densification; Shrivastava, 2017). Only the low bits of each bin
are stored, so unrelated bins agree by chance, which ``likeness`` takes out (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import let
from staycast.llm.columns import WORD_PATTERN, sanitize_text

_HASH_BITS = 62
_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4
_DIRECT_PROBES = 6


def _index_range(count: Column | int) -> Column:
    return F.sequence(F.lit(0), F.lit(count) - 1)


@dataclass(frozen=True)
class MinHash:
    """The shape of a fingerprint: ``bins`` values of ``bits`` bits, over ``shingle_words`` words.

    The default takes 64 bytes and estimates a similarity to within about 0.05.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bins < _PACK_BITS
            or self.bits not in (1, 2, 4, 8)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits 1, 2, 4 or 8"
            )

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def shingle_hashes(self, text: Column) -> Column:
        """The hash of each run of lower-cased words. A shorter text, even empty, is one run."""

        def runs(words: Column) -> Column:
            def hashed(start: Column) -> Column:
                members = [
                    F.get(words, start + step) for step in range(self.shingle_words)
                ]
                return F.shiftrightunsigned(F.xxhash64(*members), 64 - _HASH_BITS)

            count = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            return F.transform(_index_range(count), hashed)

        words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
        return let(F.transform(words, lambda word: F.xxhash64(word)), runs)

    def bin_minima(self, hashes: Column) -> Column:
        """The smallest hash of each bin, null for an empty one.

        Each bin's largest possible value is sorted in as a marker, so every bin has a first entry.
        """
        width = 1 << self._value_bits
        markers = F.sequence(
            F.lit(width - 1), F.lit(self.bins * width - 1), F.lit(width)
        )

        def firsts(ordered: Column) -> Column:
            def opens_bin(value: Column, at: Column) -> Column:
                return (at == 0) | (value.bitwiseXOR(F.get(ordered, at - 1)) >= width)

            return F.filter(ordered, opens_bin)

        minima = let(F.sort_array(F.concat(hashes, markers)), firsts)
        return F.transform(
            minima, lambda value: F.when(value % width != width - 1, value)
        )

    def densify(self, minima: Column) -> Column:
        """Fill the empty bins.

        A probe sequence starts with a few hashed attempts. It goes on through all bins in a hashed
        order, so it ends however few are filled, and only those need to be looked at. A borrowed
        value is hashed with its new bin: otherwise all bins of two short texts could agree by one
        and the same accident of their low bits.
        """

        def fill(values: Column, filled: Column) -> Column:
            def borrowed(empty: Column) -> Column:
                def attempt(number: Column) -> Column:
                    return values[F.pmod(F.hash(empty, number), F.lit(self.bins))]

                def place(other: Column) -> Column:
                    return F.xxhash64(empty, other).bitwiseAND(-self.bins) + other

                first = F.array_min(F.transform(filled, place)).bitwiseAND(
                    self.bins - 1
                )
                attempts = [attempt(F.lit(number)) for number in range(_DIRECT_PROBES)]
                lent = F.coalesce(*attempts, values[first.cast("int")])
                return F.shiftrightunsigned(F.xxhash64(lent, empty), 1)

            return F.transform(
                values, lambda value, at: F.coalesce(value, borrowed(at))
            )

        def with_filled(values: Column) -> Column:
            filled = F.filter(
                _index_range(self.bins), lambda at: values[at].isNotNull()
            )
            return let(filled, lambda bound: fill(values, bound))

        return let(minima, with_filled)

    def pack(self, values: Column) -> Column:
        """The low bits of all bins, first bin first, as hexadecimal text."""
        per_pack = _PACK_BITS // self.bits
        base = 1 << self.bits

        def packs(bound: Column) -> Column:
            def digits(number: Column) -> Column:
                def append(packed: Column, step: Column) -> Column:
                    return packed * base + bound[number * per_pack + step] % base

                packed = F.aggregate(
                    _index_range(per_pack), F.lit(0).cast("bigint"), append
                )
                return F.lpad(F.lower(F.hex(packed)), _PACK_DIGITS, "0")

            return F.array_join(
                F.transform(_index_range(self.bins // per_pack), digits), ""
            )

        return let(values, packs)

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text. Null is read as the empty text."""
        hashes = self.shingle_hashes(F.coalesce(text, F.lit("")))
        return self.pack(self.densify(self.bin_minima(hashes)))

    def likeness(self, first: Column, second: Column) -> Column:
        """The Jaccard similarity, from 0 to 1, that two fingerprints suggest; null if one is."""
        lowest_bits = sum(1 << at for at in range(0, _PACK_BITS, self.bits))

        def estimate(pair: Column) -> Column:
            def add(total: Column, number: Column) -> Column:
                start = number * _PACK_DIGITS + 1
                left, right = (
                    F.conv(F.substring(pair[side], start, _PACK_DIGITS), 16, 10).cast(
                        "bigint"
                    )
                    for side in (0, 1)
                )
                return total + let(left.bitwiseXOR(right), differing_bins)

            def differing_bins(flips: Column) -> Column:
                folded = reduce(
                    lambda so_far, at: so_far.bitwiseOR(F.shiftright(flips, at)),
                    range(1, self.bits),
                    flips,
                )
                return F.bit_count(folded.bitwiseAND(lowest_bits))

            return F.aggregate(
                _index_range(self.bins * self.bits // _PACK_BITS), F.lit(0), add
            )

        unrelated = self.bins * (1 - 0.5**self.bits)
        corrected = 1 - let(F.array(first, second), estimate) / unrelated
        return let(corrected, lambda value: F.when(value < 0, 0.0).otherwise(value))


def fingerprint_documents(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add each whole text's fingerprint, to be compared by ``scheme.likeness``. Needs no shuffle.

    Texts with the same words, whatever their case and spacing, have equal fingerprints. So do all
    null, empty and blank texts. A fingerprint has the same size for a text of any length.
    Other columns are kept unless the output replaces them, and an empty table stays empty.
    """
    return docs.withColumn(output, scheme.fingerprint(sanitize_text(text)))

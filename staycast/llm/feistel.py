"""A keyed permutation of mixed-radix numerals, as a Feistel network of built-in expressions.

A numeral is an array of digits, each below the radix at its place. The even and the odd places
are the network's two halves. A round adds a keyed digest of one half to the other, digit by digit,
so any format that can be written as a numeral of two or more places is permuted within itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.scalars import let

ROUNDS = 10


def _apply_feistel_rounds(
    digits: Column, radices: Column, key: Column, sign: int
) -> Column:
    """Encipher for a ``sign`` of 1, decipher for -1."""

    def one_round(state: Column, number: Column) -> Column:
        def add(digest: Column) -> Column:
            def shifted(digit: Column, at: Column) -> Column:
                shift = sign * F.pmod(F.xxhash64(digest, at), radices[at]).cast("int")
                moving = (at + number) % 2 == 0
                return F.when(moving, F.pmod(digit + shift, radices[at])).otherwise(
                    digit
                )

            return F.transform(state, shifted)

        resting = F.filter(state, lambda _, at: (at + number) % 2 == 1)
        message = F.concat(F.array(number, F.size(state)), resting).cast(
            "array<string>"
        )
        return let(F.sha2(F.concat_ws(",", key, message), 256), add)

    first, last = (0, ROUNDS - 1)[::sign]
    return F.aggregate(F.sequence(F.lit(first), F.lit(last)), digits, one_round)


def _increment_mixed_radix(digits: Column, radices: Column, step: int) -> Column:
    """The next (1) or previous (-1) numeral, lowest place first, wrapping around at the ends."""

    def stepped(bound: Column) -> Column:
        absorbs = F.zip_with(
            bound, radices, lambda at, radix: (at + step).between(0, radix - 1)
        )

        def carry(reach: Column) -> Column:
            def moved(digit: Column, at: Column) -> Column:
                reached = (reach == 0) | (at < reach)
                return F.when(reached, F.pmod(digit + step, radices[at])).otherwise(
                    digit
                )

            return F.transform(bound, moved)

        return let(F.array_position(absorbs, True), carry)

    return let(digits, stepped)


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """The numeral that follows ``digits`` in the secret order of ``key``, or that precedes it.

    Enciphering alone would leave one value in each format as it is, on average. Stepping through
    the enciphered order makes the permutation a single cycle, so every value changes.
    """
    enciphered = _apply_feistel_rounds(digits.cast("array<int>"), radices, key, 1)
    return _apply_feistel_rounds(
        _increment_mixed_radix(enciphered, radices, -1 if inverse else 1),
        radices,
        key,
        -1,
    )

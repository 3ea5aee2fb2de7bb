"""Replacing personal data by keyed pseudonyms of the same format, in built-in expressions only.

A text is split at the values found in it and put together again around their pseudonyms. Nothing
is looked up or shuffled: equal values get equal pseudonyms, in any document and any later run,
because each kind of value is permuted under the same secret.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import let, named
from staycast.llm.columns import expand_struct
from staycast.llm.feistel import permute
from staycast.llm.personal_formats import PII_FORMATS, PII_PREFILTER_PATTERN, interleave

# No value starts within a word, and testing that once spares most places all the formats.
_PII_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(one.pattern for one in PII_FORMATS)})"
)
_FINDINGS_SCHEMA = "array<struct<kind: string, value: string>>"


def _detect_pii_kind(value: Column) -> Column:
    """The first format that the value is valid in, or null."""
    fits = [
        F.when(
            value.rlike(f"^(?:{one.pattern})$"), F.when(one.is_valid(value), one.kind)
        )
        for one in PII_FORMATS
    ]
    return F.coalesce(*fits)


def _build_replacement(
    value: Column, kind: Column, secret: str, inverse: bool
) -> Column:
    def by_kind(options: list[Column | str]) -> Column:
        return F.coalesce(
            *[F.when(kind == one.kind, its) for one, its in zip(PII_FORMATS, options)]
        )

    keys = [
        hmac.digest(secret.encode(), one.kind.encode(), hashlib.sha256)
        for one in PII_FORMATS
    ]
    key = by_kind([one.hex() for one in keys])
    digits = let(
        by_kind([one.read(value) for one in PII_FORMATS]),
        lambda numeral: let(
            numeral["radix"],
            lambda radices: permute(numeral["digit"], radices, key, inverse),
        ),
    )
    written = let(
        digits, lambda bound: by_kind([one.write(value, bound) for one in PII_FORMATS])
    )
    replaced = F.when(kind.isNull(), value).otherwise(written)
    return F.struct(kind.alias("kind"), replaced.alias("value"))


def _replace_pii(
    docs: DataFrame, secret: str, text: str, findings: str, inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def replace(value: Column) -> Column:
        return let(
            _detect_pii_kind(value),
            lambda kind: _build_replacement(value, kind, secret, inverse),
        )

    def assemble(found: Column) -> Column:
        rewritten = interleave(F.split(named(text), _PII_PATTERN), found["value"])
        valid = F.filter(found, lambda one: one["kind"].isNotNull())
        return F.when(
            F.size(valid) > 0, F.struct(rewritten.alias(text), valid.alias(findings))
        )

    values = F.regexp_extract_all(named(text), F.lit(_PII_PATTERN), 0)
    changed = F.when(
        named(text).rlike(PII_PREFILTER_PATTERN),
        let(F.transform(values, replace), assemble),
    )
    unchanged = F.struct(
        named(text).alias(text), F.array().cast(_FINDINGS_SCHEMA).alias(findings)
    )
    return expand_struct(docs, F.coalesce(changed, unchanged))


def pseudonymize(
    docs: DataFrame, secret: str, text: str = "text", findings: str = "pseudonyms"
) -> DataFrame:
    """Rewrite ``text`` with pseudonyms, and list their kinds and values in ``findings``.

    It covers e-mail addresses, credentials, IBANs, phone numbers, payment cards, US social security
    numbers, IPv4 addresses and dates from 1900 to 2099. A pseudonym is valid in the layout of its
    original and differs from it, though letters beyond Latin-1 stay as they are. A number with a
    wrong check digit, or a day that does not exist, is left alone. So are null and empty texts,
    which have no findings. Rows are rewritten one by one and at any length, so repeated rows stay
    repeated.
    Other columns are kept unless the output replaces them, and an empty table stays empty.

    Keys derived from ``secret`` are part of the query plan: guard event logs like the secret.
    """
    return _replace_pii(docs, secret, text, findings, inverse=False)


def restore(
    docs: DataFrame, secret: str, text: str = "text", findings: str = "originals"
) -> DataFrame:
    """Undo ``pseudonymize``, given the same secret.

    Only dates can come back differently, where a pseudonym does not show its layout: ``3/7/2021``
    may gain leading zeros, and ``25/12/2021`` is lost if its pseudonym can be read month first.
    """
    return _replace_pii(docs, secret, text, findings, inverse=True)

"""PII formats: how each is detected, validated, and converted to and from a mixed-radix numeral.

A numeral is an array of ``(digit, radix)`` structs. Any numeral with the same radices is formatted
back into a valid value with the original layout.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.scalars import let

# A match must not be part of a word or a longer number, such as a decimal or a version.
_START_BOUNDARY = r"(?<![\p{L}\p{N}_])(?<![0-9][.-])"
_END_BOUNDARY = r"(?![\p{L}\p{N}_]|[.-][0-9])"

# Lowercase Latin-1 letters whose uppercase form is a single Latin-1 character.
_ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
}
# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_DAYS_PER_ERA = 4297
_CREDENTIAL_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?:=["']?|["']? ?[=:] ?["'])"""
)


@dataclass(frozen=True)
class PiiFormat:
    """The format of one PII kind. ``write`` takes the original value and its pseudonym's digits."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _digit_with_radix(digit: Column, radix: Column | int) -> Column:
    return F.struct(digit.cast("int").alias("digit"), F.lit(radix).alias("radix"))


def _split_chars(value: Column) -> Column:
    return F.split(value, "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _build_alphabet_format(
    kind: str,
    pattern: str,
    alphabets: tuple[str, ...],
    hidden: str,
    is_valid: Callable[[Column], Column] = F.isnotnull,
    with_check_digits: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format that preserves each character's alphabet and case.

    ``hidden`` is a regex with three groups: preserved prefix, permuted middle and preserved suffix.
    """

    def extract_group(value: Column, group: int) -> Column:
        return F.regexp_extract(value, f"^{hidden}$", group)

    def find_char_index(char: Column, alphabet: str) -> Column:
        return F.instr(F.lit(alphabet + alphabet.upper()), char) - 1

    def encode_char(char: Column) -> Column:
        candidates = [
            F.when(
                find_char_index(char, alphabet) >= 0,
                _digit_with_radix(
                    find_char_index(char, alphabet) % len(alphabet), len(alphabet)
                ),
            )
            for alphabet in alphabets
        ]
        return F.coalesce(*candidates)

    def decode_digit(char: Column, digit: Column) -> Column:
        def decode_in_alphabet(alphabet: str) -> Column:
            index = find_char_index(char, alphabet)
            start = index - index % len(alphabet) + digit + 1
            return F.when(
                index >= 0, F.substring(F.lit(alphabet + alphabet.upper()), start, 1)
            )

        return F.coalesce(*map(decode_in_alphabet, alphabets))

    alphabet_chars = "".join(alphabets)
    char_class = f"[{alphabet_chars}{alphabet_chars.upper()}]"

    def extract_permutable_chars(value: Column) -> Column:
        return F.regexp_extract_all(extract_group(value, 2), F.lit(char_class), 0)

    def format_value(value: Column, digits: Column) -> Column:
        new_chars = F.zip_with(extract_permutable_chars(value), digits, decode_digit)
        middle = interleave(F.split(extract_group(value, 2), char_class), new_chars)
        return let(
            F.concat(extract_group(value, 1), middle, extract_group(value, 3)),
            with_check_digits,
        )

    return PiiFormat(
        kind,
        pattern,
        lambda value: F.transform(extract_permutable_chars(value), encode_char),
        format_value,
        is_valid,
    )


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate ``segments[0], values[0], segments[1], ...``, reversing a ``split``."""
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )


def _with_luhn_digit(card: Column) -> Column:
    def compute_luhn_term(char: Column, index: Column) -> Column:
        value = char.cast("int") * (2 - index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    payload = F.left(card, F.length(card) - 1)
    terms = F.transform(
        _split_chars(F.reverse(_extract_digits(payload))), compute_luhn_term
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    country = F.substring(iban, 1, 2)
    account = F.substr(iban, F.lit(5))
    rotated = F.concat(F.replace(account, F.lit(" ")), country, F.lit("00"))
    check_digits = 98 - F.aggregate(_split_chars(rotated), F.lit(0), update_remainder)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """Return the start and size of the range of octets with the same number of digits."""
    by_length = [
        F.array(*map(F.lit, numbers)) for numbers in ((0, 10, 100), (10, 90, 156))
    ]
    return by_length[0][F.length(octet) - 1], by_length[1][F.length(octet) - 1]


def _parse_ipv4(address: Column) -> Column:
    def parse_octet(octet: Column) -> Column:
        range_start, range_size = _octet_range(octet)
        return _digit_with_radix(octet.cast("int") - range_start, range_size)

    return F.transform(F.split(address, r"\."), parse_octet)


def _format_ipv4(address: Column, digits: Column) -> Column:
    def format_octet(octet: Column, digit: Column) -> Column:
        return (_octet_range(octet)[0] + digit).cast("string")

    return F.array_join(F.zip_with(F.split(address, r"\."), digits, format_octet), ".")


def _parse_ssn(ssn: Column) -> Column:
    area, group, serial = (F.split(ssn, "-")[i].cast("int") - 1 for i in range(3))
    area_index = area - (area > 665).cast("int")
    return F.array(
        _digit_with_radix(area_index, 898),
        _digit_with_radix(serial, 9999),
        _digit_with_radix(group, 99),
    )


def _format_ssn(_: Column, digits: Column) -> Column:
    area, serial, group = (digits[i] + 1 for i in range(3))
    return F.format_string(
        "%03d-%02d-%04d", area + (area > 665).cast("int"), group, serial
    )


def _try_date_formats(text: Column) -> dict[str, Column]:
    return {
        fmt: F.when(text.rlike(f"^{pattern}$"), F.try_to_date(text, fmt))
        for fmt, pattern in _DATE_FORMATS.items()
    }


def _day_number(text: Column) -> Column:
    return F.datediff(F.coalesce(*_try_date_formats(text).values()), F.lit(_FIRST_DAY))


def _parse_date(text: Column) -> Column:
    def to_numeral(day_number: Column) -> Column:
        era = _digit_with_radix(F.floor(day_number / _DAYS_PER_ERA), _ERAS)
        return F.array(
            _digit_with_radix(day_number % _DAYS_PER_ERA, _DAYS_PER_ERA), era
        )

    return let(_day_number(text), to_numeral)


def _format_date(text: Column, digits: Column) -> Column:
    new_date = F.date_add(F.lit(_FIRST_DAY), digits[0] + digits[1] * _DAYS_PER_ERA)
    parsed_dates = _try_date_formats(text).items()
    return F.coalesce(
        *[
            F.when(parsed.isNotNull(), F.date_format(new_date, fmt))
            for fmt, parsed in parsed_dates
        ]
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IBAN_ACCOUNT_PATTERN = r"(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){2,6}(?: \d{1,3})?)"
_GROUPED_CARD_PATTERN = "|".join(
    rf"\d{{3}}(?:{sep}\d{{4}}){{3}}|\d{{3}}{sep}\d{{6}}{sep}\d{{4,5}}" for sep in " -"
)

# Order matters: when formats overlap, the first match takes precedence.
PII_FORMATS = (
    _build_alphabet_format(
        "email",
        r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@"
        r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        (string.digits, string.ascii_lowercase, _ACCENTED_LETTERS),
        hidden=r"()(.*)(\.[^.]*)",
    ),
    _build_alphabet_format(
        "credential",
        rf"(?<![\p{{L}}\p{{N}}])(?:AKIA[A-Z0-9]{{16}}{_END_BOUNDARY}|{_CREDENTIAL_PREFIX_PATTERN}[\w+/-]{{8,}}+)",
        (string.digits, string.ascii_lowercase[:6], string.ascii_lowercase[6:]),
        hidden=f"(AKIA|{_CREDENTIAL_PREFIX_PATTERN})(.*)()",
    ),
    _build_alphabet_format(
        "iban",
        rf"{_START_BOUNDARY}[A-Z]{{2}}\d\d{_IBAN_ACCOUNT_PATTERN}{_END_BOUNDARY}",
        (string.digits, string.ascii_lowercase),
        hidden="(....)(.*)()",
        is_valid=lambda iban: iban == _with_iban_check_digits(iban),
        with_check_digits=_with_iban_check_digits,
    ),
    _build_alphabet_format(
        "phone",
        rf"{_START_BOUNDARY}(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+1 ?\d{{3}} ?\d{{3}}[ -]?\d{{4}}|\+[2-9](?:[ .-]?\(?\d\)?){{7,13}}(?<=\d)){_END_BOUNDARY}",
        (string.digits,),
        hidden=r"(\+[2-9]\D*\d|\+?1(?=(?:\D*\d){10})|)(.*)()",
    ),
    _build_alphabet_format(
        "card",
        rf"{_START_BOUNDARY}[1-9](?:\d{{12,18}}|{_GROUPED_CARD_PATTERN}){_END_BOUNDARY}",
        (string.digits,),
        hidden="(.)(.*)(.)",
        is_valid=lambda card: card == _with_luhn_digit(card),
        with_check_digits=_with_luhn_digit,
    ),
    PiiFormat(
        "ssn",
        rf"{_START_BOUNDARY}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_END_BOUNDARY}",
        _parse_ssn,
        _format_ssn,
    ),
    PiiFormat(
        "ip",
        rf"{_START_BOUNDARY}{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}{_END_BOUNDARY}",
        _parse_ipv4,
        _format_ipv4,
    ),
    PiiFormat(
        "date",
        rf"{_START_BOUNDARY}(?:{'|'.join(_DATE_FORMATS.values())})(?:(?=T\d\d:)|{_END_BOUNDARY})",
        _parse_date,
        _format_date,
        is_valid=lambda text: _day_number(text).between(0, _ERAS * _DAYS_PER_ERA - 1),
    ),
)
# Cheap prefilter: every supported PII value contains a match, and most prose does not.
PII_PREFILTER_PATTERN = "[0-9@=:]|AKIA"

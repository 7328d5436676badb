"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, converted to its rank among all values of its format, and permuted by a
keyed Feistel network. Pseudonyms are therefore also valid: card numbers pass their checksum and
dates exist. The mapping is deterministic for a given key, so it is consistent across documents and
runs without a lookup table. It is also collision-free and reversible.

Anyone with the key can recover the original values. For small domains such as dates, they can also
be recovered with a chosen-plaintext attack.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.llm.batches import limit_arrow_batch_size
from loadquay.llm.feistel import FeistelCipher
from loadquay.names import generate_unique_name

_DIGITS = string.digits
# Characters are substituted within their own alphabet. Other scripts are left unchanged.
_ALPHABETS = (
    _DIGITS,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABET_BY_CHAR = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}
_PERMUTED_CHARACTER = re.compile(
    f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS).upper()}]"
)
_DIGIT_PATTERN = re.compile("[0-9]")
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Supported date formats. Ambiguous dates are parsed with the first matching format.
_DATE_FORMATS = (
    "{y}-{m:02}-{d:02}",
    "{y}/{m:02}/{d:02}",
    "{m:02}/{d:02}/{y}",
    "{d:02}/{m:02}/{y}",
    "{d:02}.{m:02}.{y}",
    "{m}/{d}/{y}",
    "{d}/{m}/{y}",
    "{d}.{m}.{y}",
    "{month} {d}, {y}",
    "{d} {month} {y}",
)
# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the
# first. The group count is the only way to separate such an IBAN from a trailing code or amount.
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
# Valid area, group and serial numbers for a US Social Security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _permute_email(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the letters and digits of the local part, preserving case and the domain."""
    local_part, _, domain = value.rpartition("@")
    chars = [char.lower() for char in _PERMUTED_CHARACTER.findall(local_part)]
    alphabets = [_ALPHABET_BY_CHAR[char] for char in chars]
    permuted = cipher.permute_fields(chars, alphabets, f"email {domain.lower()}")
    return (
        f"{_fill_template(local_part, permuted, _PERMUTED_CHARACTER)}@{domain}"
        if chars
        else None
    )


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the account number, preserve the country code, and recompute the check digits."""
    normalized = value.replace(" ", "").lower()
    country, check_digits, account = normalized[:2], normalized[2:4], normalized[4:]
    if check_digits != _compute_iban_check_digits(country, account):
        return None
    alphabets = [_ALPHABET_BY_CHAR[char] for char in account]
    account = "".join(cipher.permute_fields(account, alphabets, f"iban {country}"))
    return _fill_template(
        value,
        country + _compute_iban_check_digits(country, account) + account,
        _PERMUTED_CHARACTER,
    )


def _permute_valid_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number that passes the Luhn check."""
    return (
        None
        if _luhn_remainder(_DIGIT_PATTERN.findall(value))
        else _permute_card(value, cipher)
    )


def _permute_mistyped_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a 16-digit number that fails the Luhn check, so a typo does not leak a card."""
    return (
        _permute_card(value, cipher)
        if _luhn_remainder(_DIGIT_PATTERN.findall(value))
        else None
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(field in domain for field, domain in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, _SSN_FIELDS, "ssn")
    )


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the last ten digits, so a number maps consistently with or without its country code.

    North American area codes and exchanges never start with 0 or 1; pseudonyms preserve this.
    """
    digits = _DIGIT_PATTERN.findall(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix, national = digits[:-10], digits[-10:]
    domains = [_DIGITS] * len(national)
    for i in (0, 3):
        domains[i] = _DIGITS[:2] if national[i] < "2" else _DIGITS[2:]
    return _fill_template(
        value,
        prefix + cipher.permute_fields(national, domains, "phone"),
        _DIGIT_PATTERN,
    )


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [_OCTETS_BY_LENGTH[len(octet)] for octet in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ipv4")))


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date within 1900-2099, cycle-walking until the format and length match the input.

    Formats in which every date qualifies need only one step, so a date maps consistently across
    1999-12-31, 1999/12/31, 12/31/1999 and 31.12.1999. Other formats are consistent only within
    the same format.
    """
    day, date_format = _parse_date(value)
    while date_format:
        day = date.fromordinal(
            *cipher.permute_fields([day.toordinal()], [_DATE_ORDINALS], "date")
        )
        formatted = _format_date(day, date_format)
        if len(formatted) == len(value) and _parse_date(formatted) == (
            day,
            date_format,
        ):
            return formatted
    return None


def _parse_date(value: str) -> tuple[date, str] | tuple[None, None]:
    tokens = re.findall(r"\w+", value)
    numbers = [
        _MONTHS.index(token) + 1 if token in _MONTHS else int(token) for token in tokens
    ]
    for date_format in _DATE_FORMATS:
        fields = dict(zip(re.findall("{([ymd])", date_format), numbers))
        with suppress(ValueError):
            day = date(fields["y"], fields["m"], fields["d"])
            if _format_date(day, date_format) == value:
                return day, date_format
    return None, None


def _format_date(day: date, date_format: str) -> str:
    return date_format.format(
        y=day.year, m=day.month, d=day.day, month=_MONTHS[day.month - 1]
    )


def _permute_card(value: str, cipher: FeistelCipher) -> str:
    """Permute a card number, preserving its first digit (the network) and its Luhn remainder."""
    first, *account, _ = digits = _DIGIT_PATTERN.findall(value)
    permuted = [
        first,
        *cipher.permute_fields(account, [_DIGITS] * len(account), f"card {first}"),
    ]
    check_digit = (_luhn_remainder(digits) - _luhn_remainder([*permuted, "0"])) % 10
    return _fill_template(value, [*permuted, str(check_digit)], _DIGIT_PATTERN)


def _luhn_remainder(digits: list[str]) -> int:
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _fill_template(
    template: str, replacements: Iterable[str], pattern: re.Pattern
) -> str:
    """Substitute ``replacements`` for the ``pattern`` matches in ``template``, preserving case."""
    chars = iter(replacements)
    return pattern.sub(
        lambda m: next(chars).upper() if m[0].isupper() else next(chars), template
    )


class _PiiFormat(NamedTuple):
    pattern: re.Pattern
    rewrite: Callable[[str, FeistelCipher], str | None]


def _compile_number_pattern(*patterns: str) -> re.Pattern:
    """Compile a regex matching any of ``patterns``, except within a longer word or dotted number.

    A match may be followed by an ISO 8601 time.
    """
    start = r"(?<![0-9A-Za-z])(?<!\d\.)"
    end = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"
    return re.compile(f"{start}(?:{'|'.join(patterns)}){end}", re.ASCII)


_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_IBAN_GROUP_PATTERN = "(?: ?[A-Z0-9]{4})"
# When valid matches of two formats overlap, the format listed first takes precedence.
_PII_FORMATS = {
    "email": _PiiFormat(
        re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"),
        _permute_email,
    ),
    "iban": _PiiFormat(
        _compile_number_pattern(
            *(
                rf"(?:{codes})\d\d{_IBAN_GROUP_PATTERN}{{{n}}}"
                for n, codes in _FULL_IBAN_GROUPS.items()
            ),
            rf"[A-Z][A-Z]\d\d{_IBAN_GROUP_PATTERN}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?",
        ),
        _permute_iban,
    ),
    "phone": _PiiFormat(
        _compile_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
            r"(?:\+1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d )[2-9]\d\d \d{4}",
            r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        ),
        _permute_phone,
    ),
    "card": _PiiFormat(
        _compile_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_valid_card,
    ),
    "mistyped_card": _PiiFormat(
        _compile_number_pattern(r"\d{16}", r"\d{4}(?:[ -]\d{4}){3}"),
        _permute_mistyped_card,
    ),
    "ssn": _PiiFormat(_compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "ipv4": _PiiFormat(
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4
    ),
    "date": _PiiFormat(
        _compile_number_pattern(
            rf"{_YEAR_PATTERN}-\d\d-\d\d",
            rf"{_YEAR_PATTERN}/\d\d/\d\d",
            rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
            rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}",
            rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
            rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
        ),
        _permute_date,
    ),
}
PII_KINDS = tuple(_PII_FORMATS)
# Every PII format contains this pattern, and Arrow checks it much faster than the full regexes run.
_PII_PREFILTER_PATTERN = r"@|\d[.\d -]\d|\d\d"


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize the given ``kinds`` of PII in the ``text`` column and add ``pii_spans``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Text length is
    preserved, and no shuffle is needed. Null and empty texts are returned unchanged with no spans,
    and long texts are scanned in full. Duplicate rows are preserved, and empty input produces empty
    output. Other columns pass through, including nulls, but an existing ``pii_spans`` column is
    overwritten.
    """
    return _rewrite_texts(docs, FeistelCipher(key), kinds)


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and kinds."""
    return _rewrite_texts(docs, FeistelCipher(key, inverse=True), kinds)


def rewrite_text(
    text: str, cipher: FeistelCipher, kinds: Collection[str] = PII_KINDS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII permuted, and the ``(kind, start, end)`` spans in order."""
    chars = list(text)
    covered = bytearray(len(text))
    spans = []
    for kind, (pattern, rewrite) in _PII_FORMATS.items():
        for match in pattern.finditer(text) if kind in kinds else ():
            start, end = match.span()
            if not any(covered[start:end]) and (pseudonym := rewrite(match[0], cipher)):
                chars[start:end] = pseudonym
                covered[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end))
    return "".join(chars), sorted(spans, key=lambda span: span[1])


def _rewrite_texts(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    if unknown := set(kinds) - set(PII_KINDS):
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    result_type = pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])

    @F.arrow_udf("text string, spans array<struct<kind string, start long, end long>>")
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        # Return null for texts rejected by the prefilter to avoid serializing them back to the JVM.
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN), texts, None
        ).to_pylist()
        results = (
            rewrite_text(text, cipher, kinds) if text else (None, [])
            for text in candidates
        )
        return pa.array(results, result_type)

    limit_arrow_batch_size(docs.sparkSession)
    result_col = generate_unique_name("changed")
    return (
        docs.withColumn(result_col, rewrite_batch(F.make_valid_utf8("text")))
        .withColumn("text", F.coalesce(f"{result_col}.text", "text"))
        .withColumn("pii_spans", F.col(f"{result_col}.spans"))
        .drop(result_col)
    )

"""Format-preserving pseudonymization of personally identifiable information (PII).

Values are detected by regex, validated, and mapped by a keyed permutation to valid values of the
same format. The mapping is deterministic across documents, collision-free and reversible with
the key. It uses only built-in Spark expressions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.llm.columns import bind_once
from starprofile.llm.feistel import permute, place

_ALPHANUMERIC = "[A-Za-z0-9]"


def pseudonymize(
    docs: DataFrame, key: str, kinds_column: str | None = "pii_kinds"
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kinds, in order, in ``kinds_column``.

    The kinds are ``email``, ``iban``, ``card``, ``ipv4``, ``date``, ``ssn`` and ``phone``. Text
    length is preserved. Values that fail validation are left unchanged, as are null and empty
    texts. Anyone who can read the job's query plan can reverse the pseudonyms, so protect its
    logs as carefully as the key.
    """
    return _transform_pii(docs, key, kinds_column, inverse=False)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Restore the values replaced by :func:`pseudonymize`."""
    return _transform_pii(docs, key, None, inverse=True)


class _PiiFormat:
    """Base class for PII formats. By default, permutes the middle regex group's alphanumerics."""

    kind: str
    pattern: str
    head_middle_tail = "()(.*)()"

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def places(self, value: Column) -> Column:
        return F.transform(
            _extract_numbers(self._part(value, 2), _ALPHANUMERIC, base=36),
            lambda n: F.when(n < 10, place(n, 0, 10)).otherwise(place(n, 10, 26)),
        )

    def spell(self, value: Column, numbers: Column) -> Column:
        def encode_preserving_case(old_char: Column, number: Column) -> Column:
            new_char = F.conv(number.cast("string"), 10, 36)
            return F.when(old_char >= "a", F.lower(new_char)).otherwise(new_char)

        chars = F.zip_with(
            _extract_all(self._part(value, 2), _ALPHANUMERIC),
            numbers,
            encode_preserving_case,
        )
        separators = F.split(self._part(value, 2), _ALPHANUMERIC)
        middle = F.zip_with(
            separators, chars, lambda sep, char: F.concat_ws("", sep, char)
        )
        return F.concat_ws("", self._part(value, 1), middle, self._part(value, 3))

    def _part(self, value: Column, group_idx: int) -> Column:
        return F.regexp_extract(value, f"^{self.head_middle_tail}$", group_idx)


class _EmailFormat(_PiiFormat):
    """Email addresses. Preserves case, punctuation, accented letters and the top-level domain."""

    kind = "email"
    pattern = r"[\p{IsLatin}0-9._%+-]{1,256}+@(?:[\p{IsLatin}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    head_middle_tail = r"()(.*)(\.[^.]*)"


class _IbanFormat(_PiiFormat):
    """IBANs. Preserves the country code and recomputes the check digits."""

    kind = "iban"
    pattern = "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)"
    head_middle_tail = "(....)(.*)()"

    def is_valid(self, value: Column) -> Column:
        return value == self._checked(value)

    def spell(self, value: Column, numbers: Column) -> Column:
        return bind_once(super().spell(value, numbers), self._checked)

    def _checked(self, value: Column) -> Column:
        rotated = F.concat(self._part(value, 2), value.substr(1, 2), F.lit("00"))
        remainder = F.aggregate(
            _extract_numbers(rotated, _ALPHANUMERIC, base=36),
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.overlay(value, F.lpad((98 - remainder).cast("string"), 2, "0"), 3)


class _CardFormat(_PiiFormat):
    """Card numbers. Preserves the two-digit network prefix and recomputes the Luhn check digit."""

    kind = "card"
    pattern = (
        "[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
    )
    head_middle_tail = "(..)(.*)(.)"

    def is_valid(self, value: Column) -> Column:
        return F.call_function("luhn_check", F.translate(value, " -", ""))

    def spell(self, value: Column, numbers: Column) -> Column:
        def recompute_check_digit(card: Column) -> Column:
            candidates = F.transform(
                F.sequence(F.lit(0), F.lit(9)),
                lambda digit: F.overlay(card, digit.cast("string"), F.length(card)),
            )
            return F.filter(candidates, lambda candidate: self.is_valid(candidate))[0]

        return bind_once(super().spell(value, numbers), recompute_check_digit)


class _Ipv4Format(_PiiFormat):
    """IPv4 addresses. Preserves the number of digits in each octet."""

    kind = "ipv4"
    pattern = r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})"

    def is_valid(self, value: Column) -> Column:
        return F.array_max(_extract_numbers(value)) <= 255

    def places(self, value: Column) -> Column:
        return F.transform(
            _extract_numbers(value),
            lambda octet: F.when(octet < 10, place(octet, 0, 10))
            .when(octet < 100, place(octet, 10, 90))
            .otherwise(place(octet, 100, 156)),
        )

    def spell(self, value: Column, numbers: Column) -> Column:
        return F.concat_ws(".", numbers.cast("array<string>"))


class _DateFormat(_PiiFormat):
    """Dates from 1900 to 2099. A date maps to the same replacement date in all three formats."""

    kind = "date"
    pattern = (
        r"[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{2}\.){2}[0-9]{4}|(?:[0-9]{2}/){2}[0-9]{4}"
    )
    _FIRST_DAY = date(1900, 1, 1)
    # These radices multiply to 73,049, the number of days from 1900 through 2099.
    _HIGH, _LOW = 17, 4297

    def is_valid(self, value: Column) -> Column:
        return self._day(value).between(0, self._HIGH * self._LOW - 1)

    def places(self, value: Column) -> Column:
        day_offset = self._day(value)
        high = F.floor(day_offset / self._LOW)
        low = day_offset % self._LOW
        return F.array(place(high, 0, self._HIGH), place(low, 0, self._LOW))

    def spell(self, value: Column, numbers: Column) -> Column:
        new_date = F.date_add(
            F.lit(self._FIRST_DAY), (numbers[0] * self._LOW + numbers[1]).cast("int")
        )
        return (
            F.when(value.contains("."), F.date_format(new_date, "dd.MM.yyyy"))
            .when(value.contains("/"), F.date_format(new_date, "MM/dd/yyyy"))
            .otherwise(new_date.cast("string"))
        )

    def _day(self, value: Column) -> Column:
        iso_date = F.regexp_replace(value, r"(..)\.(..)\.(....)", "$3-$2-$1")
        iso_date = F.regexp_replace(iso_date, "(..)/(..)/(....)", "$3-$1-$2")
        return F.datediff(iso_date.try_cast("date"), F.lit(self._FIRST_DAY))


class _SsnFormat(_PiiFormat):
    """US Social Security numbers: area 001 to 899 except 666, with a non-zero group and serial."""

    kind = "ssn"
    pattern = "(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"

    def places(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        area = area - (area > 666).cast("int")
        return F.array(place(area, 1, 898), place(group, 1, 99), place(serial, 1, 9999))

    def spell(self, value: Column, numbers: Column) -> Column:
        area = numbers[0] + (numbers[0] >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", area, numbers[1], numbers[2])


class _PhoneFormat(_PiiFormat):
    """North American phone numbers, and international numbers of 8 to 15 digits.

    Preserves the start of the country code. In ten-digit numbers, the first digits of the area
    code and the exchange stay within 0-1 or 2-9, because that determines whether they are valid.
    """

    kind = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}"
    )
    head_middle_tail = r"(\+[17]|\+[0-9]{1,2}|1(?=(?:\D*\d){10})|)(.*)()"

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike(r"^\+[0-9]+\.[0-9]+$")

    def places(self, value: Column) -> Column:
        digits = _extract_numbers(self._part(value, 2), "[0-9]")

        def with_digit_range(digit: Column, i: Column) -> Column:
            leading_place = F.when(digit < 2, place(digit, 0, 2)).otherwise(
                place(digit, 2, 8)
            )
            is_leading = i.isin(0, 3) & (F.size(digits) == 10)
            return F.when(is_leading, leading_place).otherwise(place(digit, 0, 10))

        return F.transform(digits, with_digit_range)


_PII_FORMATS = (
    _EmailFormat(),
    _IbanFormat(),
    _CardFormat(),
    _Ipv4Format(),
    _DateFormat(),
    _SsnFormat(),
    _PhoneFormat(),
)
# Reject matches inside a longer word or number, but allow a time component after a date.
_PII_PATTERN = (
    rf"(?<!{_ALPHANUMERIC})(?!(?<=[0-9][.-])[0-9])"
    f"(?:{'|'.join(fmt.pattern for fmt in _PII_FORMATS)})"
    rf"(?:(?=T[0-9][0-9]:)|(?!{_ALPHANUMERIC}|[.-][0-9]))"
)


def _transform_pii(
    docs: DataFrame, key: str, kinds_column: str | None, inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col("text")

    def classify_match(value: Column) -> Column:
        kinds = [
            F.when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                F.when(fmt.is_valid(value), fmt.kind),
            )
            for fmt in _PII_FORMATS
        ]
        return F.struct(value.alias("value"), F.coalesce(*kinds).alias("kind"))

    def build_replacement(match: Column) -> Column:
        value, kind = match["value"], match["kind"]
        permuted = permute(
            _dispatch_by_kind(kind, lambda fmt: fmt.places(value)), key, kind, inverse
        )
        formatted = bind_once(
            permuted,
            lambda numbers: _dispatch_by_kind(
                kind, lambda fmt: fmt.spell(value, numbers)
            ),
        )
        return F.when(kind.isNull(), value).otherwise(formatted)

    def replace_matches(matches: Column) -> Column:
        parts = F.zip_with(
            F.split(text, _PII_PATTERN),
            matches,
            lambda prefix, match: F.concat_ws("", prefix, build_replacement(match)),
        )
        new_text = F.when(F.size(matches) > 0, F.concat_ws("", parts)).otherwise(text)
        return F.struct(
            new_text.alias("text"), F.array_compact(matches["kind"]).alias("kinds")
        )

    candidates = F.when(
        text.rlike("[0-9@]"), _extract_all(text, _PII_PATTERN)
    ).otherwise(F.array())
    result = F.inline(
        F.array(bind_once(F.transform(candidates, classify_match), replace_matches))
    )
    row = F.col("row").withField("text", text)
    if kinds_column:
        row = row.withField(kinds_column, F.col("kinds"))
    return (
        docs.select(F.struct("*").alias("row"), result)
        .select(row.alias("row"))
        .select("row.*")
    )


def _dispatch_by_kind(
    kind: Column, build_expr: Callable[[_PiiFormat], Column]
) -> Column:
    return F.coalesce(
        *(F.when(kind == fmt.kind, build_expr(fmt)) for fmt in _PII_FORMATS)
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = "[0-9]+", base: int = 10) -> Column:
    return F.transform(
        _extract_all(text, pattern), lambda number: F.conv(number, base, 10).cast("int")
    )

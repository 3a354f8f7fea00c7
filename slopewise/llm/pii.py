"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, then mapped through a keyed permutation of all valid values of its format:
a card number becomes another number with a valid check digit, and a date another valid date.
For a given key, pseudonyms are deterministic across documents and runs, with no lookup table.
The transformation is a single projection of built-in Spark expressions, so it needs no shuffle.

Anyone with the key can reverse the pseudonyms. Derived keys appear as literals in the query plan,
so plans and event logs need the same protection as the key.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.expressions import column, find_all, let, with_struct_fields
from slopewise.llm.feistel import FeistelCipher

# Supported date formats, in the order they are tried.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
# The years 1900 to 2099 have exactly 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# Digits and the letters of the Latin, accented Latin, Greek and Cyrillic alphabets.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
NAME_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *(alphabet.upper() for alphabet in _LOWERCASE_ALPHABETS),
)
# Split after f, so that hexadecimal values remain valid hexadecimal.
_SPLIT_LETTERS = (string.ascii_lowercase[:6], string.ascii_lowercase[6:])
SECRET_ALPHABETS = (
    string.digits,
    *_SPLIT_LETTERS,
    *(alphabet.upper() for alphabet in _SPLIT_LETTERS),
)
# Country codes from the IBAN registry, grouped by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_LOCAL_PART = r"[\p{L}\p{N}._%+-]"
# A credential starts with an assignment to a name such as "password", or with a vendor prefix.
_SECRET_PREFIX = (
    r"""(?:\w{0,40}?(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)"""
    r"""["']?[ \t]{0,4}[=:][ \t]{0,4}(?:["']|(?=[A-Za-z_/+-]{0,99}\d))"""
    r"|(?:AKIA|gh[pousr]_|sk-|sk_live_|xox[bp]-)(?=[\w-]{16}))"
)
# Quoted credentials may contain special characters. Placeholders like ${NAME} or <name> are skipped.
_SECRET_BODY = r"""(?:(?<=["'])(?![$<{])[^\s"']{8,}+|[\w/+-]{8,}+)"""
# The first group of a global, unique local or link-local IPv6 address, and any later group.
_IPV6_LEAD = r"(?:[23]\p{XDigit}|[fF][c-eC-E])\p{XDigit}{2}"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_OCTET = r"\p{XDigit}{2}"
# Avoid matching a number inside a longer word or a decimal fraction.
_BEFORE, _AFTER = r"(?<!\d\.)", r"(?!\w|\.\d)"
# Every PII type contains one of these, while most texts do not.
_PREFILTER_PATTERN = r"[0-9@=:_-]|AKIA"


class PiiType(NamedTuple):
    """A PII format. ``rewrite`` returns null for a value that fails validation."""

    name: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _interleave_strings(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, values, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _rewrite_preserving_separators(
    value: Column, rewrite: Callable[[Column], Column], char_class: str = "0-9"
) -> Column:
    """Strip separators, rewrite the remaining characters, then restore the separators."""
    rewritten = let(F.regexp_replace(value, f"[^{char_class}]", ""), rewrite)
    return _interleave_strings(
        F.split(value, f"[{char_class}]"), F.split(rewritten, "")
    )


def _rewrite_after_prefix(
    value: Column, prefix_pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    suffix = F.regexp_replace(value, f"^(?:{prefix_pattern})", "")
    return F.concat(
        F.regexp_extract(value, f"^(?:{prefix_pattern})", 0), let(suffix, rewrite)
    )


def _luhn_sum(digits: Column) -> Column:
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reversed_digits, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first two digits, which identify the network."""

    def with_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    def rewrite(digits: Column) -> Column:
        account = F.substr(digits, F.lit(3), F.length(digits) - 3)
        payload = F.concat(
            F.substring(digits, 1, 2), cipher.permute_text(account, [string.digits])
        )
        return F.when(_luhn_sum(digits) % 10 == 0, let(payload, with_check_digit))

    return _rewrite_preserving_separators(value, rewrite)


def _modulo_97(chars: Column) -> Column:
    numbers = F.transform(F.split(chars, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        account = F.substr(iban, F.lit(5))

        def with_check_digits(permuted: Column) -> Column:
            check_digits = 98 - _modulo_97(F.concat(permuted, country, F.lit("00")))
            return F.format_string("%s%02d%s", country, check_digits, permuted)

        permuted = cipher.permute_text(account, [string.digits, string.ascii_uppercase])
        is_valid = _modulo_97(F.concat(account, F.substring(iban, 1, 4))) == 1
        return F.when(is_valid, let(permuted, with_check_digits))

    return _rewrite_preserving_separators(value, rewrite, "0-9A-Z")


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. Valid areas are 1 to 899 except 666; groups and serials start at 1."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.permute(digits, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite(national_number: Column) -> Column:
        return _rewrite_preserving_separators(
            national_number, lambda digits: cipher.permute_text(digits, [string.digits])
        )

    country_code = r"\+?1(?=(?:\D*\d){10}$)|\+\d\d?"
    is_valid = F.regexp_count(value, F.lit(r"\d")).between(8, 15)
    return F.when(is_valid, _rewrite_after_prefix(value, country_code, rewrite))


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    permuted = cipher.permute(octets, F.lit([256] * 4)).cast("array<string>")
    return F.when(F.array_max(octets) < 256, F.array_join(permuted, "."))


def _pseudonymize_hex(value: Column, cipher: FeistelCipher) -> Column:
    return _rewrite_preserving_separators(
        value, lambda s: cipher.permute_text(s, SECRET_ALPHABETS), "0-9a-fA-F"
    )


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv6 address, preserving the first group and any zero compression."""
    is_valid = ~value.contains("::") | (F.regexp_count(value, F.lit("[^:]+")) < 8)
    return F.when(
        is_valid,
        _rewrite_after_prefix(
            value, _IPV6_LEAD, lambda s: _pseudonymize_hex(s, cipher)
        ),
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    high_radix, low_radix = DAY_RADICES

    def try_parse(date_format: str) -> Column:
        day = F.try_to_date(value, date_format)
        day_offset = F.datediff(day, F.lit(FIRST_DAY))
        return F.when(
            day.isNotNull(),
            F.struct(day_offset.alias("n"), F.lit(date_format).alias("format")),
        )

    def rewrite(parsed: Column) -> Column:
        digits = F.array(F.floor(parsed["n"] / low_radix), parsed["n"] % low_radix)
        day_offset = let(
            cipher.permute(digits, F.lit([high_radix, low_radix])),
            lambda d: d[0] * low_radix + d[1],
        )
        day = F.date_add(F.lit(FIRST_DAY), day_offset)
        formatted = F.call_function("date_format", day, parsed["format"])
        return F.when(parsed["n"].between(0, high_radix * low_radix - 1), formatted)

    return let(F.coalesce(*map(try_parse, DATE_FORMATS)), rewrite)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    prefix = F.regexp_replace(value, r"[^.]+$", "")
    tld = F.substring_index(value, ".", -1)
    return F.concat(cipher.permute_text(prefix, NAME_ALPHABETS), tld)


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    return _rewrite_after_prefix(
        value, _SECRET_PREFIX, lambda s: cipher.permute_text(s, SECRET_ALPHABETS)
    )


def _number_pattern(*patterns: str) -> str:
    return f"{_BEFORE}(?:{'|'.join(patterns)}){_AFTER}"


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths end the match even if capitals or digits follow."""
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
    return r"(?=[A-Z]{2}\d\d)" + _number_pattern(*country_patterns, fallback_pattern)


# If two types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    PiiType("secret", _SECRET_PREFIX + _SECRET_BODY, _pseudonymize_secret),
    PiiType("iban", _iban_pattern(), _pseudonymize_iban),
    PiiType(
        "card",
        # No card network uses the prefix 19 or 20; exclude both so a year is not read as the first group.
        _number_pattern(
            r"\d{13,19}",
            r"(?!19|20)\d{4}(?:[ -]\d{4}){3}",
            r"\d{4}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
    ),
    PiiType("ssn", _number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiType("ipv4", _number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4),
    PiiType(
        "ipv6",
        _number_pattern(
            f"{_IPV6_LEAD}{_IPV6_GROUP}{{7}}",
            f"{_IPV6_LEAD}{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}}",
        ),
        _pseudonymize_ipv6,
    ),
    PiiType(
        "mac",
        _number_pattern(rf"(?<!\b{_OCTET}:){_OCTET}(?::{_OCTET}){{5}}(?!:\w)"),
        _pseudonymize_hex,
    ),
    PiiType(
        "date",
        r"\d{4}-\d\d-\d\d(?=T\d)|"
        + _number_pattern(
            r"\d{4}[-/]\d\d[-/]\d\d",
            r"\d\d?[./]\d\d?[./]\d{4}",
            rf"{_MONTH} \d\d?, \d{{4}}",
            rf"\d\d? {_MONTH} \d{{4}}",
        ),
        _pseudonymize_date,
    ),
    PiiType(
        "phone",
        _number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+\d{1,3}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        ),
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, text: str = "text", inverse: bool = False
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``findings``, an array of (``kind``, ``pseudonym``).

    See :data:`PII_TYPES` for the supported types. Numbers that fail validation and dates that are
    invalid or outside 1900 to 2099 are left unchanged. Separators do not affect the pseudonym's
    digits. ``inverse`` restores the original values, except for day-first dates with slashes, whose
    pseudonyms may be parsed as month-first.

    Null text stays null and has no findings. Rows are processed independently, so duplicates stay
    identical and empty input gives empty output. An existing ``findings`` column is replaced and
    other columns pass through.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    pii_pattern = rf"(?<!\w)(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES)})"
    original = column(text)

    def build_finding(value: Column) -> Column:
        def match_type(pii_type: PiiType) -> Column:
            pseudonym = pii_type.rewrite(
                value, FeistelCipher(key, pii_type.name, inverse)
            )
            finding = F.struct(
                F.lit(pii_type.name).alias("kind"), pseudonym.alias("pseudonym")
            )
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), finding)

        return F.coalesce(*map(match_type, PII_TYPES))

    def build_result(matches: Column, findings: Column) -> Column:
        replacements = F.zip_with(
            findings,
            matches,
            lambda finding, value: F.coalesce(finding["pseudonym"], value),
        )
        rewritten = _interleave_strings(F.split(original, pii_pattern), replacements)
        return F.struct(
            F.when(F.size(matches) > 0, rewritten).otherwise(original).alias(text),
            F.filter(findings, lambda finding: finding["pseudonym"].isNotNull()).alias(
                "findings"
            ),
        )

    def rewrite(matches: Column) -> Column:
        return let(
            F.transform(matches, build_finding),
            lambda findings: build_result(matches, findings),
        )

    candidates = find_all(
        F.when(original.rlike(_PREFILTER_PATTERN), original), pii_pattern
    )
    return with_struct_fields(docs, let(candidates, rewrite))

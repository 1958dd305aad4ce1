"""Detection and redaction of personal data (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words raise or lower their score. All built-in patterns run in time linear in the length of the text.
"""

import ipaddress
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from haulshare.llm.findings import with_findings
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)

# Context words for each entity type, in English, German, French, Spanish and Portuguese.
_EMAIL_WORDS = frozenset("email mail contact kontakt courriel correo contato".split())
_IP_WORDS = frozenset("ip ipv address client host server".split())
_CARD_WORDS = frozenset(
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta cartão".split()
)
_PHONE_WORDS = frozenset(
    "phone tel telephone call mobile fax telefon téléphone teléfono telefone celular".split()
)
_ACCOUNT_WORDS = frozenset(
    "iban account bank transfer konto compte cuenta conta".split()
)
_SSN_WORDS = frozenset("ssn social security taxpayer".split())
_CPF_WORDS = frozenset("cpf contribuinte".split())

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


class Finding(NamedTuple):
    """A personal data span in code point offsets (end exclusive), with a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A detection rule for one entity type. Matches are leftmost and non-overlapping; invalid ones are dropped.

    Attributes:
        score: the base score of a valid match, before context adjustments.
        context: lowercase context words that raise the score.
        is_fallback: whether to skip matches already covered by findings from earlier recognizers.
        hint: an RE2 prefilter pattern that must match every text containing a match.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: frozenset[str] = frozenset()
    is_fallback: bool = False
    hint: str = ""


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    digits = _extract_digits(match)[::-1]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(match: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    iban = match.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_cpf(match: str) -> bool:
    """Validate a Brazilian taxpayer number (CPF) against its two mod-11 check digits."""
    digits = _extract_digits(match)
    expected = [
        sum(digit * (size + 1 - i) for i, digit in enumerate(digits[:size]))
        * 10
        % 11
        % 10
        for size in (9, 10)
    ]
    return expected == digits[9:] and len(set(digits)) > 1


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    """Validate an IPv6 address, requiring three or more groups because matches like ``face::add`` are usually code."""
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) > 2


def _is_long_card(match: str) -> bool:
    return 16 <= len(_extract_digits(match)) <= 19 and passes_luhn(match)


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _with_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


# Anchor at the end of the previous match or the start of a run of address characters, so no run is scanned twice.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IPV4 = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_IPV6 = r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_CARD = _with_boundaries(
    r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
)
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_LOCAL_PHONE = _with_boundaries(
    r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-]?[0-9]{4}"
)
_SSN = _with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_CPF = _with_boundaries(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}")
_IBAN = _with_boundaries(
    "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
)

# The first four patterns are distinctive enough to meet the default minimum score in any context.
RECOGNIZERS = (
    Recognizer("email", _EMAIL, bool, 0.9, _EMAIL_WORDS, hint="@"),
    Recognizer("ip", _IPV4, _is_ipv4, 0.75, _IP_WORDS, hint=r"[0-9]\.[0-9]+\.[0-9]"),
    Recognizer(
        "card", _DIGIT_RUN, _is_long_card, 0.8, _CARD_WORDS, hint="(?:[0-9][ -]?){16}"
    ),
    Recognizer("phone", _PHONE, _is_phone, 0.75, _PHONE_WORDS, hint=r"\+[0-9]"),
    Recognizer(
        "iban", _IBAN, passes_mod_97, 0.8, _ACCOUNT_WORDS, hint="[A-Z]{2}[0-9]{2}"
    ),
    Recognizer("cpf", _CPF, _is_cpf, 0.7, _CPF_WORDS, hint="[0-9]{3}-"),
    Recognizer("ipv6", _IPV6, _is_ipv6, 0.6, _IP_WORDS, hint=":[0-9A-Fa-f]*:"),
    Recognizer(
        "other_card",
        _CARD,
        passes_luhn,
        0.5,
        _CARD_WORDS,
        is_fallback=True,
        hint="(?:[0-9][ -]?){13}",
    ),
    Recognizer(
        "ssn", _SSN, _is_ssn, 0.4, _SSN_WORDS, is_fallback=True, hint="[0-9]{3}-"
    ),
    Recognizer(
        "local_phone",
        _LOCAL_PHONE,
        _is_phone,
        0.3,
        _PHONE_WORDS,
        is_fallback=True,
        hint="[0-9]{3}.?[0-9]{4}",
    ),
)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_data``, the findings ordered by recognizer and then start offset, and ``redacted_text``.

    Rows are processed independently, without a shuffle, so duplicates get identical results. Null and empty texts have
    no findings and are left unchanged. Texts are always scanned in full. Findings of different types may overlap.
    """

    def find_spans(text: str) -> list[Finding]:
        return find_personal_data(text, recognizers, min_score)

    prefilter_patterns = [recognizer.hint for recognizer in recognizers]
    return with_findings(
        docs,
        "personal_data",
        find_spans,
        {"score": pa.float64()},
        prefilter_patterns,
        text_col,
    )


def find_personal_data(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[Finding]:
    """Return the findings in ``text`` that score at least ``min_score``."""
    findings, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for match in regex.finditer(recognizer.pattern, text):
            start, end = match.span()
            if (
                recognizer.is_fallback and all(covered[start:end])
            ) or not recognizer.is_valid(match[0]):
                continue
            if (score := _score_match(recognizer, text, start, end)) >= min_score:
                findings.append(Finding(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return findings


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(regex.findall(r"\p{L}+", context.lower()))
    delta = CONTEXT_BONUS * bool(words & recognizer.context) - CONTEXT_PENALTY * bool(
        words & NEGATIVE_CONTEXT_WORDS
    )
    return round(min(max(recognizer.score + delta, 0.0), 1.0), 6)

"""The kinds of personal data that can be told by their form.

The patterns never give back what they have taken, and start only where a match can start. They
match what their plain forms would, but in linear time and without recursion on long runs.
"""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exists,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class PiiDetector(NamedTuple):
    """Detects the leftmost non-overlapping matches of `pattern` that pass `is_valid`.

    `clue` is a substring of every match, used as a prefilter to skip texts that cannot match.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    clue: str = ""

    def matches(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.pattern), 0)

    def occurs_in(self, text: Column) -> Column:
        return text.contains(self.clue) & exists(self.matches(text), self.is_valid)


def build_phrase_detector(name: str, phrases: Iterable[str]) -> PiiDetector:
    """Build a case-insensitive, whole-word detector for phrases such as names or diagnoses."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    return PiiDetector(
        name,
        f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation or '(?!)'})(?!{TERM_CHARACTER})",
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    terms = transform(split(reverse(digits), ""), compute_luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(digits).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

EMAIL = PiiDetector(
    "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", clue="@"
)
IP = PiiDetector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address)
CARD = PiiDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number)
PHONE = PiiDetector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, clue="+")

BASE_DETECTORS = (EMAIL, IP, CARD, PHONE)

# A card or phone number adjacent to another number merges with it into a single match that fails
# validation. The two detectors below handle that case.
_CARD_TAIL_PATTERN = r"(?:[0-9]{13,18}+|[0-9]{3}(?:[\x20-][0-9]{4}){3})"
EMBEDDED_CARD = PiiDetector(
    "number",
    rf"[0-9](?<![0-9]{{2}})(?:(?<=[0-9][\x20-].){_CARD_TAIL_PATTERN}(?![0-9])"
    rf"|{_CARD_TAIL_PATTERN}(?=[\x20-][0-9]))",
    _is_card_number,
)
EMBEDDED_PHONE = PiiDetector(
    "number",
    r"\+[0-9](?:[\x20().-]{0,2}[0-9]){9,14}?(?=\x20(?:[0-9][\x20.-]?){6})",
    clue="+",
)

ALL_DETECTORS = (*BASE_DETECTORS, EMBEDDED_CARD, EMBEDDED_PHONE)

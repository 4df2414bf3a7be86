"""Detect PII: identifiers by format and checksum, and people by name."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from pricetide.llm.pii.names import (
    ABBREVIATED_TITLES,
    SURNAME_PARTICLES,
    TITLES,
    NamePools,
    Pools,
)

# Thai, Lao, Chinese, Japanese and Korean, where words can adjoin an identifier without a space.
_UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u3040-\u9fff\uac00-\ud7af"
_WORD_CHAR = rf"[^\W_{_UNSPACED_SCRIPTS}]"
_DOMAIN_LABEL = rf"(?:(?:{_WORD_CHAR}|[_-]){{1,63}}+|[{_UNSPACED_SCRIPTS}]{{1,63}}+)"
_EMAIL_LOCAL_PART = (
    rf"(?:(?:{_WORD_CHAR}|[_.%+-])++|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]++)"
)

# If two formats match at the same position, the one listed first takes precedence.
_FORMATS = {
    "email": rf"(?<![_.%+-])(?=[\w.%+-]{{1,256}}+@){_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ipv4": r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.[0-9])",
    "ipv6": r"(?<!:)[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){2,4}"
        # North American, French, British and German national formats, except within number lists.
        r"|(?<![0-9][ .])(?:[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
        r"|0[1-9][0-9]{1,3}[ /][0-9]{3,4} ?[0-9]{3,4})(?![ .][0-9])"
    ),
}
_ANY_FORMAT = "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _FORMATS.items())
# An identifier must not be part of a longer word, but an extension such as x12 may follow it.
_IDENTIFIER = re.compile(
    rf"(?<!{_WORD_CHAR})(?:{_ANY_FORMAT})(?:(?!{_WORD_CHAR})|(?=x[0-9]+\b))"
)
_MIN_IBAN_LENGTH = 15
_USUAL_CARD_DIGITS = 16

_NAME_SEPARATOR = "[ \xa0]"
_CAPITAL = "[A-ZÀ-ÖØ-ÞĆČĐŁŘŚŠŽŻΆ-ΫЀ-Я]"
_NAME_PART = rf"{_CAPITAL}[^\W\d_]{{1,40}}+"
_NAME = rf"(?:[OD]'|(?:{'|'.join(SURNAME_PARTICLES)}){_NAME_SEPARATOR})?{_NAME_PART}(?:-{_NAME_PART})?"
_CAPITALISED_WORD = re.compile(rf"(?<!\w){_NAME_PART}(?!\w)")
_GENDER_OF_TITLE = ABBREVIATED_TITLES | TITLES


class Entity(NamedTuple):
    start: int
    end: int
    kind: str


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(symbol, 36)) for symbol in rotated)) % 97


def _is_valid(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return value.rpartition(".")[2][0].isalpha()
        case "iban":
            return (
                len(value.replace(" ", "")) >= _MIN_IBAN_LENGTH
                and iban_remainder(value) == 1
            )
        case "card":
            return luhn_remainder(value) == 0
        case "ipv4":
            return all(int(octet) < 256 for octet in value.split("."))
        case "ipv6":
            try:
                ipaddress.IPv6Address(value)
            except ValueError:
                return False
    return True


def _extract_valid_identifier(kind: str, value: str) -> str:
    """Return the valid identifier in a match, or "". Trims trailing words like EUR from IBANs."""
    while value and not _is_valid(kind, value):
        value = value.rpartition(" ")[0] if kind == "iban" else ""
    return value


def _find_identifiers(text: str) -> Iterator[Entity]:
    """Yield identifiers, rescanning inside invalid matches so they cannot mask valid ones."""
    position = rejected_until = 0
    while match := _IDENTIFIER.search(text, position):
        start, kind = match.start(), match.lastgroup
        # A standalone number of standard card length may be a mistyped card, so skip the checksum.
        is_standard_card = (
            kind == "card" and sum(map(str.isdigit, match[0])) == _USUAL_CARD_DIGITS
        )
        value = (
            match[0]
            if is_standard_card and start >= rejected_until
            else _extract_valid_identifier(kind, match[0])
        )
        if value:
            position = start + len(value)
            yield Entity(start, position, kind)
        else:
            position = start + 1
            rejected_until = max(rejected_until, match.end())


def _build_name_pattern(pools: Pools) -> str:
    return "|".join(re.escape(name) for pool in pools for name in pool) or r"\b\B"


class Detector:
    """Detects identifiers and person names.

    Names are recognised by a leading title or known given name. Any part of a detected name is
    then also matched elsewhere in the text.
    """

    def __init__(self, names: NamePools) -> None:
        given_pattern = _build_name_pattern(names.given)
        second_surname_pattern = (
            f"(?:{_NAME_SEPARATOR}(?:{_build_name_pattern(names.family)}))?"
        )
        title_pattern = "|".join(
            [*(rf"{title}\.?" for title in ABBREVIATED_TITLES), *TITLES]
        )
        self._person = re.compile(
            rf"(?<!\w)(?:(?P<titles>(?:(?:{title_pattern}){_NAME_SEPARATOR}){{1,3}}+)"
            rf"((?:(?P<first>{_NAME}){_NAME_SEPARATOR})?{_NAME}{second_surname_pattern})"
            rf"|((?:(?:{given_pattern}){_NAME_SEPARATOR}){{1,2}}(?:{_CAPITAL}\.{_NAME_SEPARATOR})?{_NAME}{second_surname_pattern}))(?!\w)"
        )
        # Cheap prefilters used to skip most texts. They match wherever the full patterns can.
        self.identifier_hint = r"@|[0-9][0-9.() -]{0,3}[0-9]|:[0-9A-Fa-f]{1,4}:"
        self.person_hint = f"(?:{title_pattern}|{given_pattern}){_NAME_SEPARATOR}"

    def entities(
        self, text: str, include_identifiers: bool = True, include_people: bool = True
    ) -> list[Entity]:
        """Return entities of the requested kinds in text order, keeping the first on overlap."""
        candidates = [*_find_identifiers(text)] if include_identifiers else []
        if include_people:
            candidates += self._people(text)
        non_overlapping: list[Entity] = []
        for entity in sorted(
            candidates, key=lambda candidate: (candidate.start, -candidate.end)
        ):
            if not non_overlapping or entity.start >= non_overlapping[-1].end:
                non_overlapping.append(entity)
        return non_overlapping

    def genders(self, text: str) -> dict[str, str]:
        """Map lowercase given names to the gender implied by a preceding title."""
        return {
            match["first"].lower(): gender
            for match in self._person.finditer(text)
            if match["first"]
            for title in match["titles"].split()
            if (gender := _GENDER_OF_TITLE[title.removesuffix(".")])
        }

    def _people(self, text: str) -> Iterator[Entity]:
        name_parts = set()
        for match in self._person.finditer(text):
            name_parts.update(
                map(str.lower, _CAPITALISED_WORD.findall(match[match.lastindex]))
            )
            yield Entity(*match.span(match.lastindex), "person")
        for word in _CAPITALISED_WORD.finditer(text) if name_parts else ():
            if word[0].lower() in name_parts:
                yield Entity(*word.span(), "person")

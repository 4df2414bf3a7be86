"""Generate surrogates for the entities in a document.

Entities are split into *units*: the words of a name, the words and numbers of an email address, or
an identifier without its separators. Each unit maps to one surrogate regardless of formatting or
position, so a surname refers to the same person whether it appears alone or in an email address.
"""

import hmac
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, islice, product
from typing import NamedTuple

from pricetide.llm.pii.detect import iban_remainder, luhn_remainder
from pricetide.llm.pii.names import FEMALE, GENDERED_SUFFIXES, MALE, NamePools
from pricetide.llm.pii.permutation import (
    DIGITS,
    alphabet_of,
    detect_script,
    generate_surrogate_candidates,
)

WORD = "word"

_PLAIN_DRAWS = 64
_NATIONAL_DIGITS = 10
# A particle before an apostrophe, as in O'Brien, is part of a name's format.
_WORD_OR_NUMBER = re.compile(r"[^\W\d_]++(?!')|\d+")
_SYMBOL = re.compile("[0-9A-Za-z]")
# A country code, or the trunk prefix 0 in a national number.
_DIAL_PREFIX = re.compile(
    r"\+[0-9]{1,3}(?![0-9])|\+[17]|\+[0-9]{2}|0(?=[0-9]\.|[0-9]+[ /])|"
)
_OCTETS_BY_LENGTH = {
    len(str(low)): [str(octet) for octet in range(low, high)]
    for low, high in ((0, 10), (10, 100), (100, 256))
}


class EntityUnit(NamedTuple):
    kind: str
    value: str


def _split_into_units(kind: str, text: str) -> list[tuple[slice, EntityUnit]]:
    """Split an entity into (span, unit) pairs, excluding TLDs, dial prefixes and name particles."""
    if kind in ("person", "email"):
        end = text.rindex(".") if kind == "email" else len(text)
        words = _WORD_OR_NUMBER.finditer(text, 0, end)
        replaceable_words = (
            word for word in words if kind == "email" or not word[0].islower()
        )
        return [
            (slice(*word.span()), EntityUnit(WORD, word[0].lower()))
            for word in replaceable_words
        ]
    if kind == "ipv4":
        return [(slice(0, len(text)), EntityUnit(kind, re.sub(r"\b0+\B", "", text)))]
    positions = [symbol.start() for symbol in _SYMBOL.finditer(text)]
    start = 0
    if kind == "phone":
        start = max(_DIAL_PREFIX.match(text).end(), positions[-_NATIONAL_DIGITS:][0])
    symbols = "".join(_SYMBOL.findall(text, start))
    return [
        (
            slice(start, len(text)),
            EntityUnit(kind, symbols.lower() if kind == "ipv6" else symbols),
        )
    ]


def _match_formatting(original: str, surrogate: EntityUnit) -> str:
    """Apply the original's case and separators to the surrogate."""
    kind, value = surrogate
    if original.isupper():
        value = value.upper()
    elif kind == WORD and original[0].isupper():
        value = value.title()
    if kind in (WORD, "ipv4"):
        return value
    symbols = iter(value)
    return _SYMBOL.sub(lambda _: next(symbols), original) + "".join(symbols)


class SurrogateGenerator:
    """Generates surrogates that depend only on the key and original value, except on collision."""

    def __init__(self, key: bytes, names: NamePools) -> None:
        self._key = key
        pools = (
            [name.lower() for name in pool] for pool in (*names.given, *names.family)
        )
        self._pool_of = {name: pool for pool in pools for name in pool}
        self._given = {FEMALE: names.female, MALE: names.male}

    def replacements(
        self,
        entities: Sequence[tuple[str, str]],
        genders: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Return a surrogate for each (kind, text) entity in a document.

        `genders` supplies genders inferred from the document for given names not in any pool.
        """
        entity_units = [_split_into_units(kind, text) for kind, text in entities]
        surrogate_by_unit = self._choose(
            {unit for units in entity_units for _, unit in units}, genders or {}
        )
        results = []
        for (_, text), units in zip(entities, entity_units):
            for span, unit in reversed(units):
                surrogate = _match_formatting(text[span], surrogate_by_unit[unit])
                text = text[: span.start] + surrogate + text[span.stop :]
            results.append(text)
        return results

    def _choose(
        self, units: set[EntityUnit], genders: Mapping[str, str]
    ) -> dict[EntityUnit, EntityUnit]:
        """Assign each unit its first candidate that is neither an original nor already assigned."""
        reserved, surrogate_by_unit = set(units), {}
        pending = {
            original: self._candidates(original, genders.get(original.value))
            for original in sorted(units)
        }
        # Assign round-robin so that most units get their first candidate, their default surrogate.
        while pending:
            for unit, candidates in list(pending.items()):
                candidate = EntityUnit(unit.kind, next(candidates))
                if candidate not in reserved:
                    reserved.add(candidate)
                    surrogate_by_unit[unit] = candidate
                    del pending[unit]
        return surrogate_by_unit

    def _candidates(self, unit: EntityUnit, gender: str | None) -> Iterator[str]:
        """Yield candidates indefinitely: same-format values first, then hyphenated compounds."""
        base_values = []
        for value in islice(self._same_format(*unit, gender), _PLAIN_DRAWS):
            base_values.append(value)
            yield value
        for num_parts in count(2):
            yield from map("-".join, product(base_values or DIGITS, repeat=num_parts))

    def _given_like(self, name: str, gender: str) -> list[str]:
        """Return known given names of `gender` in the script of `name`, in per-name HMAC order."""
        pools = (
            pool
            for pool in self._given[gender]
            if detect_script(pool[0]) == detect_script(name)
        )
        candidates = (candidate.lower() for pool in pools for candidate in pool)
        return sorted(
            candidates,
            key=lambda candidate: hmac.digest(
                self._key, f"{name} {candidate}".encode(), "sha256"
            ),
        )

    def _same_format(self, kind: str, value: str, gender: str | None) -> Iterator[str]:
        def generate_variants(
            symbols: Sequence[str], alphabets: Sequence | None = None
        ) -> Iterator[str]:
            return generate_surrogate_candidates(
                self._key, kind, symbols, alphabets or [*map(alphabet_of, symbols)]
            )

        if kind == WORD and value in self._pool_of:
            yield from generate_variants([value], [self._pool_of[value]])
        elif (
            kind == WORD and gender and (given_names := self._given_like(value, gender))
        ):
            yield from given_names
        elif kind == WORD:
            suffix = next(
                (
                    candidate
                    for candidate in GENDERED_SUFFIXES
                    if value[2:].endswith(candidate)
                ),
                "",
            )
            yield from (
                stem + suffix for stem in generate_variants(value.removesuffix(suffix))
            )
        elif kind == "card":
            # Preserve the leading card network digit and the Luhn remainder, even if it is invalid.
            for body in (
                value[0] + middle for middle in generate_variants(value[1:-1])
            ):
                yield f"{body}{(luhn_remainder(value) - luhn_remainder(body + '0')) % 10}"
        elif kind == "iban":
            for account in generate_variants(value[4:]):
                yield f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        elif kind == "ipv4":
            parts = re.split(r"(\.)", value)
            octets = [
                "." if part == "." else _OCTETS_BY_LENGTH[len(part)] for part in parts
            ]
            yield from generate_variants(parts, octets)
        elif kind == "ipv6":
            yield from generate_variants(
                value, [DIGITS if char in DIGITS else "abcdef" for char in value]
            )
        else:
            yield from generate_variants(value)

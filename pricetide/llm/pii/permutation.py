"""Keyed, format-preserving permutations in which each value's successor is its surrogate.

The values form a single cycle, so no value maps to itself and no two share a successor. This holds
across the whole corpus without a lookup table of previously seen values.
"""

import hashlib
import math
import unicodedata
from collections.abc import Iterator, Sequence

_FEISTEL_ROUNDS = 8

DIGITS = "0123456789"
# Sets of interchangeable characters: digits, ASCII uppercase, then vowels and consonants by script.
_ALPHABETS = (
    DIGITS,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü",
    "çñćčłřśšžż",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_ALPHABET_OF = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_CODE_POINT_BLOCK_SIZE = 64


def detect_script(word: str) -> str:
    """Return the script of the first character, such as `LATIN`."""
    return unicodedata.name(word[0], "").partition(" ")[0]


def alphabet_of(character: str) -> str:
    """Return the substitution alphabet containing `character`.

    Unlisted alphanumerics fall back to nearby code points of the same script and category.
    """
    if character in _ALPHABET_OF or not character.isalnum():
        return _ALPHABET_OF.get(character, character)

    def classify(char: str) -> tuple:
        return detect_script(char), unicodedata.category(char), char in _ALPHABET_OF

    block_start = ord(character) - ord(character) % _CODE_POINT_BLOCK_SIZE
    block_chars = map(chr, range(block_start, block_start + _CODE_POINT_BLOCK_SIZE))
    char_class = classify(character)
    return "".join(char for char in block_chars if classify(char) == char_class)


class KeyedPermutation:
    """A permutation of `range(size)`, implemented as a Feistel network with cycle walking."""

    def __init__(self, key: bytes, domain: str, size: int) -> None:
        self._size = size
        self._side = math.isqrt(size) + 1
        self._seed = hashlib.sha256(key).digest() + f"{domain}:{size:x}:".encode()

    def followers(self, number: int) -> Iterator[int]:
        """Yield all other numbers in cycle order, starting with the successor of `number`."""
        position = self._walk(number, range(_FEISTEL_ROUNDS), 1)
        for step in range(1, self._size):
            yield self._walk(
                (position + step) % self._size, range(_FEISTEL_ROUNDS)[::-1], -1
            )

    def _walk(self, number: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(number, self._side))
            for round_index in rounds:
                half_index = round_index % 2
                stream = hashlib.shake_256(
                    self._seed + f"{round_index}:{halves[1 - half_index]:x}".encode()
                )
                offset = int.from_bytes(stream.digest(self._side.bit_length() // 8 + 9))
                halves[half_index] = (halves[half_index] + sign * offset) % self._side
            number = halves[0] * self._side + halves[1]
            if number < self._size:
                return number


def generate_surrogate_candidates(
    key: bytes, domain: str, symbols: Sequence[str], alphabets: Sequence[Sequence[str]]
) -> Iterator[str]:
    """Yield all other strings over the per-position `alphabets`, in an order set by `key`."""
    encoded = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        encoded = encoded * len(alphabet) + alphabet.index(symbol)
    for successor in KeyedPermutation(
        key, domain, math.prod(map(len, alphabets))
    ).followers(encoded):
        decoded = []
        for alphabet in reversed(alphabets):
            successor, index = divmod(successor, len(alphabet))
            decoded.append(alphabet[index])
        yield "".join(reversed(decoded))

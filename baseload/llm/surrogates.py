"""Keyed PII surrogates that preserve the type, format, script and gender of the original value.

A structured value maps to its successor in a keyed cyclic permutation of all values of its format.
No value maps to itself and no two values collide, across the corpus and without a shared lookup
table. Names are sampled from lists. Within a document, every candidate is checked for collisions.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Sequence
from datetime import date
from functools import lru_cache
from itertools import count

from baseload.llm import names
from baseload.llm.entities import Entity, iban_mod97, luhn_checksum, read_date

# Sets of interchangeable characters, for codes and for words.
CODE_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    "ghijklmnopqrstuvwxyz",
    "GHIJKLMNOPQRSTUVWXYZ",
)
WORD_ALPHABETS = (string.digits, "aeiou", "bcdfghjklmnpqrstvwxyz")

_FEISTEL_ROUNDS = 8
_POSITIONS_PER_CHUNK = 40
_MAX_STRICT_ATTEMPTS = 64
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key).digest()

    def for_document(self, text: str, entities: Sequence[Entity]) -> list[str]:
        """Return a surrogate for each entity, mapping distinct values to surrogates one-to-one.

        Retries if a candidate is already assigned to another value. Also retries if it is a real
        value in the document, unless the document contains nearly all values of that format.
        """
        values = [_canonicalize(e.kind, text[e.start : e.stop]) for e in entities]
        entity_by_value = {
            v: e for v, e in zip(reversed(values), reversed(entities), strict=True)
        }
        surrogates: dict[str, str] = {}
        used: set[str] = set()
        for value, entity in sorted(entity_by_value.items()):
            for attempt in count():
                candidate = self._draw(entity, value, attempt)
                if candidate not in used and (
                    candidate not in entity_by_value or attempt >= _MAX_STRICT_ATTEMPTS
                ):
                    break
            surrogates[value] = candidate
            used.add(candidate)
        return [
            _match_format(
                entity.kind, text[entity.start : entity.stop], surrogates[value]
            )
            for entity, value in zip(entities, values, strict=True)
        ]

    def _draw(self, entity: Entity, value: str, attempt: int) -> str:
        kind = entity.kind
        if kind.endswith("_name"):
            return self._name(entity, value, attempt)
        if kind == "email":
            local_part, domain = value.split("@")
            domain_name, _, tld = domain.rpartition(".")
            local_part = self._respelled(local_part, WORD_ALPHABETS, domain, attempt)
            return f"{local_part}@{self._respelled(domain_name, WORD_ALPHABETS, kind, 0)}.{tld}"
        if kind == "ipv4":
            octets = value.split(".")
            choices = [_OCTETS[len(octet)] for octet in octets]
            return ".".join(
                map(str, self._moved(list(map(int, octets)), choices, kind, attempt))
            )
        if kind == "house_number":
            choices = [
                string.digits[1:] if value[0] != "0" else "0",
                *[string.digits] * 4,
            ]
            return "".join(self._moved(value, choices[: len(value)], kind, attempt))
        if kind == "birth_date":
            day = date.fromisoformat(value)
            decade = range(
                *(date(day.year // 10 * 10 + n, 1, 1).toordinal() for n in (0, 10))
            )
            return str(
                date.fromordinal(
                    *self._moved([day.toordinal()], [decade], kind, attempt)
                )
            )
        if kind == "card":
            payload = value[0] + self._respelled(
                value[1:-1], CODE_ALPHABETS, kind, attempt
            )
            return payload + str(
                (luhn_checksum(value) - luhn_checksum(f"{payload}0")) % 10
            )
        if kind == "iban":
            account = self._respelled(value[4:], CODE_ALPHABETS, kind, attempt)
            return (
                f"{value[:2]}{98 - iban_mod97(f'{value[:2]}00{account}'):02d}{account}"
            )
        return self._respelled(value, CODE_ALPHABETS, kind, attempt)

    def _name(self, entity: Entity, value: str, attempt: int) -> str:
        """Permute a known name within its pool, or sample one; hyphenate if the pool runs out."""
        script = names.detect_script(value)
        if entity.kind != "given_name":
            pool = [name.lower() for name in names.family_names(script, entity.gender)]
        else:
            genders = (
                [entity.gender] if entity.gender else [names.FEMININE, names.MASCULINE]
            )
            pool = (
                " ".join(names.GIVEN_NAMES[script, gender] for gender in genders)
                .lower()
                .split()
            )
        if value in pool and attempt < len(pool) - 1:
            return self._moved([value], [pool], entity.kind, attempt)[0]
        parts = range(1 + attempt // (_MAX_STRICT_ATTEMPTS // 4))
        return "-".join(
            pool[self._number(value, attempt, part) % len(pool)] for part in parts
        )

    def _respelled(
        self, value: str, alphabets: tuple[str, ...], tweak: str, attempt: int
    ) -> str:
        """Return a surrogate string that preserves the alphabet of each character position."""
        chars = []
        for start in range(0, len(value), _POSITIONS_PER_CHUNK):
            chunk = value[start : start + _POSITIONS_PER_CHUNK]
            choices = [_get_alphabet(char, alphabets) for char in chunk]
            chars += self._moved(chunk, choices, f"{tweak}/{start}", attempt)
        return "".join(chars)

    def _moved(
        self, items: Sequence, choices: Sequence[Sequence], tweak: str, attempt: int
    ) -> list:
        """Advance `items` by `attempt + 1` steps in a keyed ordering of all combinations."""
        index, size = 0, math.prod(map(len, choices))
        for item, options in zip(items, choices, strict=True):
            index = index * len(options) + options.index(item)
        rank = self._permuted(index, size, tweak, forward=True)
        index = self._permuted((rank + 1 + attempt) % size, size, tweak, forward=False)
        result = []
        for options in reversed(choices):
            index, digit = divmod(index, len(options))
            result.append(options[digit])
        return result[::-1]

    def _permuted(self, index: int, size: int, tweak: str, forward: bool) -> int:
        """Apply a keyed, cycle-walking Feistel permutation of range(size), or its inverse."""
        modulus = math.isqrt(size - 1) + 1
        sign = 1 if forward else -1
        while True:
            halves = list(divmod(index, modulus))
            for round_idx in range(_FEISTEL_ROUNDS)[::sign]:
                mask = self._number(tweak, size, round_idx, halves[1 - round_idx % 2])
                halves[round_idx % 2] = (halves[round_idx % 2] + sign * mask) % modulus
            index = halves[0] * modulus + halves[1]
            if index < size:
                return index

    def _number(self, *parts: str | int) -> int:
        message = "\0".join(map(str, parts)).encode()
        return int.from_bytes(
            hashlib.blake2b(message, key=self._key, digest_size=32).digest()
        )


def _canonicalize(kind: str, value: str) -> str:
    """Normalize a value so that differently formatted mentions compare equal."""
    if kind == "secret":
        return value
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in value.split("."))
    if kind == "birth_date":
        return str(read_date(value)[0])
    if kind == "phone":
        # The trailing digits are the same with or without a country code or trunk prefix.
        digits = re.sub(r"\D", "", value)
        return digits[-min(9, len(digits) - 1) :]
    if kind in ("card", "iban", "ssn"):
        return re.sub(r"[ -]", "", value)
    return value.replace("İ", "i").lower()


def _match_format(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate with the separators and letter case of the original mention."""
    if kind.endswith("_name"):
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind == "birth_date":
        year, month, day = surrogate.split("-")
        return (
            read_date(original)[1]
            .replace("%Y", year)
            .replace("%m", month)
            .replace("%d", day)
        )
    if kind in ("secret", "ipv4"):
        return surrogate
    chars = list(original)
    positions = [pos for pos, char in enumerate(original) if char.isalnum()]
    for pos, char in zip(
        positions[::-1], filter(str.isalnum, surrogate[::-1]), strict=False
    ):
        chars[pos] = char.upper() if original[pos].isupper() else char
    return "".join(chars)


@lru_cache(maxsize=4096)
def _get_alphabet(char: str, alphabets: tuple[str, ...]) -> str:
    """Return a character's substitutes; unlisted letters use same-category Unicode neighbors."""
    matched = next((alphabet for alphabet in alphabets if char in alphabet), None)
    if matched or not char.isalnum():
        return matched or char
    block_start = ord(char) // 32 * 32
    category = unicodedata.category(char)
    neighbors = map(chr, range(block_start, block_start + 32))
    return "".join(
        other for other in neighbors if unicodedata.category(other) == category
    )

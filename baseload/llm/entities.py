"""Detect PII and credentials in text using regular expressions, checksums and name lists."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import date, datetime
from typing import NamedTuple

import regex

from baseload.llm.names import (
    GENDER_BY_NAME,
    GIVEN_NAMES,
    TITLES,
    infer_family_name_gender,
)

DATE_FORMATS = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")


class Entity(NamedTuple):
    """A detected entity spanning code points [`start`, `stop`); only person names have a gender."""

    start: int
    stop: int
    kind: str
    gender: str | None = None


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_mod97(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN. The input must have no spaces."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def read_date(value: str) -> tuple[date, str] | None:
    """Return the parsed date and the first matching format in `DATE_FORMATS`, or None."""
    for date_format in DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(value, date_format).date(), date_format
    return None


def _is_card(value: str) -> bool:
    """Check for a card number; 16-digit values always pass, as mistyped numbers are still PII."""
    digits = re.sub(r"\D", "", value)
    return len(digits) == 16 or (digits[0] in "23456" and luhn_checksum(digits) == 0)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) > 2


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_BIRTH_DATE_KEYWORDS = "born(?: on)?|dob|date of birth|birth ?date|geboren am|geburtsdatum|née? le|nacid[oa] el"
_YEAR = r"(?:19|20)\d\d"
_STREET_NAME = "[A-ZÀ-Ý][a-zß-ÿ]{1,40}"
# Street addresses in English, French, German and Spanish.
_ADDRESSES = [
    r"{number} {name} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)\b",
    r"{number},? (?:rue|avenue|boulevard|quai) (?:de la |des? |du )?{name}\b",
    r"\b{name}(?:straße|strasse|str\.|gasse|allee|weg|platz) {number}",
    r"\b(?i:calle|avenida|paseo) (?:de la |del? )?{name},? {number}",
]
_MASKED_NUMBER = r"(?<!\0)\0{1,5}(?!\0)"
# (entity kind, pattern capturing the value in group 1, validator), in order of precedence.
_DETECTORS: list[tuple[str, re.Pattern, Callable[[str], object]]] = [
    (kind, re.compile(pattern), validator)
    for kind, pattern, validator in [
        (
            "secret",
            r"(?a)-BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w\s+/=]++)-----END",
            bool,
        ),
        ("secret", r"://[^\s/:@]*+:([^\s/@]{6,}+)@", bool),
        ("secret", r"(?a)(?<![\w.-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)", bool),
        (
            "email",
            r"(?<![\w.%+-])[.%+-]*+([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})",
            bool,
        ),
        (
            "secret",
            r"(?ai)(?:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_ -]?key)"
            r"""["']? ?[:=] ?["']?([\w+/-]{8,}+(?:\.[\w+/-]++)*+)""",
            re.compile(r"\d|.[A-Z]|^[a-f]{16}").search,
        ),
        (
            "secret",
            r"(?a)\b(?:AKIA|gh[opsu]_|sk-|xox[abp]-|Bearer )([\w-]{16,})",
            re.compile(r"\d").search,
        ),
        (
            "iban",
            r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
            lambda value: iban_mod97(value.replace(" ", "")) == 1,
        ),
        (
            "ipv4",
            rf"(?a)(?<!\w)(?<!\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
            bool,
        ),
        (
            "ipv6",
            r"(?ai)(?<![\w:])((?:[\da-f]{0,4}:){2,7}[\da-f]{1,4})(?!\w|:\w)",
            _is_ipv6,
        ),
        ("ssn", r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?!\w|-\d)", bool),
        (
            "phone",
            r"(?a)(?<![\w+])((?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
            r"(?!\w|-\d)",
            bool,
        ),
        (
            "card",
            r"(?a)(?<![\w+])(?<!\d\.)"
            r"(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}))\b",
            _is_card,
        ),
        ("phone", r"(?a)(?<![\w+])(\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14})\b", bool),
        (
            "phone",
            r"(?a)(?<![\w.-])(0\d([ .])\d\d(?:\2\d\d){3}|0\d{2,4}[ /]\d{6,8})\b",
            bool,
        ),
        (
            "birth_date",
            rf"(?ai)\b(?:{_BIRTH_DATE_KEYWORDS}):? ({_YEAR}-\d\d-\d\d|\d\d?[./]\d\d?[./]{_YEAR})\b",
            read_date,
        ),
        *(
            (
                "house_number",
                address.format(number=r"\b([0-9]{1,5})\b", name=_STREET_NAME),
                bool,
            )
            for address in _ADDRESSES
        ),
        *(
            (
                "street_name",
                address.format(number=_MASKED_NUMBER, name=f"({_STREET_NAME})"),
                bool,
            )
            for address in _ADDRESSES
        ),
    ]
]
_VALUE_PREFILTER = re.compile(r"[0-9@:=]")

_NAME_PREFIXES = [
    *TITLES,
    *(name for names in GIVEN_NAMES.values() for name in names.split()),
]
_NAME_PREFIX_PATTERN = re.compile(
    rf"(?:{'|'.join([*_NAME_PREFIXES, *map(str.upper, _NAME_PREFIXES[len(TITLES) :])])})\.? "
)
_WORD = r"(?:[OD]['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)?"
_NAME = regex.compile(
    rf"\b(?:(?P<title>{'|'.join(TITLES)})\.? ){{0,3}}+(?P<first>{_WORD})"
    rf"(?: (?:\p{{Lu}}\. |(?:von|van|de) )?(?P<more>{_WORD})){{0,2}}"
)
_CAPITALISED = regex.compile(rf"\b{_WORD}")


def find_entities(text: str) -> list[Entity]:
    """Return detected entities sorted by position; the earlier detector wins on overlap."""
    entities, covered = [], bytearray(len(text))
    for entity in (*_find_structured_entities(text), *_find_person_names(text)):
        if covered.find(1, entity.start, entity.stop) < 0:
            covered[entity.start : entity.stop] = b"\1" * (entity.stop - entity.start)
            entities.append(entity)
    return sorted(entities)


def _find_structured_entities(text: str) -> Iterator[Entity]:
    """Yield each detector's matches, masking them so later detectors cannot match them again."""
    if not _VALUE_PREFILTER.search(text):
        return
    for kind, pattern, validator in _DETECTORS:
        parts, last_end = [], 0
        for match in pattern.finditer(text):
            if validator(match[1]):
                yield Entity(*match.span(1), kind)
                parts += [text[last_end : match.start(1)], "\0" * len(match[1])]
                last_end = match.end(1)
        text = "".join([*parts, text[last_end:]])


def _find_person_names(text: str) -> Iterator[Entity]:
    """Find names starting with a title or known given name; yield every mention of their parts."""
    name_labels: dict[str, tuple[str, str | None]] = {}
    for prefix_match in _NAME_PREFIX_PATTERN.finditer(text):
        name_match = _NAME.match(text, prefix_match.start())
        if not name_match:
            continue
        titles = name_match.captures("title")
        words = [name_match["first"], *name_match.captures("more")]
        first_word = words[0].lower()
        if titles or (len(words) > 1 and first_word in GENDER_BY_NAME):
            n_given = min(
                len(words) - 1,
                2 if words[1:] and words[1].lower() in GENDER_BY_NAME else 1,
            )
            gender = next(
                filter(None, map(TITLES.get, titles)), GENDER_BY_NAME.get(first_word)
            )
            for given_name in map(str.lower, words[:n_given]):
                name_labels.setdefault(
                    given_name, ("given_name", GENDER_BY_NAME.get(given_name, gender))
                )
            family_name = words[n_given]
            name_labels.setdefault(
                family_name.lower(),
                ("family_name", infer_family_name_gender(family_name) or gender),
            )
    for word in _CAPITALISED.finditer(text) if name_labels else ():
        if label := name_labels.get(word[0].lower()):
            yield Entity(*word.span(), *label)

"""Common personal names and honorifics, by script and grammatical gender."""

from __future__ import annotations

import unicodedata

FEMININE, MASCULINE = "f", "m"

# Given names used for detection and as surrogates. Excludes names that are also common words.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMININE,
    ): """Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily
        Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie
        Mary Monika Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "LATIN",
        MASCULINE,
    ): """Andreas Andrew Antonio Carlos Charles Daniel David Diego François
        George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael
        Miguel Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William""",
    ("CYRILLIC", FEMININE): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "CYRILLIC",
        MASCULINE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("GREEK", FEMININE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("GREEK", MASCULINE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Honorifics mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMININE
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин Κύριος".split(), MASCULINE),
    **dict.fromkeys(("Dr", "Prof")),
}

# Surrogate family names combine a stem and an ending. Gendered endings are "masculine/feminine".
FAMILY_STEMS = {
    "LATIN": "Ash Bar Black Brad Cald Cran Dun Fair Gar Hal Kings Lang Mar Nor Pem Rad Stan Whit",
    "CYRILLIC": "Бел Ветр Волк Гром Дуб Зим Клен Лес Мороз Сокол",
    "GREEK": "Αλεξ Αντων Βασιλ Γιανν Δημητρ Μιχαλ Νικολ Πετρ",
}
FAMILY_ENDINGS = {
    "LATIN": "bury by croft dale den field ford ham ley more stead ton well wick wood worth",
    "CYRILLIC": "ов/ова ев/ева ин/ина ский/ская",
    "GREEK": "όπουλος/οπούλου άκης/άκη ίδης/ίδου",
}

GENDER_BY_NAME = {
    name.lower(): gender
    for (_, gender), names in GIVEN_NAMES.items()
    for name in names.split()
}


def detect_script(name: str) -> str:
    """Return the Unicode script of a name's first letter, falling back to Latin if unsupported."""
    script = unicodedata.name(name[0], "").partition(" ")[0]
    return script if script in FAMILY_STEMS else "LATIN"


def infer_family_name_gender(name: str) -> str | None:
    """Return the gender implied by a family name's ending, or None if it is not gendered."""
    for ending in FAMILY_ENDINGS[detect_script(name)].split():
        for form, gender in zip(ending.split("/"), (MASCULINE, FEMININE), strict=False):
            if "/" in ending and name.lower().endswith(form):
                return gender
    return None


def family_names(script: str, gender: str | None) -> list[str]:
    """Return the surrogate family names for a script, inflected for the given gender."""
    forms = [
        e.split("/")[-1 if gender == FEMININE else 0]
        for e in FAMILY_ENDINGS[script].split()
    ]
    return [stem + ending for stem in FAMILY_STEMS[script].split() for ending in forms]

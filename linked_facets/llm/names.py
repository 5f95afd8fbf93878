"""Reference data for personal names in the Latin, Cyrillic and Greek scripts."""

import unicodedata
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"


@dataclass(frozen=True)
class Script:
    """A script's alphabet for generating synthetic names, and its common given names by gender.

    Attributes:
        endings: Suffix of a synthetic given name for each gender.
        surname_ending: Regex matching surname suffixes that mark gender or grammatical case.
    """

    consonants: str
    vowels: str
    endings: dict[str, str]
    given_names: dict[str, list[str]]
    surname_ending: str = ""


SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
        endings={FEMALE: "a", MALE: "o", UNGENDERED: "i"},
        given_names={
            FEMALE: """
                alice amanda anna barbara carmen charlotte claire elena elizabeth emily emma fatima
                giulia hannah helen ingrid isabel jane jennifer jessica julia karen laura linda
                lucía margaret maria maría marie mary olivia patricia priya sarah sophie susan
                ursula
            """.split(),
            MALE: """
                ahmed alexander andrew antonio carlos charles daniel david edward françois george
                hans henry jacques james javier john josé joseph juan jürgen klaus luis marco
                matthew michael miguel mohammed paul peter pierre richard robert thomas william
            """.split(),
        },
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings={FEMALE: "а", MALE: "ан", UNGENDERED: "и"},
        given_names={
            FEMALE: """
                анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна
            """.split(),
            MALE: """
                александр алексей андрей владимир дмитрий иван михаил николай павел сергей
            """.split(),
        },
        surname_ending="(?:ов|ев|ёв|ин)(?:а|у|е|ым|ой)?|ск(?:ий|ая|ого|ому|ой|ую|им)",
    ),
    "GREEK": Script(
        consonants="βγδζκλμνπρτφ",
        vowels="αειο",
        endings={FEMALE: "α", MALE: "ος", UNGENDERED: "ι"},
        given_names={
            FEMALE: "αγγελική βασιλική γεωργία ελένη κατερίνα μαρία σοφία".split(),
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
        },
        surname_ending="ος|ου|ης|ας|η|α",
    ),
}

# Maps each honorific to the gender of the given name that follows it.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr господин κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNGENDERED),
}

GENDER_BY_GIVEN_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}


def detect_script(word: str) -> Script | None:
    """Return the script of the word's first letter, or None if it is unsupported."""
    return SCRIPTS.get(unicodedata.name(word[0], "").partition(" ")[0])

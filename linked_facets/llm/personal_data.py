"""Detect personal data (PII) in text using format patterns, checksums and context."""

import ipaddress
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import regex

from linked_facets.llm.dates import DATE_PATTERN, parse_date
from linked_facets.llm.names import (
    GENDER_BY_GIVEN_NAME,
    TITLES,
    UNGENDERED,
    detect_script,
)

# Kinds normalized by stripping separators: '555-0100' and '555 0100' are the same number.
COMPACT_KINDS = ("phone", "card", "iban", "ssn", "mac")
BIRTH_DATE = "birth_date"

# Street types follow the name in English, are a suffix in German, and precede it in Romance languages.
_STREET_TYPE_AFTER_NAME = "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd"
_STREET_COMPOUND_SUFFIX = "straße|strasse|gasse|allee"
_STREET_TYPE_BEFORE_NAME = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida"
_STREET_PARTICLE = "de la|del|des|de|du"
# Generic address words that don't identify a location.
STREET_WORDS = regex.compile(
    rf"(?i)(\b(?:{_STREET_TYPE_AFTER_NAME}|{_STREET_TYPE_BEFORE_NAME}|{_STREET_PARTICLE})\b|(?:{_STREET_COMPOUND_SUFFIX})\b)"
)


class Mention(NamedTuple):
    """A PII span in code points. Mentions with equal `kind` and `value` refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_identifying_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return value not in ("0.0.0.0", "127.0.0.1") and any(map(str.isdigit, value))


def _is_valid_ssn(digits: str) -> bool:
    return "000" < digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"


def _has_digits_and_letters(value: str) -> bool:
    """Require digits and letters: six all-digit pairs are more likely a timestamp than a MAC address."""
    return not (value.isdigit() or value.isalpha())


def _looks_like_secret(value: str) -> bool:
    """Return whether a value looks like a credential rather than a plain word after 'password:'."""
    return any(character.isdigit() or character.isupper() for character in value[1:])


_SECRET_NAMES = "password|passwd|secret|token|(?:api|access|secret)[_-]?key"
_KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"

# \K excludes context that should be preserved, such as a key name or country code, from the match.
_EMAIL = r"(?<!\w)\w[\w.+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}\b"
_PREFIXED_KEY = rf"\b(?:{_KEY_PREFIXES})\K[\w-]{{16,}}"
_NAMED_SECRET = (
    rf"(?i:{_SECRET_NAMES})[^\w\n=:]{{0,5}}[=:][^\w\n]{{0,6}}\K\w[\w+/!@#.-]{{4,}}\w"
)
_IBAN = r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
_CARD = r"(?<![\w+]|\d[.-])(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?![.-]\d|\w)"
_IPV4 = r"(?<!\w|\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d|\w)"
_IPV6 = r"(?i)(?<![\w:])[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7}(?![\w:])"
_SSN = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
_US_PHONE = r"(?:\(\d{3}\)[^\w\n]{0,5}|(?<![\w+])\d{3}[ .-])\d{3}[ .-]\d{4}(?!-?\w)"
_INTERNATIONAL_PHONE = (
    r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)\K\(?\d{1,4}\)?(?:[ .-]?\d){6,9}(?!\w)"
)
_MAC = r"(?i)(?<![\w:-])[\da-f]{2}([:-])(?:[\da-f]{2}\1){4}[\da-f]{2}(?![:-]?\w)"

_HOUSE_NUMBER = "[1-9][0-9]{0,4}"
_PLACE_NAME = r"\p{Lu}\p{Ll}{1,30}(?:[ -]\p{Lu}\p{Ll}{1,30}){0,2}"
_ROMANCE_STREET = (
    rf"(?:{_STREET_TYPE_BEFORE_NAME}) (?:(?:{_STREET_PARTICLE}) )?{_PLACE_NAME}"
)
_STREET = (
    rf"\b(?:{_HOUSE_NUMBER} {_PLACE_NAME} (?:{_STREET_TYPE_AFTER_NAME})"
    rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_COMPOUND_SUFFIX}) {_HOUSE_NUMBER}"
    rf"|{_HOUSE_NUMBER},? {_ROMANCE_STREET}"
    rf"|{_ROMANCE_STREET},? {_HOUSE_NUMBER})\b"
)

# (kind, pattern, validator) tuples. Earlier entries take precedence when matches overlap.
_FORMAT_DETECTORS: list[tuple[str, regex.Pattern, Callable[[str], bool]]] = [
    ("email", regex.compile(_EMAIL), bool),
    ("secret", regex.compile(_PREFIXED_KEY, regex.ASCII), _looks_like_secret),
    ("secret", regex.compile(_NAMED_SECRET, regex.ASCII), _looks_like_secret),
    (
        "iban",
        regex.compile(_IBAN, regex.ASCII),
        lambda value: iban_remainder(value) == 1,
    ),
    ("card", regex.compile(_CARD, regex.ASCII), bool),
    ("ipv4", regex.compile(_IPV4, regex.ASCII), _is_identifying_ip),
    ("ipv6", regex.compile(_IPV6, regex.ASCII), _is_identifying_ip),
    ("mac", regex.compile(_MAC, regex.ASCII), _has_digits_and_letters),
    ("ssn", regex.compile(_SSN, regex.ASCII), _is_valid_ssn),
    ("phone", regex.compile(_US_PHONE, regex.ASCII), bool),
    ("phone", regex.compile(_INTERNATIONAL_PHONE, regex.ASCII), bool),
    ("street", regex.compile(_STREET), bool),
]

# Per-line prefilter: no format spans lines, and each contains or directly follows one of these.
_FORMAT_PREFILTER = regex.compile("[0-9@=:_-]|A[KS]IA")

# Keywords that precede a birth date in English, German, French and Spanish.
_BIRTH_KEYWORDS = (
    "born(?: on)?|date of birth|birth ?date|dob|geboren am|née? le|nacid[oa] el"
)
_BIRTH_DATE_CONTEXT = regex.compile(
    rf"(?ri)\b(?:{_BIRTH_KEYWORDS})(?: is| was)?[^\w\n]{{1,4}}"
)

_TITLE = "|".join(TITLES)
_GIVEN_NAME = "|".join(
    f"{name.capitalize()}|{name.upper()}" for name in GENDER_BY_GIVEN_NAME
)
# Context phrases that directly precede or follow a full name.
_NAME_LEFT_CONTEXT = (
    "name(?: is|:)|dear|(?:signed|written) by|according to|contact|regards,|sincerely,"
)
_NAME_RIGHT_CONTEXT = "said|says|wrote|writes|was born"
# Capitalized words that could be mistaken for names.
_NAME_STOP_WORDS = "A|An|And|Best|But|Cheers|Hello|Hi|No|Our|Please|Sorry|Thanks|That|The|Then|This|Yes"
_NAME_PART = r"\p{Lu}(?:\p{Ll}+|\p{Lu}+)"
_NAME = rf"(?!(?:{_NAME_STOP_WORDS})\b)(?:O'|Mc|Mac)?{_NAME_PART}(?:-{_NAME_PART})?\b"
_SURNAME = rf"(?:\p{{Lu}}\. )?(?P<surname>{_NAME})"
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE})\.? )+(?:(?P<given>{_NAME}) )?{_SURNAME}"
    rf"|(?=\p{{Lu}})(?:(?:(?P<given>{_GIVEN_NAME}) ){{1,3}}{_SURNAME}"
    rf"|(?<=\b(?i:{_NAME_LEFT_CONTEXT})\s)(?P<given>{_NAME}) {_SURNAME}"
    rf"|(?P<given>{_NAME}) {_SURNAME}(?=,? (?:{_NAME_RIGHT_CONTEXT})\b)"
    rf"|(?P<surname>{_NAME}), (?P<given>{_GIVEN_NAME})\b(?! \w)))"
)
_CAPITALIZED_WORD = regex.compile(r"\b\p{Lu}\p{L}*(?:['-]\p{Lu}\p{L}+)*")
_NAME_SEPARATOR = regex.compile(r",? |\n| \p{Lu}\. ")

# Cheap RE2 prefilters that match every text containing a full name or any mention, respectively.
NAME_PREFILTER_PATTERN = r"\p{Lu}\pL+(?:,? |\n)\p{Lu}"
MENTION_PREFILTER_PATTERN = rf"[0-9@]|(?i:{_SECRET_NAMES})|{_KEY_PREFIXES}|(?:{_TITLE})\.? \p{{Lu}}|{NAME_PREFILTER_PATTERN}"


def find_mentions(
    text: str, known_names: Mapping[str, str] | None = None
) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, sorted by position.

    Detects email, phone, card, iban, ssn, ipv4, ipv6, mac, secret, street, birth_date, and personal
    name parts. A card number that fails the Luhn check is reported only if the text contains other
    PII. `known_names` maps name parts that were already identified elsewhere to their kinds.
    """
    covered_mask, mentions = bytearray(len(text)), []
    for mention in (
        *_find_format_mentions(text),
        *_find_birth_date_mentions(text),
        *_find_name_mentions(text, known_names or {}),
    ):
        if not any(covered_mask[mention.start : mention.end]):
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    if all(
        mention.kind == "card" and luhn_remainder(mention.value) for mention in mentions
    ):
        return []
    return sorted(mentions)


def find_confirmed_names(text: str) -> set[str]:
    """Return full names confirmed by a title, common given name or context, as 'given surname'."""
    return {
        f"{given_name.lower()} {_stem_surname(match['surname'].lower())}"
        for match in _PERSON.finditer(text)
        for given_name in match.captures("given")
    }


def find_candidate_names(text: str) -> set[str]:
    """Return possible full names, including surname-first ones, in `find_confirmed_names` format."""
    candidates = set()
    for first, second in pairwise(
        w for w in _CAPITALIZED_WORD.finditer(text) if len(w[0]) > 1
    ):
        if separator := _NAME_SEPARATOR.fullmatch(text, first.end(), second.start()):
            given_name, surname = (
                (second, first) if separator[0] == ", " else (first, second)
            )
            candidates.add(
                f"{given_name[0].lower()} {_stem_surname(surname[0].lower())}"
            )
    return candidates


def _find_format_mentions(text: str) -> Iterator[Mention]:
    end = -1
    for line in text.split("\n"):
        start, end = end + 1, end + 1 + len(line)
        for kind, pattern, is_valid in (
            _FORMAT_DETECTORS if _FORMAT_PREFILTER.search(line) else ()
        ):
            for match in pattern.finditer(text, start, end):
                value = match[0] if kind == "secret" else match[0].lower()
                if kind in COMPACT_KINDS:
                    value = "".join(filter(str.isalnum, value))
                if is_valid(value):
                    yield Mention(*match.span(), kind, value)


def _find_birth_date_mentions(text: str) -> Iterator[Mention]:
    """Find dates preceded by a birth keyword, plus their other occurrences in any date format."""
    date_spans = [
        (match.span(), date)
        for match in DATE_PATTERN.finditer(text)
        if (date := parse_date(match[0]))
    ]
    # The context pattern matches in reverse from the start of the date.
    birth_dates = {
        date
        for (start, _), date in date_spans
        if _BIRTH_DATE_CONTEXT.match(text, 0, start)
    }
    return (
        Mention(*span, BIRTH_DATE, date.isoformat())
        for span, date in date_spans
        if date in birth_dates
    )


def _find_name_mentions(text: str, known_names: Mapping[str, str]) -> Iterator[Mention]:
    """Detect names by title, common given name or context; yield each occurrence of their parts."""
    kind_by_name = dict(known_names)
    for match in _PERSON.finditer(text):
        title_gender = next(
            (TITLES[title] for title in match.captures("title")), UNGENDERED
        )
        for name in map(str.lower, match.captures("given")):
            kind_by_name.setdefault(name, GENDER_BY_GIVEN_NAME.get(name, title_gender))
        kind_by_name.setdefault(_stem_surname(match["surname"].lower()), "surname")
    if kind_by_name:
        for word in _CAPITALIZED_WORD.finditer(text):
            name = word[0].lower()
            if name in kind_by_name:
                yield Mention(*word.span(), kind_by_name[name], name)
            elif kind_by_name.get(stem := _stem_surname(name)) == "surname":
                yield Mention(
                    word.start(), word.end() - len(name) + len(stem), "surname", stem
                )


def _stem_surname(surname: str) -> str:
    """Strip the gender or case suffix so that all inflections of a surname share one stem."""
    script = detect_script(surname)
    if script is None or not script.surname_ending:
        return surname
    return regex.sub(rf"(?<=...)(?:{script.surname_ending})$", "", surname)

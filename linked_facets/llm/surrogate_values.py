"""Deterministic generation of surrogates for individual PII values from a secret key."""

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from datetime import date
from random import Random

from linked_facets.llm.dates import list_days_in_year, format_date_like
from linked_facets.llm.names import FEMALE, MALE, detect_script
from linked_facets.llm.personal_data import (
    BIRTH_DATE,
    COMPACT_KINDS,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)

# A large corpus contains every common value of these kinds, so they are permuted among themselves.
PERMUTED_KINDS = (FEMALE, MALE, BIRTH_DATE)
# After this many collisions, the value space is widened: variable-length values such as names grow
# with each attempt, and addresses may use any number of digits. The format always remains valid.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8
_OCTET_RANGES_BY_LENGTH = {1: range(1, 10), 2: range(11, 100), 3: range(128, 224)}


def propose_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a surrogate that differs from `value` but has the same kind and format.

    The result depends only on the arguments and cannot be linked to the value without the key.
    """
    if not attempt and value in (pool := _get_candidate_pool(kind, value)):
        # A keyed cyclic permutation gives each value in the pool a distinct surrogate.
        ring = sorted(pool, key=lambda candidate: _digest(key, "ring", candidate))
        return ring[ring.index(value) - 1]

    rng = Random(_digest(key, kind, value, attempt))
    expansion = attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1
    while (
        surrogate := _generate_surrogate(key, kind, value, rng, max(expansion, 0))
    ) == value:
        expansion += 1
    return surrogate


def render_surrogate(surrogate: str, kind: str, original: str) -> str:
    """Format a surrogate with the separators and capitalization of the mention it replaces."""
    if kind in COMPACT_KINDS:
        characters = iter(surrogate if original.islower() else surrogate.upper())
        formatted = "".join(
            next(characters) if old.isalnum() else old for old in original
        )
        return formatted + "".join(characters)
    if kind == "secret":
        return surrogate
    if kind == BIRTH_DATE:
        return format_date_like(date.fromisoformat(surrogate), original)
    if original.isupper():
        return surrogate.upper()
    if kind in ("email", "ipv4", "ipv6", "street"):
        pairs = zip(surrogate, original.ljust(len(surrogate)))
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    return surrogate.title()


def _get_candidate_pool(kind: str, value: str) -> Sequence[str]:
    """Return all dates in a birth date's year, or the known names of the same gender and script."""
    if kind == BIRTH_DATE:
        return [
            day.isoformat() for day in list_days_in_year(date.fromisoformat(value).year)
        ]
    script = detect_script(value)
    return script.given_names.get(kind, ()) if script else ()


def _digest(key: bytes, *parts: object) -> bytes:
    return hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256")


def _generate_surrogate(
    key: bytes, kind: str, value: str, rng: Random, expansion: int
) -> str:
    def random_digits(count: int) -> str:
        return "".join(rng.choices(string.digits, k=count))

    match kind:
        case "email":
            # Seed the domain separately so that addresses on the same domain still share one.
            local_part, _, domain = value.rpartition("@")
            name, _, tld = domain.rpartition(".")
            name = _randomize_preserving_format(
                name, Random(_digest(key, "domain", domain))
            )
            return f"{_randomize_preserving_format(local_part, rng)}{random_digits(expansion)}@{name}.{tld}"
        case "phone":
            area = rng.randrange(200, 1000)
            exchange = rng.randrange(2, 10)
            return f"{area}{exchange}{random_digits(len(value) - 4)}"
        case "card":
            payload = value[0] + random_digits(len(value) - 2)
            return f"{payload}{(luhn_remainder(value) - luhn_remainder(payload + '0')) % 10}"
        case "iban":
            account = _randomize_preserving_format(value[4:], rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ssn":
            area, group, serial = (rng.randrange(1, end) for end in (666, 100, 10_000))
            return f"{area:03}{group:02}{serial:04}"
        case "ipv4":
            octet_ranges = (
                range(11, 224) if expansion else _OCTET_RANGES_BY_LENGTH[len(old)]
                for old in value.split(".")
            )
            return ".".join(str(rng.choice(choices)) for choices in octet_ranges)
        case "ipv6":
            template = ":".join(["0000"] * 8) if expansion else value
            return "".join(
                old if old == ":" else f"{rng.randrange(1, 16):x}" for old in template
            )
        case "mac":
            return rng.randbytes(6).hex()
        case "secret":
            return _randomize_preserving_format(value, rng) + random_digits(expansion)
        case "street":
            return _generate_street(value, rng, expansion)
        case "birth_date":
            year = max(date.fromisoformat(value).year - expansion, date.min.year)
            return rng.choice(list_days_in_year(year)).isoformat()
    return "-".join(
        _generate_name(kind, part, rng, expansion) for part in value.split("-")
    )


def _generate_street(address: str, rng: Random, expansion: int) -> str:
    """Randomize the house number and street name, preserving the street-type words."""
    parts = STREET_WORDS.split(address)
    parts[::2] = [_randomize_preserving_format(part, rng) for part in parts[::2]]

    def random_house_number(match: re.Match) -> str:
        lower_bound = 10 ** (len(match[0]) + expansion - 1)
        return str(rng.randrange(lower_bound, 10 * lower_bound))

    return re.sub("[0-9]+", random_house_number, "".join(parts))


def _generate_name(kind: str, name: str, rng: Random, expansion: int) -> str:
    """Generate a name of similar length in the same script, with an ending for its gender."""
    if (script := detect_script(name)) is None:
        return _randomize_preserving_format(name + name[-1] * expansion, rng)
    syllables = [script.consonants, script.vowels] * (
        max((len(name) - 1) // 2, 1) + expansion
    )
    letters = map(rng.choice, [*syllables, script.consonants])
    return "".join(letters) + script.endings.get(kind, "")


def _randomize_preserving_format(value: str, rng: Random) -> str:
    """Randomize digits and letters, preserving each letter's class, case and script."""
    is_hex = len(value) >= 16 and set(value) <= set(string.hexdigits)

    def replace_char(old: str) -> str:
        if old in string.digits:
            return rng.choice(string.digits)
        if not old.isalnum():
            return old
        new = rng.choice("abcdef" if is_hex else _get_similar_letters(old.lower()[0]))
        return new.upper() if old.isupper() else new

    return "".join(map(replace_char, value))


def _get_similar_letters(letter: str) -> str:
    if script := detect_script(letter):
        is_vowel = unicodedata.normalize("NFD", letter)[0] in script.vowels
        return script.vowels if is_vowel else script.consonants
    # Unicode groups letters by script, so fall back to nearby code points of the same category.
    block = map(chr, range(ord(letter) & ~0x3F, (ord(letter) | 0x3F) + 1))
    category = unicodedata.category(letter)
    return "".join(char for char in block if unicodedata.category(char) == category)

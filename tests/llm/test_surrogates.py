"""Tests for PII pseudonymization. All names, numbers, addresses and credentials are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linked_facets.llm import jobs
from linked_facets.llm import surrogates as replacing
from linked_facets.llm.dates import list_days_in_year, parse_date, format_date_like
from linked_facets.llm.names import FEMALE, GENDER_BY_GIVEN_NAME, MALE, detect_script
from linked_facets.llm.personal_data import BIRTH_DATE, find_mentions, luhn_remainder
from linked_facets.llm.surrogate_values import propose_surrogate, render_surrogate
from linked_facets.llm.surrogates import pseudonymize_pii
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)

KEY = b"a key for the tests"
EXAMPLES = [
    ("email", "Write to <", "Jo.Doe7@mail.example.com", ">."),
    ("email", "", "иван@пример.рф", ""),
    ("phone", "Call +1 ", "(415) 555-0134", "."),
    ("phone", "Call ", "415.555.0134", ""),
    ("phone", "+44 ", "20 7946 0958", ", please"),
    ("card", "", "4111 1111 1111 1111", "."),
    ("card", "no. ", "378282246310005", ""),
    ("iban", "IBAN ", "DE89 3704 0044 0532 0130 00", " now"),
    ("ssn", "", "078-05-1120", ""),
    ("ipv4", "from ", "203.0.113.57", "."),
    ("ipv6", "", "2001:db8::8a2e:370", " "),
    ("mac", "ether ", "00:00:5e:00:53:af", ": up"),
    ("mac", "", "00-00-5E-00-53-AF", ""),
    ("street", "Send it to ", "4821 Upper Quenzel Street", ", floor 2"),
    ("street", "in der ", "Odrikstraße 17", "."),
    ("street", "au ", "12, rue de la Tarvine", ""),
    ("street", "en la ", "Calle Ylvana 230", ""),
    ("secret", "AKIA", "IOSFODNN7EXAMPLE", ""),
    ("secret", 'token = "', "0123456789abcdef0123", '"'),
]


def shape(value: str) -> str:
    return re.sub(r"\w", "x", value)


def surrogates(row) -> list[str]:
    return [row.text[start:end] for start, end, _ in row.replacements]


@pytest.mark.parametrize(("kind", "before", "value", "after"), EXAMPLES)
def test_surrogate_is_valid_and_preserves_kind_and_format(kind, before, value, after):
    (mention,) = find_mentions(before + value + after)
    assert mention[:3] == (len(before), len(before + value), kind)
    for attempt in range(8):
        surrogate = render_surrogate(
            propose_surrogate(KEY, kind, mention.value, attempt), kind, value
        )
        assert surrogate != value and shape(surrogate) == shape(value)
        assert [
            detected[:3] for detected in find_mentions(before + surrogate + after)
        ] == [mention[:3]]
    assert propose_surrogate(b"another key", kind, mention.value) != propose_surrogate(
        KEY, kind, mention.value
    )
    assert (
        len(
            {
                propose_surrogate(KEY, kind, mention.value, attempt)
                for attempt in range(30)
            }
        )
        == 30
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 of 2021-03-04 at 12:30:45, build 1.2.3.4.5, costs 1,234.56 or 999.1.1.1",
        "Order 4111111111111112 has no valid check digit, and 127.0.0.1 is nobody.",
        "The secret: patience. Anna. The Apache License. See @handle.",
        "Logged 21-03-04-12-30-45. Stubborn 1985-03-04, born 1985-02-30, and 3 miles of Road.",
    ],
)
def test_ignores_text_that_only_resembles_pii(text):
    assert find_mentions(text) == []


def test_known_given_names_are_permuted_within_gender_and_script():
    surrogate_by_name = {
        name: propose_surrogate(KEY, kind, name)
        for name, kind in GENDER_BY_GIVEN_NAME.items()
    }
    assert len(set(surrogate_by_name.values())) == len(surrogate_by_name)
    for name, surrogate in surrogate_by_name.items():
        assert surrogate != name and detect_script(surrogate) is detect_script(name)
        assert GENDER_BY_GIVEN_NAME[surrogate] == GENDER_BY_GIVEN_NAME[name]


@given(st.dates(min_value=date(1000, 1, 1)))
def test_date_round_trips_in_template_format(day):
    expected_by_template = {
        "1985-03-04": day.isoformat(),
        "04.03.1985": f"{day:%d.%m.%Y}",
        "3/4/1985": f"{day.month}/{day.day}/{day.year}",
        "14 March 1985": f"{day.day} {day:%B %Y}",
        "Mar 4, 1985": f"{day:%b} {day.day}, {day.year}",
    }
    for template, expected in expected_by_template.items():
        assert (
            format_date_like(day, template) == expected and parse_date(expected) == day
        )


def test_full_year_of_birth_dates_is_permuted_within_year(spark):
    days = [day.isoformat() for day in list_days_in_year(1984)]
    rows = [(n, f"Date of birth: {day}") for n, day in enumerate(days)]
    result = pseudonymize_pii(documents(spark, rows), KEY).sort("doc_id").collect()
    surrogate_days = [surrogate for row in result for surrogate in surrogates(row)]
    assert sorted(surrogate_days) == days and not any(
        map(str.__eq__, surrogate_days, days)
    )


def test_labelled_birth_date_is_replaced_in_every_format(spark):
    text = "Born on 4 March 1985, hired 2011-05-06. The form says 04.03.1985."
    row = pseudonymize_pii(documents(spark, [(1, text)]), KEY).first()
    day = date.fromisoformat(propose_surrogate(KEY, BIRTH_DATE, "1985-03-04"))
    expected = f"Born on {day.day} {day:%B} 1985, hired 2011-05-06. The form says {day:%d.%m}.1985."
    assert row.text == expected != text


def test_entity_surrogate_is_consistent_across_formats_and_documents(spark):
    rows = [
        (
            1,
            "Maria Quenzel met Mr. Odrik. QUENZEL left; Maria's card is 4111-1111-1111-1111.",
        ),
        (2, "Mrs. Ylvane Quenzel pays with 4111111111111111."),
        (3, "Иван Тарвинов и Анна Тарвинова"),
        (4, "Jo@Firm.example, jo@firm.example, al@firm.example"),
    ]
    result = pseudonymize_pii(documents(spark, rows), KEY).sort("doc_id").collect()
    first, second, russian, emails = map(surrogates, result)

    maria, quenzel, odrik, quenzel_upper, maria_repeated, card = first
    assert (
        GENDER_BY_GIVEN_NAME[maria.lower()] == FEMALE
        and maria_repeated == maria != "Maria"
    )
    assert (
        quenzel_upper == quenzel.upper()
        and quenzel.istitle()
        and quenzel not in (odrik, "Quenzel")
    )
    assert second[0].endswith("a") and second[1:] == [quenzel, card.replace("-", "")]
    assert luhn_remainder(second[2]) == 0
    assert re.fullmatch(
        r"[А-Я][а-я]+ ([А-Я][а-я]+)ов и [А-Я][а-я]+ \1ова", result[2].text
    )
    assert [GENDER_BY_GIVEN_NAME[name.lower()] for name in russian[::2]] == [
        MALE,
        FEMALE,
    ]
    assert (
        emails[0].lower() == emails[1] != emails[2] and emails[1][2:] == emails[2][2:]
    )


def test_resolves_collisions_in_dense_value_space(spark, as_if_large):
    addresses = [
        f"{a}.{b}.{c}.7"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    rows = [(n, f"{address} and {addresses[0]}") for n, address in enumerate(addresses)]
    result = pseudonymize_pii(documents(spark, rows), KEY).sort("doc_id").collect()
    row_surrogates, shared_surrogates = zip(*map(surrogates, result))
    assert len(
        {propose_surrogate(KEY, "ipv4", address) for address in addresses}
    ) < len(addresses)
    assert len(set(row_surrogates)) == len(addresses) and not set(row_surrogates) & set(
        addresses
    )
    assert set(shared_surrogates) == {row_surrogates[0]}

    used, assigned, attempt = set(addresses), {}, 0
    while pending := sorted(set(addresses) - set(assigned)):
        for address in pending:
            if (
                candidate := propose_surrogate(KEY, "ipv4", address, attempt)
            ) not in used:
                used.add(assigned.setdefault(address, candidate))
        attempt += 1
    assert list(row_surrogates) == [assigned[address] for address in addresses]


@pytest.mark.parametrize(
    "text", ["123-45-6789", "415.555.0134", "4111111111111111", "1.2.3.4"]
)
def test_collision_retries_preserve_format(text):
    (mention,) = find_mentions(text)
    for attempt in range(replacing.MAX_ATTEMPTS):
        surrogate = render_surrogate(
            propose_surrogate(KEY, mention.kind, mention.value, attempt),
            mention.kind,
            text,
        )
        assert [detected[:3] for detected in find_mentions(surrogate)] == [
            (0, len(surrogate), mention.kind)
        ]


def test_raises_when_collision_retries_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(replacing, "MAX_ATTEMPTS", 1)
    text = f"1.2.3.4 and {propose_surrogate(KEY, 'ipv4', '1.2.3.4')}"
    with pytest.raises(ValueError, match="no room .* ipv4"):
        pseudonymize_pii(documents(spark, [(1, text)]), KEY)


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("My name is Kevin Brown.", ["kevin", "brown"]),
        ("Then Kevin Brown said so. The Senate said no.", ["kevin", "brown"]),
        ("Ask JOHN SMITH about it", ["john", "smith"]),
        ("Smith, John (1999)", ["smith", "john"]),
        ("Thanks, John. In Paris, John sees New York.", []),
    ],
)
def test_detects_unlisted_and_unusually_formatted_names_from_context(text, parts):
    assert [mention.value for mention in find_mentions(text)] == parts


def test_person_surrogate_is_consistent_across_corpus(spark, as_if_large):
    templates = [
        "Ms. {} {}",
        "Dr. {} {}",
        "I met {} {}.",
        "{1}, {0}; ask {0}",
        "{} T. {}",
    ]
    rows = [
        (n, template.format("Zelda", "Quill")) for n, template in enumerate(templates)
    ]
    rows += [(5, "ZELDA QUILL"), (6, "A Quill Pen")]
    result = pseudonymize_pii(documents(spark, rows), KEY).sort("doc_id").collect()
    name = surrogates(result[0])
    assert name[0].endswith("a") and not {"Zelda", "Quill"} & set(name)
    expected = [
        *(template.format(*name) for template in templates),
        " ".join(name).upper(),
        "A Quill Pen",
    ]
    assert [row.text for row in result] == expected


def test_handles_edge_case_rows(spark):
    long_prefix = "filler words 1 " * 100_000
    rows = [
        *EDGE_CASE_ROWS,
        (None, "a@b.example"),
        (1, "a@b.example"),
        (1, "a@b.example"),
        (2, long_prefix + "a@b.example"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = pseudonymize_pii(docs.withColumn("input", docs.text), KEY).collect()

    assert sum(
        row.text == row.input and row.replacements == [] for row in result
    ) == len(EDGE_CASE_ROWS)
    assert (
        len({row.text.removeprefix(long_prefix) for row in result if row.replacements})
        == 1
    )
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    assert pseudonymize_pii(documents(spark, []), KEY).collect() == []


def test_job_replaces_contact_data_in_sample_corpus(spark, medium_release):
    docs = spark.read.parquet(f"{medium_release}/documents.parquet")
    originals = dict(docs.select("doc_id", "text").collect())
    pii_pattern = r"[\w.]+@[\w.]+\w|\d{3}\) \d{3}-\d{4}|\d{16}|(?:\d+\.){3}\d+|[0-9a-f]{18,}|AKIA\w+"
    for row in jobs.documents_with_surrogates(spark, medium_release).collect():
        values = re.findall(pii_pattern, originals[row.doc_id], re.IGNORECASE)
        if all(
            len(value) == 16 and value.isdigit() and luhn_remainder(value)
            for value in values
        ):
            assert row.text == originals[row.doc_id]
        else:
            assert not any(value in row.text for value in values)

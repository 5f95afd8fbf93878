"""Generate a synthetic release of edge-case rows.

It contains nulls in every optional column, NaN and infinities, minimum and maximum 64-bit IDs,
dangling foreign keys, duplicate rows, unusual text and deliberately malformed lines. Each
foreign key is skewed so that one value accounts for about a third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from linked_facets.catalog import COLLECTIONS, SOURCE_TABLES
from linked_facets.schema import CollectionSpec, Field, FieldType
from tests.support import write_release

EXTREME_IDS = [0, -7, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
IDS = {
    "activity_id": EXTREME_IDS + list(range(1, 6000)),
    "assay_id": EXTREME_IDS + list(range(1, 120)),
    "molregno": EXTREME_IDS + list(range(1, 90)),
    "doc_id": EXTREME_IDS + list(range(1, 130)),
    "tid": EXTREME_IDS + list(range(1, 30)),
    "component_id": EXTREME_IDS + list(range(1, 25)),
    "src_id": [1, 2, 3, 4, 5, 6, 7, 101],
}
CODE_LISTS = [
    *(
        (n, "source", f"S{n}", [None, "a|b", "printed", "Printed"][n % 4])
        for n in range(1, 8)
    ),
    (101, "assay_type", "B", "Binding test"),
    (102, "assay_type", "F", None),
    (103, "assay_type", "U", "Unsorted"),
    (201, "relationship_type", "D", "Direct"),
    (202, "relationship_type", "U", None),
]
PHRASES = [
    *"selective inhibitor protease agonist antagonist potent oral receptor activity".split(),
    *"KINASE kinasé kinase's Kinase’S kinases the of IT'S thé not".split(),
    *"Straße œdema Łódź β-blocker άλφα 3.5 1,000 Fig.2 a:b ___ _x_ 5-HT2A <b>x</b> a|b 𝛼x".split(),
    *[
        "inhibition of kinase",
        "Inhibition\nby\N{NO-BREAK SPACE}kinase",
        "inhibition kinase",
    ],
    *[
        "Not Active",
        "INACTIVE",
        "not  active",
        "class of 2",
        "class 2",
        "😀",
        'a\\"b',
        "\r\n",
    ],
    *["Selective protease's", "\N{LINE SEPARATOR}"],
]
NAMES = [
    *[
        "kinase",
        "The Kinase",
        "class 2",
        "class of 2",
        "oral receptor",
        "the of",
        "a|b",
        "x, y",
    ],
    *[
        "",
        " ",
        "unnamed",
        "Unnamed ",
        "ÉTHER",
        "éther",
        "ether",
        "ﬀ",
        "😀",
        "a b/c+d&β~*",
    ],
    *(f"name {n}" for n in range(60)),
]
DISEASES = ["velmoric fever", "drusal carcinoma", "tavéric disorder, chronic"]
KEYWORDS = {
    "standard_relation": ["=", "=", "=", ">", ""],
    "standard_units": ["nM", "nM", "nM", "nm", "uM", ""],
    "standard_type": ["IC50", "IC50", "ic50", "Ki", "", "rare 1", "rare 2"],
    "assay_type": ["B", "B", "F", "U", "b", "B ", "D"],
    "relationship_type": ["D", "D", "D", "U", "B"],
    "assay_organism": ["Murella parva", "murella parva", "Other", ""],
    "assay_tissue": ["Liver", "liver", "Brain"],
    "organism": ["Hominella ficta"] * 6 + ["Hominella ficta ", *NAMES[:4]],
    "molecule_type": ["Small molecule", "Antibody", "antibody", "Unknown"],
    "efo_term": DISEASES * 4 + NAMES[:25],
    "target_type": [
        "SINGLE PROTEIN",
        "SINGLE PROTEIN",
        "single protein",
        "CELL-LINE",
        "",
    ],
    "doc_type": ["PUBLICATION", "PUBLICATION", "PATENT"],
    "journal": ["A", "a", "", "B"],
}
NUMBERS = {
    "therapeutic_flag": [0, 1, 1],
    "max_phase_for_ind": [-1, 0, 1, 2, 3, 4, 4, 5],
    "confidence_score": list(range(10)),
}
YEARS = [-5, 0, 999, 1000, 1582, 9999, 10000, 2**40, *range(2000, 2023)]
DOUBLES = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    1.0,
    100.0,
    1000.0,
    1e-30,
    1e30,
    1 / 3,
]
MISTYPED_VALUES = [
    "n/a",
    "",
    " 7",
    "7\n",
    "1.0",
    3.0,
    1e22,
    10**20,
    True,
    "true",
    2,
    [],
    [[1]],
    {"a": 1},
]
UNDECLARED_FIELDS = {
    "count": [1, 10**25, None, [2]],
    "ratio": [1, 2.0],
    "flag": [True, [False, None]],
    "xref": [{"a": 1}, [{}]],
    "mixed": [1, "1"],
    "nested": [[[1]]],
    "blank": [None, [], [None]],
    "Title": ["x"],
}


def write_edge_case_release(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def make_row(table: str) -> dict:
        return {field.name: _value(rng, field) for field in SOURCE_TABLES[table]}

    def make_keyed_rows(table: str, fraction: float = 1.0) -> list[dict]:
        key = SOURCE_TABLES[table][0].name
        return [
            make_row(table) | {key: value}
            for value in IDS[key]
            if rng.random() < fraction
        ]

    def make_rows_with_duplicates(table: str, n: int) -> list[dict]:
        rows = [make_row(table) for _ in range(n)]
        return rows + rng.choices(rows, k=n // 5)

    bridge_keys = {
        (rng.choice([*IDS["tid"], 999]), _random_foreign_key(rng, "component_id"))
        for _ in range(35)
    }
    lines = [
        _random_staged_line(rng, line_no)
        for line_no in rng.sample(range(-50, 10**6), 2600)
    ]
    return write_release(
        folder,
        staged_lines=lines + rng.choices(lines, k=200) + [lines[0]] * 300,
        activities=make_keyed_rows("activities"),
        assays=make_keyed_rows("assays"),
        code_lists=[
            dict(zip(["code_id", "code_set", "code", "description"], code))
            for code in CODE_LISTS
        ],
        molecule_dictionary=make_keyed_rows("molecule_dictionary", 0.95),
        compound_properties=make_keyed_rows("compound_properties", 0.9),
        compound_records=make_rows_with_duplicates("compound_records", 200),
        drug_indication=make_rows_with_duplicates("drug_indication", 200),
        entity_synonyms=make_rows_with_duplicates("entity_synonyms", 120),
        docs=make_keyed_rows("docs"),
        target_dictionary=make_keyed_rows("target_dictionary"),
        target_components=[
            make_row("target_components") | {"tid": tid, "component_id": component_id}
            for tid, component_id in sorted(bridge_keys)
        ],
    )


def _random_foreign_key(rng: random.Random, name: str) -> int:
    return IDS[name][0] if rng.random() < 1 / 3 else rng.choice([*IDS[name], 999_999])


def _value(rng: random.Random, field: Field):
    if rng.random() < 0.08:
        return None
    if field.name in IDS:
        return _random_foreign_key(rng, field.name)
    match field.type:
        case FieldType.LONG:
            return rng.choice(NUMBERS.get(field.name, range(-1, 12)))
        case FieldType.YEAR:
            return rng.choice(YEARS)
        case FieldType.DOUBLE:
            return (
                rng.choice(DOUBLES) if rng.random() < 0.15 else 10 ** rng.uniform(-1, 4)
            )
        case FieldType.BOOLEAN:
            return rng.choice([0, 1, True, False])
        case FieldType.KEYWORD:
            return rng.choice(
                KEYWORDS.get(field.name, [*NAMES, "[3H]", "1.5", "true", "{}"])
            )
        case _:
            return rng.choice([" ", ", ", "-"]).join(
                rng.choices(PHRASES, k=rng.randrange(14))
            )


def _random_document(rng: random.Random, spec: CollectionSpec) -> dict:
    def make_staged_value(field: Field):
        value = _value(rng, field)
        if isinstance(value, float) and not math.isfinite(value):
            return None
        is_number = type(value) in (int, float) and field.type is not FieldType.BOOLEAN
        return str(value) if is_number and rng.random() < 0.1 else value

    document = {}
    for field in rng.sample(spec.fields, len(spec.fields) - rng.randrange(2)):
        is_array = field.is_list and rng.random() < 0.6
        items = [make_staged_value(field) for _ in range(rng.randrange(4))]
        document[field.name] = items if is_array else make_staged_value(field)
    while rng.random() < 0.2:
        mistyped = rng.choice(MISTYPED_VALUES)
        document[rng.choice(spec.names)] = rng.choice([mistyped, mistyped, [mistyped]])
    if rng.random() < 0.3:
        name = rng.choice(list(UNDECLARED_FIELDS))
        document[name] = rng.choice(UNDECLARED_FIELDS[name])
    return document


def _random_staged_line(rng: random.Random, line_no: int) -> dict:
    spec = rng.choices(COLLECTIONS, [6, 1, 2, 1, 1])[0]
    json_options = {
        "ensure_ascii": rng.random() < 0.5,
        "indent": 1 if rng.random() < 0.1 else None,
    }
    text = json.dumps(_random_document(rng, spec), **json_options)
    if rng.random() < 0.08:
        truncated = text[: rng.randrange(len(text))]
        text = rng.choice(
            [truncated, "", "null", "7", f"[{text}]", text + text, text + " x"]
        )
    # This range includes the hour skipped by daylight saving time in some time zones.
    written_at = datetime(2024, 3, 10) + timedelta(minutes=30 * rng.randrange(12))
    return {
        "line_no": line_no,
        "collection": (
            spec.name if rng.random() < 0.97 else rng.choice(["Assays", "", "other"])
        ),
        "written_at": written_at if rng.random() < 0.95 else None,
        "line": text,
    }

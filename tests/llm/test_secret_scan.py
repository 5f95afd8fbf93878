"""Tests for secret detection. All credentials in this file are synthetic."""

import hashlib
import re
import time
from random import Random

import pytest

from linked_facets.llm import jobs
from linked_facets.llm.assignments import ASSIGNMENT_PREFILTER_PATTERN
from linked_facets.llm.secret_scan import (
    _find_sensitive_literals,
    find_secrets,
    sensitivity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan

SECRET = "t7!Kq$zz#19"


def literals(text: str) -> list[tuple[str, str]]:
    spans = sorted(_find_sensitive_literals(text, 0.5), key=lambda span: span[1])
    return [(text[start:end], target) for _, start, end, target, _ in spans]


def find_secrets_by_regex(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches = [
        *(
            (m.start(), 0, m.end(), len(m[2]) >= 6)
            for m in re.finditer(assign_pattern, text, re.A | re.I)
        ),
        *(
            (m.start(), 1, m.end(), len(m[0]) >= 20)
            for m in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *(
            (m.start(), 2, m.end(), len(m[0]) >= 24)
            for m in re.finditer("[0-9a-f]+", text)
        ),
    ]
    kinds = ["assign", "access", "hex"]
    return [
        (kinds[kind], start, end)
        for start, kind, end, is_long in sorted(matches)
        if is_long
    ]


@pytest.mark.parametrize(
    ("text", "target"),
    [
        (f'db_pwd = "{SECRET}"', "db_pwd"),
        (f"self.passphrase: str = '{SECRET}'  # it's fine", "self.passphrase"),
        (f'{{"user": "ann", "clientSecret": "{SECRET}"}}', "clientSecret"),
        (rf'body = "{{\"accessKey\": \"{SECRET}\"}}"', "accessKey"),
        (f"database:\n  pass: {SECRET}\n  port: 5432", "pass"),
        (f"private_key: |\n  {SECRET}\nother: 1", "private_key"),
        (f"export PGPASSWORD={SECRET} && psql", "PGPASSWORD"),
        (f"signingKey := `{SECRET}`", "signingKey"),
        (f"$config = ['auth' => '{SECRET}'];", "auth"),
        (f'os.environ["API_KEY"] = "{SECRET}"', "API_KEY"),
        (f'char pw[] = "{SECRET}";', "pw"),
        (f'connect(host="h", password="{SECRET}")', "password"),
        (f'source.setPassword("{SECRET}");', "Password"),
        (f"define('DB_PASSWORD', '{SECRET}');", "DB_PASSWORD"),
        (f'x = os.getenv("APP_TOKEN", "{SECRET}")', "APP_TOKEN"),
        (f'token = process.env.TOKEN || "{SECRET}"', "token"),
        (f'#define WIFI_PASS "{SECRET}"', "WIFI_PASS"),
        (f"ENV MASTER_KEY {SECRET}", "MASTER_KEY"),
        (f"login --user ann --password {SECRET} --quiet", "password"),
        (f"<user>ann</user><password>{SECRET}</password>", "password"),
        (f'<add key="ApiKey" value="{SECRET}"/>', "ApiKey"),
        (f"- name: DB_PASSWORD\n  value: {SECRET}", "DB_PASSWORD"),
        (f'dsn = "Server=h;Pwd={SECRET};Port=1"', "Pwd"),
        (f"url = 'postgres://ann:{SECRET}@host.example/db'", "password"),
        (f'Isn\'t it odd 😀 that pwd = """{SECRET}""" works?', "pwd"),
        (f'user, password, host = "ann-k9Zq", "{SECRET}", "db-7.x!"', "password"),
        (f'\tpass, user := "{SECRET}", "ann-k9Zq"', "pass"),
        (f'connect(\n    host, pwd = "{SECRET}", user = "ann-k9Zq")', "pwd"),
        (f'var token string = "{SECRET}"', "token"),
        (f'pwd <- "{SECRET}"', "pwd"),
        (f"DB_PASS ?= {SECRET}", "DB_PASS"),
        (f'@token ||= "{SECRET}"', "token"),
        (f'final String apiKey =\n    "{SECRET}";', "apiKey"),
        (f'password = \\\n    "{SECRET}"', "password"),
        (f'let token = Some(String::from("{SECRET}"));', "token"),
        (f'signingKey := []byte("{SECRET}")', "signingKey"),
        (f'secret = base64.b64decode("{SECRET}")', "secret"),
        (f"DB_PASS=${{GIVEN:-{SECRET}}}", "DB_PASS"),
        (f'password: "${{given.value:{SECRET}}}"', "password"),
        (f"CREATE USER 'ann-k9Zq' IDENTIFIED BY '{SECRET}';", "password"),
        (f"ALTER ROLE ann WITH PASSWORD '{SECRET}';", "password"),
        (f'curl -H "Authorization: Bearer {SECRET}" host.example', "Authorization"),
        (f"password:\n  value: {SECRET}\nport:\n  value: k9Zq-77x!", "password"),
        (f'{{"token": {{"type": "static", "value": "{SECRET}"}}}}', "token"),
        (
            f'variable "db_pass" {{\n  type = string\n  default = "{SECRET}"\n}}',
            "db_pass",
        ),
    ],
)
def test_detects_literal_in_each_syntax(text, target):
    assert literals(text) == [(SECRET, target)]
    assert re.search(ASSIGNMENT_PREFILTER_PATTERN, text)


@pytest.mark.parametrize(
    ("text", "pieces"),
    [
        (f'a = "{SECRET}"\nb = a\npassword = b', [SECRET]),
        (
            'a = "k9"\nb = "Zq!"\nc = "other"\npassword = a + b + "77x"',
            ["k9", "Zq!", "77x"],
        ),
        ('a = "k9Zq"\npassword = a+"77x!"', ["k9Zq", "77x!"]),
        ('$a = "k9Zq";\n$password = $a . "77x!";', ["k9Zq", "77x!"]),
        ('a = "k9Zq"\npassword = f"pre-{a}"', ["k9Zq", "pre-"]),
        ('a = "k9Zq"\na += "77x!"\npassword = a', ["k9Zq", "77x!"]),
        (f'a = "old-9Zq!"\na = "{SECRET}"\npassword = a\na = "new-9Zq!"', [SECRET]),
        (f"password=${{db.value}}\ndb.value={SECRET}", [SECRET]),
        (f'self.a = "{SECRET}"\nlogin(password=a)', [SECRET]),
        ("a = b\nb = a\npassword = a", []),
        (f'a, b = "other-7!", "{SECRET}"\npassword = b.encode()', [SECRET]),
        (f'a = "{SECRET}"\npassword = SecretStr(a)', [SECRET]),
        ('a = "k9"\npassword = "".join([a, "Zq!", "77x"])', ["k9", "Zq!", "77x"]),
        ('a = "k9Zq"\npassword = "77x!%s" % a', ["k9Zq", "77x!%s"]),
        ('a = "k9Zq"\npassword = "77x!{}".format(a)', ["k9Zq", "77x!{}"]),
        ('password = is_live ? "k9Zq" : "77x!"', ["k9Zq", "77x!"]),
        ('password = "k9Zq" if is_live else "77x!"', ["k9Zq", "77x!"]),
        ('password = ["k9Zq-1", "changeme",\n  "77x!-2"]', ["k9Zq-1", "77x!-2"]),
    ],
)
def test_propagates_constants_to_assignment_target(text, pieces):
    assert literals(text) == [(piece, "password") for piece in pieces]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{SECRET}"',
        f'greeting, password = "{SECRET}", getpass()',
        'secret:\n  "k9Zq-77x": 1',
        f'password = lookup("{SECRET}")\npassword:\ndefault: {SECRET}',
        f'if password == "{SECRET}": pass',
        'password_file = "/etc/app/pw.txt"\ntoken_url = "https://host.example/oauth2"',
        'password = "changeme"\ntoken = "<your token>"\nsecret = "********"\npwd = "${PWD}"',
        "password = getpass()\ntoken = settings.api_token\nsecret = vault['k9']",
        'tokenizer = "bpe-50k"\nmax_tokens = 4096\npublic_key = "k9Zq77x!k9Zq77x!k9Zq77x!"',
        'The secret: nobody knows. A token: friendship. password = "Please enter it again."',
    ],
)
def test_ignores_non_sensitive_text(text):
    assert literals(text) == []


def test_scores_literal_by_most_sensitive_target():
    assert sensitivity("dbPassword") > sensitivity("HTTP_AUTH") > sensitivity("key") > 0
    assert literals(f'auth = "{SECRET}"\ntoken = auth\npwd = auth') == [
        (SECRET, "token")
    ]


@pytest.mark.parametrize(
    "piece",
    [*r'a= a a=" \" <a> ://a: a. A x=${'.split(), "a = a + a\n", "--a ", " "]
    + [
        "a, ",
        "a, b = c,\n",
        "=str(",
        "=a.a",
        "a=${a:",
        'a=["',
        'a=\n "',
        "a = b ? ",
        '"a", ',
    ],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    text = f'a = "{SECRET}"\n{piece * 50_000}\npassword = "{SECRET}"'
    assert (SECRET, "password") in literals(text)
    assert time.process_time() - start_time < 5


def test_report_matches_regex_reference(spark, tmp_path):
    rng = Random(1)
    fragments = """password PASSWD Secret toKen api_key apikey ſecret to\u212aen = : " ' AKIA ABCD1234
        0123456789ab cdef 😀 é x - . ;""".split() + [
        " ",
        " ",
        "\n",
        " = ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(600)
    ]
    rows += [
        (600, f"{random_text(rng, 100_000)} AKIA{'Z' * 16} token:{'f' * 24}"),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(text: str | None) -> tuple:
        spans = find_secrets_by_regex(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    def drop_literal_spans(spans: str) -> str:
        return ",".join(
            span for span in spans.split(",") if not span.startswith("literal")
        )

    report = jobs.secret_report(spark, str(tmp_path)).collect()
    actual = [(*row[:5], drop_literal_spans(row.spans)) for row in report]
    assert sorted(actual, key=repr) == sorted(
        ((n, *build_expected_row(t)) for n, t in rows), key=repr
    )
    assert all(any(row[column] for row in report) for column in (1, 2, 3, "n_literal"))


def test_report_assignment_span_starts_at_keyword(spark, tmp_path):
    docs = documents(spark, [(1, f"😀 token = '{'f' * 24}' password = short")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (report,) = jobs.secret_report(spark, str(tmp_path)).collect()
    assert report.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert find_secrets(docs).first().secrets[0][:3] == ("assign", 11, 35)


def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(None, f"😀 pw='{SECRET}'")] * 2])
    )
    result = find_secrets(docs).collect()
    assert_clashing_columns_kept(result)
    assert len(result) == len(EDGE_CASE_ROWS) + 2
    assert [span[:4] for row in result for span in row.secrets] == [
        ("literal", 6, 17, "pw")
    ] * 2
    assert not any(row.secrets for row in find_secrets(docs, threshold=0.99).collect())
    assert find_secrets(docs.limit(0)).collect() == []


def test_plan_has_no_shuffle(spark, small_release):
    docs = spark.read.parquet(f"{small_release}/documents.parquet")
    assert "Exchange" not in physical_plan(find_secrets(docs))

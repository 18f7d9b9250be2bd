"""Tests for secret scanning and redaction. All credentials are fake test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.assignments import name_literal_pairs
from tallyhouse.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRules,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, fetch_duckdb_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Maps each snippet to the (name, value) pairs that only the lexer detects.
LEXER_CASES = {
    'x = "m4de-Up!"\ny = x\ndb_password = y': [("db_password", "m4de-Up!")],
    'x = "m4de-Up!"\nx = "n3w-Val!"\npwd = x': [("pwd", "n3w-Val!")],
    'x = "m4de-Up!"\nx = ask()\npwd = x': [],
    'head = "Zq9"; apiKey = head + "7Lm" + "Xw2"': [
        ("apiKey", v) for v in ("Zq9", "7Lm", "Xw2")
    ],
    'k = "Zq9x"\nk += "7Lmw"\nlogin(pwd=k)': [("pwd", "Zq9x"), ("pwd", "7Lmw")],
    'pwd = other = "m4de-Up!"': [("pwd", "m4de-Up!")],
    'self.k = "m4de-Up!"\nthis.clientSecret = k;': [("clientSecret", "m4de-Up!")],
    'passphrase: str = "made up horse staple"': [
        ("passphrase", "made up horse staple")
    ],
    "env['DB_PASS'] = 'it\\'s M4de'": [("DB_PASS", "it\\'s M4de")],
    '{"user": "Ann-1234", "privateKey": "m4de-Up!"}': [("privateKey", "m4de-Up!")],
    "db:\n  pwd: ${base}\nbase: m4de-Up!": [("pwd", "m4de-Up!")],
    'T=m4de-Up!\nexport AUTHORIZATION="Bearer $T"': [("AUTHORIZATION", "m4de-Up!")],
    't = "m4de-Up!"\nauth = f"Bearer {t}"': [("auth", "m4de-Up!")],
    'pwd := `m4de-Up!`; ["pass" => "n3w-Val!"]': [
        ("pwd", "m4de-Up!"),
        ("pass", "n3w-Val!"),
    ],
    '#define AP_PASS "m4de-Up!"\nENV PW n3w-Val!': [
        ("AP_PASS", "m4de-Up!"),
        ("PW", "n3w-Val!"),
    ],
    "<password>m4de-Up!</password>": [("password", "m4de-Up!")],
    'dsn = "Server=db1;Pwd=m4de-Up!;Uid=ann"': [("Pwd", "m4de-Up!")],
    'pwd = os.getenv("DB_PWD_1", "m4de-Up!")': [("pwd", "m4de-Up!")],
    'pwd = env["DB_PWD_1"] || "m4de-Up!"': [("pwd", "m4de-Up!")],
    'signing_key = """M4de\nup"""': [("signing_key", "M4de\nup")],
    'a = "${b}"\nb = "m4de-Up!${a}"\npwd = a': [("pwd", "m4de-Up!")],
    '\U0001f600 é token = "ab#Cd3fgh"': [("token", "ab#Cd3fgh")],
    'b = "0ld-Val!"\npwd = b = "m4de-Up!"': [("pwd", "m4de-Up!")],
    'pwd, user = "m4de-Up!", "Ann-1234"': [("pwd", "m4de-Up!")],
    'user, pwd := "Ann-1234", "m4de-Up!"': [("pwd", "m4de-Up!")],
    'a, b = "m4de-Up!", "n3w-Val!"\na, b = b, a\npwd = b': [("pwd", "m4de-Up!")],
    'login(\n  user, pwd = "m4de-Up!")': [("pwd", "m4de-Up!")],
    "env:\n- name: DB_PASS\n  value: m4de-Up!": [("DB_PASS", "m4de-Up!")],
    '[{"Name":"DB_PASS","Value":"m4de-Up!"}]': [("DB_PASS", "m4de-Up!")],
    '<add key="Db:Pwd" value="m4de-Up!"/>': [("Db:Pwd", "m4de-Up!")],
    "<name>fs.secret.key</name>\n<value>m4de-Up!</value>": [
        ("fs.secret.key", "m4de-Up!")
    ],
    "define('DB_PASSWORD', 'm4de-Up!');": [("DB_PASSWORD", "m4de-Up!")],
    'k = "m4de-Up!"; props.put("db.pwd", k);': [("db.pwd", "m4de-Up!")],
    'x = os.getenv("DB_PASS", "m4de-Up!")': [("DB_PASS", "m4de-Up!")],
    'pwd = os.getenv("SETTING", "m4de-Up!")': [("pwd", "m4de-Up!")],
    'db.setPassword("m4de-Up!")': [("Password", "m4de-Up!")],
    'client = builder.withApiKey("m4de-Up77")': [("ApiKey", "m4de-Up77")],
    "signing_key: |\n  M4de\n  up/x\nuser: ann": [("signing_key", "M4de\n  up/x")],
    "app.yaml: |\n  a: 1\n  pwd: >-\n    m4de-Up!\n  b: 2": [("pwd", "m4de-Up!")],
    "base: &shared m4de-Up!\npwd: *shared": [("pwd", "m4de-Up!")],
    "url=db://ann:m4de-Up!@host/shop": [("password", "m4de-Up!")],
    'k = "m4de-Up!"\nurl = f"db://ann:{k}@host"': [("password", "m4de-Up!")],
    "login --user Ann-1234 --pass m4de-Up!": [("pass", "m4de-Up!")],
    "CREATE USER ann PASSWORD 'm4de-Up!';": [("PASSWORD", "m4de-Up!")],
    'char pw[16] = "m4de-Up!";': [("pw", "m4de-Up!")],
    'var pwd string = "m4de-Up!"': [("pwd", "m4de-Up!")],
    'pwd <- "m4de-Up!"': [("pwd", "m4de-Up!")],
}
NON_SECRET_TEXTS = [
    'fields = ("password", "Given-name1"); print("token", "Say 1 Word!")',
    "- name: DB_PASS\n  valueFrom: vault-Entry1\n- name: DB_USER\n  value: Ann-1234",
    "db://ann:password@host, db://ann:${PW}@host and http://host:8080/a@b",
    "login --pass --Verbose-2; db.setPassword(ask()); db.setTitle('m4de-Up!')",
    'greeting = "m4de-Up!"',
    'password_prompt = "Say 1 Word!"; token_url = "x-Y-123456"; monkey = "m4de-Up!"',
    'pwd = os.environ["DB_PWD_1"]; pwd = read_line(); pwd = user_input',
    'pwd = "<your password>"; pwd = "********"; pwd = "{{ vault.pwd }}"; pwd = "ChangeMe1"',
    'pwd = ""; pwd = "a1B"; key = "name"; credentials = "/etc/app/login.json"',
    'if pwd == "m4de-Up!": pass',
    "The key: patience. They didn't pass: everybody knew.",
]


def find_reference_matches(text, group=2):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    candidates = [
        *((*m.span(group), "assign", 6) for m in assignments if len(m[2]) >= 6),
        *((*m.span(), "access", 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((*m.span(), "hex", 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    matches = [
        (kind, start, stop)
        for start, stop, kind, min_length in candidates
        if stop - start >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def scan_texts(texts, rules=DEFAULT_RULES):
    rows = scan_secrets(documents(list(enumerate(texts))), rules).collect()
    return {row.text: row.secrets for row in rows}


def test_detects_literals_that_propagate_to_sensitive_names():
    actual = {
        text: [(s.name, text[s.start : s.stop]) for s in secrets if s.kind == "literal"]
        for text, secrets in scan_texts(LEXER_CASES).items()
    }
    assert actual == LEXER_CASES


def test_ignores_non_secret_assignments_and_prose():
    texts = [
        *NON_SECRET_TEXTS,
        *(
            text
            for _, text in make_edge_case_docs()
            if not find_reference_matches(text or "")
        ),
    ]
    assert scan_texts(texts) == dict.fromkeys(texts, [])


def test_pattern_findings_match_regex_reference_regardless_of_lexer_findings():
    rng = random.Random(0)
    fragments = [
        *"=:\"' \né\U0001f600",
        "ToKen",
        "toKen",
        "api_key",
        "secret=",
        "AKIA",
        "AB12" * 2,
    ]
    texts = [
        "".join(rng.choices([*fragments, "c0ffee" * 2], k=30)) for _ in range(3000)
    ]
    secrets_by_text = scan_texts(texts)
    for text, secrets in secrets_by_text.items():
        assert [
            s[:3] for s in secrets if s.kind != "literal"
        ] == find_reference_matches(text)
    assert {s.kind for secrets in secrets_by_text.values() for s in secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_sensitive_names_and_threshold_are_configurable():
    text = 'door_code = "m4de-Up!"; pwd = "n3w-Val!"'
    [secret] = scan_texts([text], SecretRules({"door code": 0.4}, min_score=0.3))[text]
    assert secret.name == "door_code" and secret.score == pytest.approx(0.4 * 0.95)


def test_edge_case_rows_are_scanned_and_redacted_independently():
    secret_text = f'token = "{"ab12" * 6}!" and pwd=m4de-Up!'
    long_text = generate_text(1, 300_000)
    redacted_text = 'token = "<SECRET>" and pwd=<SECRET>'
    rows = [
        (None, secret_text),
        (1, secret_text),
        (1, secret_text),
        (2, None),
        (3, ""),
        (4, f"{long_text} {secret_text}"),
    ]
    docs = documents(rows).withColumn("secrets", F.lit(0))
    counts = scan_secrets(docs).select("doc_id", F.size("secrets"))
    assert to_multiset(counts) == to_multiset(
        [(None, 4), (1, 4), (1, 4), (2, 0), (3, 0), (4, 4)]
    )
    redacted = redact_secrets(docs)
    assert to_multiset(redacted, "doc_id", "text") == to_multiset(
        [
            (None, redacted_text),
            (1, redacted_text),
            (1, redacted_text),
            (2, None),
            (3, ""),
            (4, f"{long_text} {redacted_text}"),
        ]
    )
    assert redacted.columns == docs.columns
    assert_extra_columns_preserved(redacted)
    assert scan_secrets(redacted).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows():
    assert (
        scan_secrets(documents([])).collect()
        == redact_secrets(documents([])).collect()
        == []
    )


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "a=",
            "a = ",
            'a="',
            "a=b(",
            "a",
            "a = a + a\n",
            '"a=b"+',
            " ",
            "<a>",
            "a=${",
            "a,",
        ),
        *(
            "a, b = 1, 2\n",
            " a: |\n",
            "key::",
            "a=setB(",
            'a=get("b",',
            "://a:",
            "a: &b ",
            "\n",
        ),
    ],
)
def test_pathological_texts_take_linear_time(unit):
    text = f'{unit * 50_000}(\npwd = "m4de-Up!"'
    assert [
        target.name for target, *_ in name_literal_pairs(text, DEFAULT_RULES.weigh)
    ] == ["pwd"]


def test_constant_propagates_through_long_assignment_chain():
    chain = "".join(f"v{n + 1} = v{n}\n" for n in range(20_000))
    [(_, _, literal)] = name_literal_pairs(
        f'v0 = "m4de"\n{chain}pwd = v20000', DEFAULT_RULES.weigh
    )
    assert literal == (6, 10, True)


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    nested = f'é Token = "{"ab12" * 6}"'
    overlapping = f"pwd=m4de-Up! {'0' * 23}api_key:m4deUp"
    texts = [nested, overlapping, "token=m4de", None]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = ["assign:2:35,hex:11:35", "hex:13:37,assign:36:50", "", ""]
    spans = [base_spans[0], f"literal:4:12,{base_spans[1]}", "", ""]
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in base_spans
    ]
    report = queries.secret_spans(spark, str(tmp_path))
    assert to_multiset(
        report, "doc_id", "n_assign", "base_sha256", "spans"
    ) == to_multiset(zip(range(4), [1, 1, 0, 0], digests, spans, strict=True))


def test_report_matches_regex_reference_on_sample_corpus(spark, sample):
    expected = []
    for doc_id, text in fetch_duckdb_rows("SELECT doc_id, text FROM documents", sample):
        spans = find_reference_matches(text or "", group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert to_multiset(queries.secret_spans(spark, sample)) == to_multiset(expected)

"""Tests for secret detection and redaction. All passwords, keys and tokens in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from lateline.llm import queries
from lateline.llm.secret_scan import PATTERNS, find_secrets, redact_secrets, scan_text
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def find_assigned_secrets(text):
    return [
        (finding.kind, text[finding.start : finding.end], finding.name)
        for finding in scan_text(text)
        if finding.kind not in PATTERNS
    ]


@pytest.mark.parametrize(
    ("text", "value", "name"),
    [
        ('db_password = "p@ss w0rd!"', "p@ss w0rd!", "db_password"),
        ('{"clientSecret": "k9#Lm2$q"}', "k9#Lm2$q", "clientSecret"),
        ("mail:\n  pwd: Zx81!qq7  # comment", "Zx81!qq7", "pwd"),
        ("export PGPASSWORD=tr0ub4dor", "tr0ub4dor", "PGPASSWORD"),
        ("Server=db;Pwd=8fj!2kLq;Port=1", "8fj!2kLq", "Pwd"),
        ("settings['signing_key'] = b'q8\\'Zr!v2'", "q8\\'Zr!v2", "signing_key"),
        ('const apiKey: string = "n0t~re4l"', "n0t~re4l", "apiKey"),
        (
            "passphrase := `line one 1\nline two 2`",
            "line one 1\nline two 2",
            "passphrase",
        ),
        ("<password>Gh7%kk29</password>", "Gh7%kk29", "password"),
        ("run --token=ab12!CD34", "ab12!CD34", "token"),
    ],
)
def test_detects_literal_assigned_to_sensitive_name(text, value, name):
    assert find_assigned_secrets(text) == [("literal", value, name)]


@pytest.mark.parametrize(
    ("text", "values"),
    [
        ('a = "Zq8!mR2x"\nb = a\npassword = b', ["Zq8!mR2x"]),
        ('head = "Zq8!"; tail = "mR2x"; secret = head + tail', ["Zq8!", "mR2x"]),
        ('part = "Zq8!"\npart += "mR2x"\nlogin(password=part)', ["Zq8!", "mR2x"]),
        ('X=Zq8!mR2x\nTOKEN="${X}"', ["Zq8!mR2x"]),
        ("x = 'Zq8!mR2x'\ntoken = f'{x}'", ["Zq8!mR2x"]),
        ('x = "old!V4lue"\nx = "new!V4lue"\ntoken = x', ["new!V4lue"]),
    ],
)
def test_propagates_constants_to_sensitive_name(text, values):
    assert [(kind, value) for kind, value, _ in find_assigned_secrets(text)] == [
        ("propagated", value) for value in values
    ]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Zq8!mR2x"',
        'password_field = "Zq8!mR2x"',
        'tokenizer = "bpe-49k.json"',
        'password == "Zq8!mR2x"',
        "password = os.environ['DB_PASSWORD']",
        "password = read_password2()",
        'password = "${DB_PASSWORD}"',
        'password = "<fill in 123>"',
        'password = "********"',
        "The secret: everybody knows.",
        'x = "Zq8!mR2x"\nx = fetch()\ntoken = x',
        'key = "route_id"',
    ],
)
def test_ignores_non_sensitive_names_lookups_placeholders_and_prose(text):
    assert find_assigned_secrets(text) == []


def test_scans_adversarial_input_in_linear_time():
    exponential_concat = 'a = "x1!y"\n' + "a = a + a\n" * 3000 + "token = a"
    texts = [
        exponential_concat,
        *(
            "token " + fragment * 40_000
            for fragment in ("a=", 'a="', "a-", "-", "a: ", "a:", "<a>", "a=b + ")
        ),
    ]
    start_time = time.process_time()
    assert [len(find_assigned_secrets(text)) for text in texts] == [1] + [0] * 8
    assert time.process_time() - start_time < 20


def test_pattern_counts_and_digest_match_regex_reference(spark, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "toKen",
        "AKIA",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "é\U0001f68c",
        "\n",
    ]
    fragments += ["0123abcd", "ABCDEFG", "secret=", "/x."] * 2
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices(fragments, k=80)) for _ in range(400))]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def make_expected_row(doc_id, text):
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(pattern_index == i for _, pattern_index, _ in matches) for i in range(3)
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(span for *_, span in matches).encode()).hexdigest(),
        )

    expected = [make_expected_row(*row) for row in enumerate(texts)]
    assert all(any(row[count_index] for row in expected) for count_index in (1, 2, 3))
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)).drop("spans", "secrets"), expected
    )


def test_edge_case_rows_are_fully_scanned_and_redacted_in_place(spark):
    long_text = random_text(100_000, 1)
    secret_suffix = ' é token = "0123456789abcdef01" end'
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (None, "pwd=Zq8!mR2x"),
                (1, None),
                (2, ""),
                *[(3, long_text + secret_suffix)] * 2,
            ],
        )
    )
    kinds = [
        [secret["kind"] for secret in secrets]
        for secrets in collect_by_doc_id(find_secrets(docs_df), "secrets")
    ]
    assert kinds == [["literal"], [], [], *[["assign", "hex", "literal"]] * 2]
    redacted_df = redact_secrets(docs_df)
    assert collect_by_doc_id(redacted_df, "text") == [
        "pwd=[SECRET]",
        None,
        "",
        *[long_text + ' é [SECRET]" end'] * 2,
    ]
    assert collect_by_doc_id(redacted_df, "score") == ["theirs"] * 5
    assert collect_by_doc_id(find_secrets(redacted_df), "secrets") == [[]] * 5

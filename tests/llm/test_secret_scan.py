"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grainline.llm import queries
from grainline.llm.kernels.assignments import find_sensitive_literals
from grainline.llm.secret_scan import (
    LITERAL_KIND,
    find_secrets,
    mask_secrets,
    scan_text,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_docs_df,
    read_table_rows,
)


def find_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(matches, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ('db_password = "made-up-41!"', ["made-up-41!"]),
        ("const apiKey: string = 'made-up-41!';", ["made-up-41!"]),
        ('{"user": "someone-41", "client_secret": "made-up-41!"}', ["made-up-41!"]),
        ("service:\n  auth-token: madeUp41xyz\n  port: 8080123456789", ["madeUp41xyz"]),
        ("run --db-pass=madeUp41xyz --host=node41.invalid", ["madeUp41xyz"]),
        ("<user>someone-41</user><password>made-up-41!</password>", ["made-up-41!"]),
        ('settings[\'pwd\'] => "made\\"up-41!"', ['made\\"up-41!']),
        ('link = "Server=node41;Pwd=madeUp41xyz;Port=1"', ["madeUp41xyz"]),
        ("note: passwd = madeUp41xyz", ["madeUp41xyz"]),
        ("url = https://node.invalid/?user=me&token=madeUp41xyz", ["madeUp41xyz"]),
        ('PRIVATE_KEY = """made-up\n41!"""', ["made-up\n41!"]),
        (
            'a = "made"\nb = "-up-41"\nunused = "other-41-xyz"\nc = a + b\ntoken := c + "!"',
            ["made", "-up-41", "!"],
        ),
        ('HALF=madeUp41\nexport SECRET="${HALF}-xyz"', ["madeUp41", "-xyz"]),
        ('half = "madeUp41"; auth = f"Bearer {half}"', ["madeUp41", "Bearer "]),
        ('a = "made-up-41!"\na = load()\npassword = a', []),
        ('password = os.environ["SOME_NAME_41"]\ntoken = fetch("made-up-41!")', []),
        (
            'password_file = "/made/up/41.txt"\nmax_tokens = 12345678901234\npublic_key = "made-up-41!"',
            [],
        ),
        (
            'password = "changeme"\nsecret = "${UNSET_41}"\ntoken = "<your token>"\npwd = ""',
            [],
        ),
        ('if password == "made-up-41!": pass', []),
        ('The secret: nobody knows. password = "must not be empty"', []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, literals):
    assert [
        text[start:end] for start, end, *_ in find_sensitive_literals(text, 0.5)
    ] == literals


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        'a = a + a + "x1"\n',
        "<a>",
        "a: b ",
        "a=```",
        "token ",
        "a=b1=",
        "a=${",
    ],
)
def test_detects_secret_at_end_of_long_repetitive_text(unit):
    text = unit * 20_000 + '\n;\npassword = "made-up-41!"'
    assert scan_text(text, 0.5)[-1][:3] == (LITERAL_KIND, len(text) - 12, len(text) - 1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*" :=\"'\né+", "ToKen", "toKen", "api_key", "AKIA", "0123abcd", "MADEUP00"]
        )
    )
)
def test_fixed_pattern_findings_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        secret[:3] for secret in scan_text(text, 0.5) if secret[0] != LITERAL_KIND
    ] == find_pattern_matches(text)


def test_query_returns_spans_and_their_digest(spark, medium_tables):
    texts_by_id = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(medium_tables, "documents")
    }
    rows = queries.document_secrets(spark, medium_tables).collect()
    assert len(rows) == len(texts_by_id) and any(row.n_literal for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in find_pattern_matches(texts_by_id[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))


def test_detection_and_masking_handle_edge_cases(spark):
    text = '🙂 token = "0123456789abcdef00" and pwd="made-up-41!".'
    docs = create_docs_df(
        spark, [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
    ).withColumn("secrets", F.lit(1))
    findings = [
        [(secret.kind, secret.start) for secret in row.secrets]
        for row in collect_sorted_by_id(find_secrets(docs))
    ]
    assert findings == [
        [("assign", 2), ("hex", 11), (LITERAL_KIND, 11), (LITERAL_KIND, 40)]
    ] * 2 + [[]] * len(EDGE_CASE_TEXTS)
    assert [row.text for row in collect_sorted_by_id(mask_secrets(docs))] == [
        '🙂 [SECRET]" and pwd="[SECRET]".'
    ] * 2 + EDGE_CASE_TEXTS
    assert find_secrets(documents(spark, [])).count() == 0

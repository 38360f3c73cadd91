"""Test secret scanning against a brute-force reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from surveystar.llm.credentials import is_strong, redact_secrets, scan_secrets
from surveystar.llm.queries import secret_spans
from tests.helpers import assert_same_rows, executed_plan, frame, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents

ACCESS_ID = "AKIA" + "MADEUP00" * 2
SECRET_KEY = "Made/Up+Key0" * 3 + "Zz9Q"
DIGEST = "0123456789abcdef" * 2

STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def strong_spans(text):
    matches = (
        (match.start(1), rank, kind, match.end(1))
        for rank, (kind, pattern, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_strong_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "=",
        "=",
        ": ",
        " ",
        "'",
        '"',
        "\n",
        "😀é",
        "abc",
        "AKIA",
    ]
    fragments += [ACCESS_ID, ACCESS_ID[:19], DIGEST[:23], DIGEST[:24]]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1_500)),
    ]
    rows += [(50, "token=token = abcdefgh"), (51, f"é token: {DIGEST} " * 1_500)]

    strong_df = scan_secrets(documents(spark, rows)).select(
        "doc_id", F.filter("secrets", is_strong)
    )
    actual = [
        (doc_id, [tuple(span.values())[:3] for span in spans])
        for doc_id, spans in as_tuples(strong_df)
    ]
    assert_same_rows(
        actual, [(doc_id, strong_spans(text or "")) for doc_id, text in rows]
    )


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = [
        (None, (0, 0, 0), "", ""),
        ("token=short", (0, 0, 0), "", ""),
        (f'😀 Token = "{DIGEST}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        (f"secret:{ACCESS_ID}", (1, 1, 0), "assign:0:27,access:7:27", ""),
        (f"{DIGEST}api_key=madeup", (1, 0, 1), "hex:0:33,assign:32:46", ""),
        (
            "passwd=madeup user=sam",
            (1, 0, 0),
            "assign:0:13",
            ",password:7:13,user:19:22",
        ),
    ]
    documents(spark, enumerate(case[0] for case in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(strong.encode()).hexdigest(), strong + weak)
        for doc_id, (_, counts, strong, weak) in enumerate(cases)
    ]
    assert_same_rows(secret_spans(spark, str(tmp_path)), expected)


URL_CASES = {
    f"the checksum is {SECRET_KEY}": [],
    "user: alice, see https://db.example.org/help": [],
    f"https://cdn.example.org/{SECRET_KEY}": [],
    f"😀 {ACCESS_ID}\n{SECRET_KEY}": [("access", ACCESS_ID), ("key", SECRET_KEY)],
    f"{SECRET_KEY} then {ACCESS_ID}": [("key", SECRET_KEY), ("access", ACCESS_ID)],
    f"{ACCESS_ID}\n \n{SECRET_KEY}": [("access", ACCESS_ID)],
    f"[one]\n{ACCESS_ID}\n[two]\n{SECRET_KEY}": [("access", ACCESS_ID)],
    ACCESS_ID.ljust(300) + SECRET_KEY: [("access", ACCESS_ID), ("key", SECRET_KEY)],
    ACCESS_ID.ljust(301) + SECRET_KEY: [("access", ACCESS_ID)],
    "Server=db.example.org;UserId=sam;Pwd=a#1": [
        ("endpoint", "db.example.org"),
        ("user", "sam"),
        ("password", "a#1"),
    ],
    "host: https://api.example.org:8443 token=madeup1": [
        ("endpoint", "api.example.org:8443"),
        ("assign", "madeup1"),
    ],
    "login: sam\nbypass: yes": [],
    "amqp://sam:p%40:w@a.test:56/x": [
        ("url_user", "sam"),
        ("url_password", "p%40:w"),
        ("endpoint", "a.test:56"),
    ],
    "redis://:made-up@cache.example.org": [
        ("url_password", "made-up"),
        ("endpoint", "cache.example.org"),
    ],
    "ftp://sam:made-up@[::1]": [("url_user", "sam"), ("url_password", "made-up")],
    "ssh://git@example.org:22 and https://example.org:8080?to=sam@example.org": [],
    '{"site":"https://example.org","mail":"sam@example.org"}': [],
}


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    texts = list(URL_CASES)
    for doc_id, spans in as_tuples(scan_secrets(documents(spark, enumerate(texts)))):
        text = texts[doc_id]
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == URL_CASES[text]
        assert {span["partner_start"] for span in spans} <= {
            None,
            *(span["start"] for span in spans),
        }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f'\ufeff😀 token = "{DIGEST}" and\ufeff {DIGEST}\ufeff!',
            '\ufeff😀 token = "#" and\ufeff #\ufeff!',
        ),
        (f"{ACCESS_ID} {SECRET_KEY}", "# #"),
        ("postgres://sam:made-up@db.example.org/shop", "postgres://#:#@#/shop"),
    ],
)
def test_redaction_masks_each_merged_span_once(spark, text, expected):
    docs = frame(
        spark, "n_chars bigint, text string", [(0, text), (7, "clean"), (None, None)]
    )
    assert_same_rows(
        redact_secrets(docs, mask="#"),
        [(len(expected), expected), (7, "clean"), (None, None)],
    )


def test_redaction_leaves_clean_rows_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert redact_secrets(docs).dtypes == docs.dtypes
    assert_same_rows(redact_secrets(docs), docs)


def test_scan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Exchange|Python|Arrow", executed_plan(secret_spans(spark, sample_dir))
    )

"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import re

from fleetpulse.llm import queries
from fleetpulse.llm.secrets import redact_secrets, scan_secrets
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    has_python_stage,
    rows_match,
)

UNIQUE_SECRET = "9f3c71be04d2a85c6e17b0f49a2d83c5"
DUPLICATED_SECRET = "5d41402abc4b2a76b9719d911017c592"
OPAQUE_TOKEN = "zq_8Hk2Lm9Xv4Tr7Wb1Ny6Pc3"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
EDGE_CASE_TEXTS = [
    f"😀é token = \"{UNIQUE_SECRET}\" and PassWD:hunter22, Api_Key':  'a.b/c+d='",
    "token: token: swallowed secret=short apikey=token=chained",
    f"AKIA{'Q' * 15} AKIAAKIA{'7' * 30}abc {'a' * 23} {'b' * 24}g{'c' * 25}",
    "\n".join(f"é secret={n:07d}" for n in range(3000)),
    "ſecret=notascii",
]


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_report_matches_python_regexes(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, EDGE_CASE_TEXTS[0]),
        (0, EDGE_CASE_TEXTS[1]),
        (None, EDGE_CASE_TEXTS[0]),
        *make_edge_case_rows(),
    ]
    rows_with_source = [(*row, None if i % 2 else "a") for i, row in enumerate(rows)]
    documents(spark, rows_with_source, "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.secret_scan(spark, str(tmp_path))
    actual = [
        (
            *row[:5],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("live")
            ),
        )
        for row in report_df.collect()
    ]
    assert rows_match(actual, (brute_force(*row) for row in rows))
    assert not has_python_stage(report_df)


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f'😀 Token = "{UNIQUE_SECRET}" secret=short passwd:hunter', "a")]
    documents(spark, rows, "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digest = hashlib.sha256(b"assign:2:43,hex:11:43,assign:58:71").hexdigest()
    spans = "assign:2:43,hex:11:43,live:11:43,assign:58:71"
    assert queries.secret_scan(spark, str(tmp_path)).collect() == [
        (1, 2, 0, 1, digest, spans, 1, 0)
    ]


def test_findings_span_values_or_whole_matches_sorted_by_start(spark):
    # The matches overlap: the access key starts inside the assigned value, and "apikey" inside the hex run.
    docs_df = documents(
        spark, [(1, f"{'b' * 23}apikey=x.AKIA{'Q' * 16}", "a")], "source string"
    )

    def get_spans(**options):
        return [
            finding[:3] for finding in scan_secrets(docs_df, **options).first().findings
        ]

    assert get_spans() == [(0, 24, "hex"), (30, 52, "assign"), (32, 52, "access")]
    assert get_spans(whole_matches=True) == [
        (0, 24, "hex"),
        (23, 52, "assign"),
        (32, 52, "access"),
    ]


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        (n, f"see {DUPLICATED_SECRET} {OPAQUE_TOKEN}x", f"owner{n}") for n in range(6)
    ]
    rows += [(10 + n, f"use {UNIQUE_SECRET}", "one owner") for n in range(20)]
    rows += [
        (40, f"use {OPAQUE_TOKEN}", None),
        (41, "password=changeme123 counterrevolutionaries", "other"),
    ]
    scanned_rows = scan_secrets(documents(spark, rows, "source string")).collect()
    findings_by_doc = {
        doc_id: [finding[2:] for finding in findings]
        for doc_id, findings in scanned_rows
    }
    assert findings_by_doc[0] == [("hex", 6, 6, True)]
    assert findings_by_doc[10] == [("hex", 1, 20, False), ("live", 1, 20, False)]
    assert findings_by_doc[40] == [("live", 1, 1, False)]
    assert findings_by_doc[41] == [("assign", 1, 1, False)]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    redacted_by_text = {
        f'😀 token="x.{UNIQUE_SECRET}.y"\ufeff é {UNIQUE_SECRET}\ufeff!': '😀 token="[SECRET]"\ufeff é [SECRET]\ufeff!',
        OPAQUE_TOKEN: "[SECRET]",
    }
    rows = [(1, text, "a") for text in redacted_by_text] * 2 + [
        (*row, None) for row in make_edge_case_rows()
    ]
    docs_df = documents(spark, rows, "source string")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = (
        (doc_id, redacted_by_text.get(text, text), *rest)
        for doc_id, text, *rest in docs_df.collect()
    )
    assert rows_match(redacted_df.collect(), expected)


def test_keep_examples_skips_redaction_of_examples(spark):
    docs_df = documents(
        spark, [(n, DUPLICATED_SECRET, f"owner{n}") for n in range(5)], "source string"
    )
    assert {
        row.text for row in redact_secrets(docs_df, keep_examples=True).collect()
    } == {DUPLICATED_SECRET}


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], "source string")
    assert scan_secrets(docs_df).collect() == redact_secrets(docs_df).collect() == []

"""Tests for secret detection and redaction. All keys, passwords and digests here are fake."""

import hashlib
import random
import re
import string

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sample_texts
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.queries import secret_findings
from tillroll.llm.secret_scan import find_secrets, redact_secrets

FAKE_SECRET = "q7ZxK2vB9mWj4TnY8cRd5HsL"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_known_secret_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def test_reports_counts_digests_and_code_point_offsets_for_known_patterns(
    spark, tmp_path
):
    texts = [
        f"é🙂 API_KEY' : \"{'ab12' * 6}\" and AKIA{'Z9' * 8} but AKIA{'Z' * 15} {'f' * 23}",
        "token=short passwd=token=abc ſecret=notasciiletters toKen:\tnotaspace",
        "word " * 400_000 + "Secret=at-the-very-end",
        *EDGE_CASE_TEXTS,
        *sample_texts(1000),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(collect_rows(secret_findings(spark, str(tmp_path))))

    for (_, *counts, digest, spans), text in zip(rows, texts, strict=True):
        expected = find_known_secret_spans(text or "")
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert spans == ",".join(":".join(map(str, span)) for span in expected)
        assert digest == hashlib.sha256(spans.encode()).hexdigest()


def test_detects_random_strings_without_keywords(spark):
    rng = random.Random(0)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric + "-_",
        string.ascii_uppercase + "234567",
        string.ascii_letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets * 100
    ]

    spans_by_doc = dict(
        collect_rows(
            find_secrets(documents(spark, enumerate(f"é use {key}." for key in keys)))
        )
    )

    hits = [
        spans_by_doc[doc_id] == [{"kind": "random", "start": 6, "end": 6 + len(key)}]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(hits) >= 0.98 * len(keys)


def test_does_not_flag_digests_identifiers_or_long_words(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"made up").hexdigest().upper(),
        f"sha384-{FAKE_SECRET}{FAKE_SECRET}==",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "getElementsByTagName x86_64-linux-gnu/libxcb_dri3 MAX_RX_PKT_SZ_V2",
        "Donaudampfschifffahrtsgesellschaft 4587121519400672 2024-03-01T07-15-09Z",
        "A" * 100_000,
    ]

    assert all(
        not spans
        for _, spans in collect_rows(
            find_secrets(documents(spark, enumerate(non_secrets)))
        )
    )


def test_redaction_merges_overlapping_spans_and_preserves_all_rows(spark):
    clean = [(None, "nothing"), (2, None), (3, ""), (3, "")]
    docs = documents(
        spark,
        [*clean, (1, f"token={'ab12' * 6} é {FAKE_SECRET}= end"), (4, FAKE_SECRET)],
    )

    assert_same_rows(
        redact_secrets(docs),
        documents(spark, [*clean, (1, "<SECRET> é <SECRET> end"), (4, "<SECRET>")]),
    )
    assert collect_rows(redact_secrets(documents(spark, []))) == []

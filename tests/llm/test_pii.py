"""Test PII detection against reference regexes. All addresses, numbers and passwords are fake."""

from __future__ import annotations

import random
import re

from salesmart.llm import queries
from salesmart.llm.pii import detect_pii
from tests.llm.texts import make_edge_case_documents, sha256
from tests.support import bag, collect_by_key


def digit_count(value: str) -> int:
    return sum(map(str.isdigit, value))


def passes_luhn(value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return sum(map(int, doubled)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= digit_count(value) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= digit_count(value) <= 15),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_based_detection_matches_reference_regexes(documents):
    rng = random.Random(0)
    fragments = [*"0129..@@+- ()aé😀\n", "255.", "256", "1.2.3.4", "a@b.c"]
    fragments += ["4111 1111-1111 1111", "+1234"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(6000)
    ]
    rows += [*make_edge_case_documents(), (1, "1.2.3." + "0" * 5000), (2, "@." * 5000)]
    results = detect_pii(documents(rows, "pii_spans", "kind")).collect()
    assert len(results) == len(rows) and {row.kind for row in results} == {"mine"}
    assert {span.kind for row in results for span in row.pii_spans} == set(PATTERNS)
    assert all(row.pii_spans == reference_spans(row.text) for row in results)


def test_masks_pii_identified_by_keywords_and_url_schemes(documents):
    expected_masked = {
        "😀 write to ana.roe@post.example.": "😀 write to [EMAIL].",
        "ana [at] post [dot] example, maybe": "[SPELLED_EMAIL], maybe",
        "Tel: (030) 555-0100!": "Tel: [LOCAL_PHONE]!",
        "see https://ana:pw@host.example/a": "see [LOGIN_URL]/a",
        "Address: 3 Old Quay Lane, Sund": "Address: [ADDRESS], Sund",
        "IBAN GB82 WEST 1234 5698 7654 32.": "IBAN [IBAN].",
        "account no.: 0012-345678 at": "account no.: [ACCOUNT] at",
        "My SSN is 123-45-6789": "My SSN is [SSN]",
    }
    non_pii = [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "the hotel 1234567",
        "an account of 1914",
        "SSN 000-45-6789",
        "https://host.example/@ana",
        None,
    ]
    result_df = detect_pii(documents(list(enumerate([*expected_masked, *non_pii]))))
    assert collect_by_key(result_df, "text", "masked_text") == expected_masked | dict(
        zip(non_pii, non_pii)
    )


def test_handles_empty_input(documents):
    assert detect_pii(documents([])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_documents):
    expected = set()
    for doc_id, text in sample_documents:
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.add((doc_id, *counts, sha256(serialized_spans)))
    assert set(bag(queries.personal_data(spark, corpus_dir).drop("spans"))) == expected

"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds all anchors: at-signs, plus signs, digits, URL schemes
and keywords such as 'IBAN'. A small parser expands each anchor into a candidate, which is then
validated. Candidates of the same type never overlap: the leftmost takes precedence, and rejected
candidates are not rescanned. Runtime is therefore linear in the text length. No shuffle is needed.

A null or empty text has no spans. Offsets are in code points, and a span's end is exclusive.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus

# Maps (text, anchor start, anchor end, earliest allowed start) to a candidate span, or None.
_Parser = Callable[[str, int, int, int], tuple[int, int] | None]


class _Detector(NamedTuple):
    kind: str
    anchors: Sequence[str]
    expand: _Parser
    is_valid: Callable[[str], bool] = bool


def _make_bidirectional_parser(left_chars: str, right_pattern: str) -> _Parser:
    """Build a parser that expands left over one or more ``left_chars`` and right by a regex."""
    allowed_chars = frozenset(left_chars)
    pattern = re.compile(right_pattern)

    def expand(
        text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int, int] | None:
        start = anchor_start
        while start > min_start and text[start - 1] in allowed_chars:
            start -= 1
        match = pattern.match(text, anchor_end) if start < anchor_start else None
        return (start, match.end()) if match else None

    return expand


def _make_forward_parser(right_pattern: str) -> _Parser:
    """Build a parser that expands right from an anchor at the start of the candidate."""
    pattern = re.compile(right_pattern)

    def expand(
        text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int, int] | None:
        match = pattern.match(text, anchor_end)
        return (anchor_start, match.end()) if match else None

    return expand


def _make_keyword_parser(value_pattern: str) -> _Parser:
    """Build a parser for the value after a keyword, skipping filler as in 'account no.: 123456'."""
    pattern = re.compile(
        rf"(?i: (?:number|no\.?|id))?(?: is)?[ :=#]{{1,4}}({value_pattern})(?!\w)"
    )

    def expand(
        text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int, int] | None:
        is_word_start = not text[anchor_start - 1 : anchor_start].isalnum()
        match = pattern.match(text, anchor_end) if is_word_start else None
        return match.span(1) if match else None

    return expand


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in string.digits]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda candidate: min_digits <= len(_extract_digits(candidate)) <= max_digits


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(candidate)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_iban(candidate: str) -> bool:
    """Validate an IBAN with the ISO 13616 mod-97 check."""
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ssn(candidate: str) -> bool:
    """Check that a US Social Security number has no unassigned area, group or serial number."""
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]+"
_STREET_SUFFIX_PATTERN = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Way)"
)
_DETECTORS = (
    _Detector(
        "email",
        ["@"],
        _make_bidirectional_parser(
            _EMAIL_LOCAL_CHARS,
            rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})+",
        ),
    ),
    _Detector(
        "ip",
        [f".{digit}" for digit in string.digits],
        _make_bidirectional_parser(string.digits, r"[0-9]*\.[0-9]+\.[0-9]+"),
        _is_ip,
    ),
    _Detector(
        "card", string.digits, _make_forward_parser(r"(?:[ -]?[0-9])+"), _is_card
    ),
    _Detector(
        "phone",
        ["+"],
        _make_forward_parser(r"[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
    _Detector(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) "],
        _make_bidirectional_parser(
            _EMAIL_LOCAL_CHARS,
            rf"{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(](?i:dot)[\])] ?){_DOMAIN_LABEL_PATTERN})+",
        ),
    ),
    _Detector(
        "local_phone",
        ["tel", "phone", "telephone", "mobile", "fax"],
        _make_keyword_parser(r"\(?[0-9][ ().0-9-]{5,20}[0-9]"),
        _make_digit_count_validator(7, 15),
    ),
    _Detector(
        "login_url",
        ["http://", "https://", "ftp://", "sftp://", "ssh://"],
        _make_forward_parser(
            rf"[^\s/@]+@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*"
        ),
    ),
    _Detector(
        "address",
        ["address", "lives at", "ship to"],
        _make_keyword_parser(
            rf"[0-9]{{1,6}}[A-Za-z]?(?: [\w'.-]{{1,30}}){{1,4}} {_STREET_SUFFIX_PATTERN}"
        ),
    ),
    _Detector(
        "iban",
        ["iban"],
        _make_keyword_parser(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    _Detector(
        "account",
        ["account", "acct"],
        _make_keyword_parser("[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}"),
    ),
    _Detector(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_ssn,
    ),
)
PII_TYPES = tuple(detector.kind for detector in _DETECTORS)


def detect_pii(docs_df: DataFrame) -> DataFrame:
    """Add ``pii_spans`` and ``masked_text`` to each document.

    Spans are (kind, start, end) structs, sorted in ``PII_TYPES`` order and then by start. Masking
    replaces each span, or group of overlapping spans, with a placeholder such as '[EMAIL]'.
    """
    schema = "pii_spans array<struct<kind: string, start: long, end: long>>, masked_text string"
    annotated_df = corpus.annotate(docs_df, _detect_and_mask, schema)
    return annotated_df.withColumn("masked_text", F.coalesce("masked_text", "text"))


def _detect_and_mask(texts: list[bytes]) -> Iterator[tuple]:
    for encoded in texts:
        text = encoded.decode(errors="replace")
        spans = _find_pii_spans(text)
        yield spans, _mask_spans(text, spans) if spans else None


@cache
def _build_automaton() -> ahocorasick.Automaton:
    detectors_by_anchor = defaultdict(list)
    for detector_idx, detector in enumerate(_DETECTORS):
        for anchor in detector.anchors:
            for case_variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                detectors_by_anchor[case_variant].append(detector_idx)
    automaton = ahocorasick.Automaton()
    for case_variant, detector_indices in detectors_by_anchor.items():
        automaton.add_word(case_variant, (len(case_variant), detector_indices))
    automaton.make_automaton()
    return automaton


def _find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    matches, cursors = [], [0] * len(_DETECTORS)
    for last_char_idx, (length, detector_indices) in _build_automaton().iter(text):
        anchor_start = last_char_idx + 1 - length
        for detector_idx in detector_indices:
            if anchor_start < cursors[detector_idx]:
                continue
            detector = _DETECTORS[detector_idx]
            if candidate := detector.expand(
                text, anchor_start, last_char_idx + 1, cursors[detector_idx]
            ):
                start, cursors[detector_idx] = candidate
                if detector.is_valid(text[start : cursors[detector_idx]]):
                    matches.append((detector_idx, *candidate))
    return [
        (PII_TYPES[detector_idx], start, end)
        for detector_idx, start, end in sorted(matches)
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

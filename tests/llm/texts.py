"""Synthetic text generators and helpers for the corpus tests."""

from __future__ import annotations

import hashlib
import random

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, vocabulary: int = 10_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"e{seed}x{i}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return rows with nulls, empty and very long texts, a duplicate, and one id with two texts."""
    shared_text = generate_text(901, 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, shared_text),
        (903, shared_text),
        (903, shared_text),
        (903, generate_text(902, 30)),
        (-904, f"Ünï 文字 \x00   {'x' * 5000} {shared_text}"),
        (905, f"{generate_text(903, 120_000)}\n{shared_text}"),
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def windows(items: list | bytes, width: int) -> list:
    slices = (items[start : start + width] for start in range(len(items) - width + 1))
    return [window if isinstance(window, bytes) else tuple(window) for window in slices]

"""Turn texts into token ids inside a task, with a ready-made ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# How the ByteLevel pre-tokenizer cuts a text, and the bytes that it spells as they are.
_PRETOKENIZER_PATTERN = (
    r"(?>'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Merging by rank is slow on a run of this many characters without a word boundary.
_LONG_RUN = 4096


class Encoder:
    """Gives the ids of the tokenizer that a JSON ``definition`` describes, without special tokens.

    A byte-level BPE vocabulary in which merging by rank provably equals merging by rule is run by
    ``tiktoken``, which is about four times as fast. Each worker builds its engines on first use.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._definition = definition
        self._specials_as_text = specials_as_text
        self._ranks = _extract_merge_ranks(definition)
        self._specials = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]

    def encode(self, text: str) -> np.ndarray:
        if self._ranks and self._is_ordinary(text):
            return self._by_rank.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._by_rule.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _is_ordinary(self, text: str) -> bool:
        stretches = (
            text[end - _LONG_RUN : end]
            for end in range(_LONG_RUN, len(text), _LONG_RUN)
        )
        has_long_run = any(
            " " not in stretch or stretch.isspace() for stretch in stretches
        )
        return not has_long_run and not any(
            special in text for special in self._specials
        )

    @cached_property
    def _by_rule(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _extract_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Each token's bytes and id, if ids follow the order of merges and all tokens are reachable."""
    parts = json.loads(definition)
    model = parts["model"]
    splitter = parts["pre_tokenizer"] or {}
    extras = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        parts["normalizer"]
        or (splitter.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(map(model.get, extras))
    ):
        return None

    hidden = [code for code in range(256) if code not in _PRINTABLE_BYTES]
    byte_of = {code: code for code in _PRINTABLE_BYTES} | dict(enumerate(hidden, 256))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = model["vocab"]
    spellings = [*map(chr, byte_of), *merged]
    rules = Tokenizer.from_str(definition).model
    in_order = all(
        ids[earlier] < ids[later] for earlier, later in zip(merged, merged[1:])
    )
    if not in_order or any(len(rules.tokenize(token)) != 1 for token in spellings):
        return None
    return {
        token.translate(byte_of).encode("latin-1"): ids[token] for token in spellings
    }

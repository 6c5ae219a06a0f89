"""Encode text as token ids using a Hugging Face `tokenizers` JSON file."""

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in its
# vocabularies. All other bytes map to code points starting at 256.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MODEL_OPTIONS = ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]
_TEXT_OPTIONS = ["normalizer", "truncation", "padding"]
_ADDED_TOKEN_OPTIONS = ["single_word", "lstrip", "rstrip"]


def _is_ranked_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        pre_tokenizer.get("add_prefix_space", True),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, _MODEL_OPTIONS),
        *map(config.get, _TEXT_OPTIONS),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in _ADDED_TOKEN_OPTIONS
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


class TextEncoder:
    """Encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Ranked byte-level BPE uses tiktoken, which is four times as fast. Other vocabularies, and
    texts that tiktoken's regex cannot handle, fall back to `tokenizers`.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._ranks = (
            _to_tiktoken_encoding(config) if _is_ranked_byte_bpe(config) else None
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of `text` without truncation."""
        if self._ranks is None:
            return self._encode_generally(text)
        try:
            return self._ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # About a million consecutive spaces overflow the stack of tiktoken's regex engine.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

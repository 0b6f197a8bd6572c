"""Load and validate byte-level BPE tokenizers in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from scoutline.llm.segments import LATIN_LETTERS, split_into_segments

# Split pattern for tokenizers that use an end-of-word suffix and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]
_UNSUPPORTED_MODEL_OPTIONS = [
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
]
_UNSUPPORTED_TOKEN_OPTIONS = ["single_word", "lstrip", "rstrip", "normalized"]


def byte_alphabet() -> str:
    """Return the byte-to-character table. Visible characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def read_tokenizer(path: str) -> str:
    """Read and validate a tokenizer file and return its JSON. A bare file name is resolved against ``TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` for a tokenizer that could merge text across the
    boundaries produced by ``segments``.
    """
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    tokenizer_json = Path(base_dir, path).read_text(encoding="utf-8")
    if unsupported := list(_find_unsupported_features(json.loads(tokenizer_json))):
        raise ValueError(
            f"{path} is no plain byte-level BPE tokenizer: {', '.join(unsupported)}"
        )
    return tokenizer_json


def _get_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers", stage.get("pretokenizers", [stage]))
    )


def _find_unsupported_features(spec: dict) -> Iterator[str]:
    if spec["model"]["type"] != "BPE":
        yield f"model {spec['model']['type']}"
    yield from filter(spec["model"].get, _UNSUPPORTED_MODEL_OPTIONS)
    pre_tokenizer_steps = _get_steps(spec["pre_tokenizer"])
    for step in _get_steps(spec["normalizer"]) + pre_tokenizer_steps:
        if not any(supported.items() <= step.items() for supported in _SUPPORTED_STEPS):
            yield f"step {step['type']}"
    if [(step["type"], step.get("use_regex")) for step in pre_tokenizer_steps] not in (
        [("ByteLevel", True)],
        [("Split", None), ("ByteLevel", False)],
    ):
        yield "its way of splitting"
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        yield f"decoder {spec['decoder']['type']}"
    for token in spec["added_tokens"]:
        segments, _ = split_into_segments(pa.array(["  " + token["content"]]))
        if len(segments) > 1 or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)):
            yield f"token {token['content']!r}"


class PreTokenizer:
    """Runs the steps that precede BPE merges: matching special tokens, normalising, and splitting into pieces.

    Delegates to the tokenizer's own pipeline so that rare characters are classified by its Unicode version.
    A plain Latin word is a single piece, so it takes a fast path with an equivalent per-character mapping.
    """

    def __init__(self, spec: dict):
        empty_model_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._is_plain_word = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch
        self._spelling = {
            ord(letter): self.pieces(letter)[0] for letter in LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self.pieces(" a")[0][:-1]

    def plain_piece(self, text: str) -> str | None:
        """Return the single piece for a plain Latin word, or ``None`` for any other text."""
        return text.translate(self._spelling) if self._is_plain_word(text) else None

    def pieces(self, ordinary_text: str) -> list[str]:
        """Normalise and split text into pieces encoded in the byte alphabet. Merges never cross piece boundaries."""
        return [piece for piece, _ in self._split(self._normalise(ordinary_text))]

    def parts(self, text: str) -> Iterator[tuple[str, str]]:
        """Split text into (ordinary text, following special token) pairs. The last pair's special token is empty."""
        parts = [*self._around_specials(text), ""]
        return zip(parts[::2], parts[1::2])

    def encode(self, text: str, encode_piece: Callable[[str], list[int]]) -> list[int]:
        if piece := self.plain_piece(text):
            return encode_piece(piece)
        ids = []
        for ordinary_text, special_token in self.parts(text):
            for piece in self.pieces(ordinary_text):
                ids += encode_piece(piece)
            if special_token:
                ids.append(self.special_ids[special_token])
        return ids

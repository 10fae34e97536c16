"""Encode text to token ids with a `tokenizers` file, caching words to run several times faster than plain encoding."""

import json
import os
import re
from array import array
from pathlib import Path

from tokenizers import Encoding, Tokenizer

from milepost.llm.scanning import split_at_boundaries

ID_BYTES = 4

# Latin, Greek and Cyrillic letters that remain single letters after NFC normalization and lowercasing.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-Ωά-ώЀ-џ"
# A run of these letters followed by a non-letter ASCII character is a complete pre-token.
_WORD = rf" ?[{_LETTERS}]+(?![^\x00-\x40\x5B-\x60\x7B-\x7F])"
# No pre-token crosses the start of a whitespace run.
_BREAK = r"(?<=\S)(?=[ \n])"
_SEGMENT = re.compile(rf"{_WORD}|\n(?=[{_LETTERS}])|.+?(?:{_BREAK}|\Z)", re.DOTALL)
_IS_WORD = re.compile(_WORD)
_NEXT_BREAK = re.compile(_BREAK)

# Normalizers and pre-tokenizers that satisfy both invariants above: those of byte-level and end-of-word BPE.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_KNOWN_PRE_TOKENIZERS = (
    [_BYTE_LEVEL],
    [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
)
_KNOWN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

# Per-task cache limits on segment count and segment length. A full cache uses about 70 MB.
_MAX_REMEMBERED = 450_000
_MAX_REMEMBERED_CHARS = 32


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same encoding as `tokenizers` without added special tokens, truncation or padding.

    The tokenizer file is read on the driver and serialized with the tasks, each of which loads it lazily.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._encodes_by_segment = _encodes_by_segment(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._segments: _SegmentIdCache | None = None

    @property
    def tokenizer(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, text: str) -> Encoding:
        """Return the full `tokenizers` encoding, including offsets."""
        return self.tokenizer.encode(text, add_special_tokens=False)

    def ids(self, text: str) -> bytes:
        """Return the token ids of the whole text, packed as little-endian unsigned 32-bit integers."""
        if not self._encodes_by_segment:
            return array("I", self.encode(text).ids).tobytes()
        if self._segments is None:
            self._segments = _SegmentIdCache(self.tokenizer)
        segment_batches = (
            _SEGMENT.findall(text[start:end])
            for start, end in split_at_boundaries(text, _NEXT_BREAK)
        )
        return b"".join(
            b"".join(map(self._segments.__getitem__, segments))
            for segments in segment_batches
        )


class _SegmentIdCache(dict):
    """Lazily populated cache of token ids by segment. Plain words are passed directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._spelling = {
            ord(character): "".join(
                part
                for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalize(character)
                )
            )
            for character in re.findall(
                f"[ {_LETTERS}]", "".join(map(chr, range(ord(_LETTERS[-1]) + 1)))
            )
        }

    def __missing__(self, segment: str) -> bytes:
        if _IS_WORD.fullmatch(segment):
            ids = [
                token.id
                for token in self._model.tokenize(segment.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(segment) <= _MAX_REMEMBERED_CHARS and len(self) < _MAX_REMEMBERED:
            self[segment] = packed
        return packed


def _encodes_by_segment(config: dict) -> bool:
    """Return whether encoding segment by segment is guaranteed to give the same ids as encoding the whole text."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    def stays_in_one_segment(token: dict) -> bool:
        is_context_sensitive = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return (
            not is_context_sensitive
            and re.fullmatch(r"[<\[]\S*", token["content"]) is not None
        )

    return (
        get_steps("pre_tokenizer", "pretokenizers") in _KNOWN_PRE_TOKENIZERS
        and all(
            step in _KNOWN_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(stays_in_one_segment, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )

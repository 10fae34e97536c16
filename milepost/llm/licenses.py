"""Licence detection: a single Aho-Corasick pass over a text's words finds all SPDX tags and notice phrases.

The expression after each tag is evaluated, and notices joined by "or" in prose are treated as alternatives. All
licence statements in a document are then combined with AND.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from math import prod
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from milepost.llm.license_expressions import (
    IDENTIFIER,
    Expression,
    combine,
    evaluate,
    single_license,
)
from milepost.llm.scanning import with_scan_columns

# Maps licence names and standard notice phrases, normalised to lower-case words, to their licence family.
NOTICE_PHRASES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "isc license": "isc",
    "zlib license": "zlib",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "this is free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

_OUTPUT_SCHEMA = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, family: string>>, "
    "families array<string>, license string, terms string, confidence double"
)

# Words are runs of ASCII letters, digits and non-ASCII characters. The table maps all other UTF-8 bytes to spaces.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# Matches the value after a tag on the same line, up to the first token that cannot continue an expression.
_OPERAND = rf"[( \t]*{IDENTIFIER}(?:[ \t]*\))*"
_TAG_VALUE = re.compile(
    rf"""["']?[ \t]*[:=][ \t]*["']?({_OPERAND}(?:[ \t]*\b(?i:and|or|with)\b{_OPERAND})*)"""
)

# Matches the words between two alternative licences, as in "the MIT License or, at your option, the Apache License".
_CHOICE = re.compile(
    r"(?:(?:version|v?\d+) )*or(?: (?:at|your|option|under|the|terms|of|gnu))*"
)
_MAX_CHOICE_WORDS = 12

# Confidence that a document is under the stated terms, given a single tag or phrase statement.
_TAG_CONFIDENCE, _PHRASE_CONFIDENCE = 0.99, 0.8


class Notice(NamedTuple):
    """A phrase match starting at the zero-based word index `word`. `family` is None for an SPDX tag."""

    word: int
    phrase: str
    family: str | None

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


class LicenseScanner:
    """Finds `phrases` and SPDX tags, ignoring case and differences in word separators."""

    def __init__(self, phrases: Mapping[str, str] = NOTICE_PHRASES) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, family in {**phrases, SPDX_TAG: None}.items():
            words = _words(phrase)
            self._automaton.add_word(
                _pad_words(words), (len(words), b" ".join(words).decode(), family)
            )
        self._automaton.make_automaton()

    def __call__(self, texts: Sequence[str]) -> dict[str, Sequence]:
        results = [self.scan(text) for text in texts]
        return {name: [result[name] for result in results] for name in results[0]}

    def scan(self, text: str) -> dict[str, object]:
        words = _words(text)
        notices = sorted(
            self._find(_pad_words(words)), key=lambda notice: (notice.word, -notice.end)
        )
        tag_exprs = list(
            _parse_tag_expressions(
                text, [notice for notice in notices if notice.family is None]
            )
        )
        phrase_exprs = _parse_notice_expressions(
            words, [notice for notice in notices if notice.family is not None]
        )
        combined = combine("and", tag_exprs + phrase_exprs) if notices else None
        error_probs = [1 - _TAG_CONFIDENCE] * len(tag_exprs) + [
            1 - _PHRASE_CONFIDENCE
        ] * len(phrase_exprs)
        return {
            "n_words": len(words),
            "notices": notices,
            "families": sorted(combined.families) if combined else [],
            "license": combined and combined.text,
            "terms": combined and combined.terms.name.lower(),
            "confidence": 1.0 - prod(error_probs),
        }

    def _find(self, padded_text: str) -> Iterator[Notice]:
        word_count = prev_end = 0
        for match_end, (phrase_length, phrase, family) in self._automaton.iter(
            padded_text
        ):
            word_count += padded_text.count(" ", prev_end, match_end)
            prev_end = match_end
            yield Notice(word_count - phrase_length, phrase, family)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan the full text of each document and add licence detection columns.

    `notices` lists every phrase or tag match among the text's `n_words` words. `license` is the combined expression,
    `families` its licence families and `terms` its category; these ignore phrases nested in a longer match and treat
    unparseable tags as `unknown`. `confidence` starts at 0 and increases with each statement. A text that is null,
    empty or without matches has no notices and null terms. Duplicate rows get identical results.
    """
    return with_scan_columns(docs, LicenseScanner(phrases), _OUTPUT_SCHEMA)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def _pad_words(words: Sequence[bytes]) -> str:
    """Join words with single spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _parse_tag_expressions(text: str, tags: Sequence[Notice]) -> Iterator[Expression]:
    """Parse the expression after each SPDX tag, using the original text because punctuation is significant."""
    word_matches, n_consumed = _WORD.finditer(text), 0
    for tag in tags:
        last_word = next(islice(word_matches, tag.end - 1 - n_consumed, None))
        n_consumed = tag.end
        value_match = _TAG_VALUE.match(text, last_word.end())
        try:
            yield evaluate(
                _strip_enclosing_brackets(value_match[1]) if value_match else ""
            )
        except ValueError:
            yield single_license("unknown")


def _strip_enclosing_brackets(value: str) -> str:
    """Strip the unmatched trailing parenthesis left when the whole tag is enclosed in parentheses."""
    return value.removesuffix(")") if value.count(")") > value.count("(") else value


def _parse_notice_expressions(
    words: Sequence[bytes], notices: Sequence[Notice]
) -> list[Expression]:
    """Return one expression per notice, merging consecutive alternatives into a single OR expression."""
    statements, prev_end = [], 0
    for notice in notices:
        if notice.end <= prev_end:
            continue
        is_near = statements and notice.word - prev_end <= _MAX_CHOICE_WORDS
        if is_near and _CHOICE.fullmatch(
            b" ".join(words[prev_end : notice.word]).decode()
        ):
            statements[-1].append(notice.family)
        else:
            statements.append([notice.family])
        prev_end = notice.end
    return [combine("or", map(single_license, families)) for families in statements]

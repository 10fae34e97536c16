"""Data augmentation for the secret classifier: synthetic secrets and hard negatives in a finding's context.

Labelled findings tend to cover only a few formats. The variants teach the network that randomness indicates a secret,
and that the preceding keywords determine the label of ambiguous strings such as digests.
"""

import re
import string
import uuid
from collections.abc import Iterator
from random import Random

from milepost.llm.secret_network import Finding

_HEX = string.digits + "abcdef"
_BASE62 = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
)

# Prefixes that indicate a credential or a public id, and a vocabulary for generating code identifiers.
_SECRET_CUES = (
    "key = ",
    'auth: "',
    "Bearer ",
    "credential=",
    "pwd: ",
    "secret is ",
    "PRIVATE_KEY=",
    "session token ",
)
_PUBLIC_CUES = (
    "commit ",
    "md5: ",
    "checksum ",
    'id="',
    "uuid: ",
    "request id ",
    "revision ",
    "ETag: ",
)
_WORDS = """api app build cache client com config data default docs example factory file get handler http index
    java lib list local main manager module object org page parse request service set src string test user util value
    version view www xml""".split()

# Common spellings of a syllable's onset, vowel and coda.
_SYLLABLE = (
    [
        *"bcdfghjklmnpqrstvwxz",
        *"cdlmnprst",
        "",
        "",
        *"bl br ch cl fr gr pr sh sp st th tr".split(),
    ],
    [*"aeiou" * 3, "y", "ai", "ea", "ee", "io", "oi", "oo", "ou"],
    [
        *[""] * 14,
        *"bdfglmnprstwx",
        "ck",
        "ct",
        "ll",
        "nd",
        "ng",
        "nt",
        "pt",
        "rd",
        "ss",
    ],
)
# Consonant clusters that occur between the parts of a compound word.
_CONSONANT_CLUSTERS = (
    "ch chs cht ff ft fts ght lsch mpf nds ngs nst pf rst rz s sch st th tz".split()
)


def generate_variants(finding: Finding, n_pairs: int) -> Iterator[tuple[Finding, int]]:
    """Yield `n_pairs` secret and `n_pairs` benign labelled variants, seeded deterministically from the finding."""
    rng = Random("\0".join(finding))
    words = (
        _WORDS
        + re.findall(r"[a-z]{2,}", f"{finding.before} {finding.after}".lower()) * 4
    )
    for _ in range(n_pairs):
        if rng.random() < 0.25:
            digest = _random_digest(rng)
            for cues, label in ((_SECRET_CUES, 1), (_PUBLIC_CUES, 0)):
                yield Finding(
                    f"{rng.choice(words)} {rng.choice(cues)}", digest, finding.after
                ), label
        else:
            before = rng.choice(
                [finding.before, f"{rng.choice(words)} ", rng.choice(_SECRET_CUES)]
            )
            if before in _SECRET_CUES and rng.random() < 0.5:
                secret = _random_string(rng, rng.choice(_KEY_ALPHABETS), 6, 15)
                benign = _random_word(rng, words, 6)
            else:
                secret = _random_key(rng)
                benign = _random_hard_negative(rng, words)
            yield Finding(before, secret, finding.after), 1
            yield Finding(before, benign, finding.after), 0


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_key(rng: Random) -> str:
    prefix = (
        _random_string(rng, string.ascii_lowercase, 2, 5) + rng.choice("_-")
        if rng.random() < 0.3
        else ""
    )
    return (
        prefix
        + _random_string(rng, rng.choice(_KEY_ALPHABETS), 16, 44)
        + rng.choice(["", "", "", "=", "=="])
    )


def _random_digest(rng: Random) -> str:
    digest = (
        str(uuid.UUID(int=rng.getrandbits(128)))
        if rng.random() < 0.3
        else _random_string(rng, _HEX, 16, 40)
    )
    return digest.upper() if rng.random() < 0.3 else digest


def _random_hard_negative(rng: Random, words: list[str]) -> str:
    """Generate a benign value: a number, date, address, separator line, long word, path, hostname or identifier."""
    if rng.random() < 0.15:
        groups = [_random_string(rng, string.digits, 2, 5) for _ in range(5)]
        return _join_with_random_separators(rng, groups) + rng.choice(
            ["", "", "", "e+1", "e-07"]
        )
    if rng.random() < 0.06:
        return _random_string(
            rng, rng.choice([string.digits, string.digits, "-" * 12 + "+"]), 16, 44
        )
    if rng.random() < 0.25:
        return _random_word(rng, words, rng.randint(16, 30))
    parts = [
        rng.choice(words) if rng.random() < 0.4 else _random_pseudoword(rng)
        for _ in range(rng.randint(2, 4))
    ]
    if rng.random() < 0.25:
        parts.insert(
            rng.randint(1, len(parts)), _random_string(rng, string.digits, 1, 4)
        )
    case_fn = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    name = _join_with_random_separators(
        rng,
        [rng.choice([str.lower, case_fn, case_fn])(parts[0]), *map(case_fn, parts[1:])],
    )
    return (
        rng.choice(["", "", "", "_", "/"]) + name + rng.choice(["", "", "", "=", "=="])
    )


def _random_word(rng: Random, words: list[str], min_length: int) -> str:
    """Generate an alphabetic word or compound of at least `min_length` characters."""
    word = ""
    while len(word) < min_length:
        word += rng.choice(words) if rng.random() < 0.6 else _random_pseudoword(rng)
        word += rng.choice(_CONSONANT_CLUSTERS) if rng.random() < 0.25 else ""
    return rng.choice([str.lower, str.lower, str.capitalize, str.upper])(word)


def _random_pseudoword(rng: Random) -> str:
    """Generate a pseudoword that, unlike most random keys, is pronounceable."""
    return "".join(
        rng.choice(spellings)
        for _ in range(rng.randint(1, 3))
        for spellings in _SYLLABLE
    )


def _join_with_random_separators(rng: Random, parts: list[str]) -> str:
    separators = rng.choices(["", "", "", "_", "_", "-", ".", "/"], k=rng.randint(1, 2))
    return parts[0] + "".join(rng.choice(separators) + part for part in parts[1:])

"""Convert texts to templates: token sequences with typed placeholders for numbers, units and names."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from milepost.llm.characters import CodePointBatch, HashIndex, SpanHasher, folded
from milepost.llm.scanning import TextChunks

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)

# Number words that can form compound numbers.
_ONES = "one two three four five six seven eight nine"
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety"
_SCALES = "dozen hundred thousand million billion"

# Separators allowed between the digits of a single number, as in 1,250.75, 3/4 and 10:30.
_DIGIT_SEPARATORS = [*map(ord, ".,/:")]

# Known words by token kind. The literals commonly start a sentence and are never classified as names.
_LEXICON = {
    LITERAL: """a after all an and are as at before but by can do does each every find for from given how if in is it
        its let now of on suppose that the then there these they this to we what when where which while who why with
        you""",
    NUMBER: f"""zero {_ONES} ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen {_TENS}
        {_SCALES}""",
    UNIT: """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters inch
        inches ft foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons ounce ounces oz lb
        lbs pound pounds ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour
        hours day days week weeks month months year years cent cents dollar dollars euro euros yen percent degree
        degrees celsius fahrenheit kelvin watt watts volt volts joule joules""",
    PRONOUN: "he him his himself she her hers herself",
}

# Each text has three views: verbatim, with quantity placeholders, and with all placeholders. A view replaces token
# kinds up to the one listed. Only the last view is case-sensitive, so the others still match an uppercased copy.
_TOKEN_KIND_VIEWS = (LITERAL, UNIT, PRONOUN)

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)


class Windows(NamedTuple):
    """Token windows in one view, stored as parallel arrays of `starts`, `lengths` and template `hashes`.

    The hash of an `anchored` window also includes the literal values of two of its tokens.
    """

    view: int
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    anchored: bool = False

    def where(self, selector: np.ndarray) -> "Windows":
        return Windows(
            self.view,
            self.starts[selector],
            self.lengths[selector],
            self.hashes[selector],
            self.anchored,
        )


class Tokens:
    """Word, number and ideograph tokens for a batch of texts. Token `values` ignore case and punctuation."""

    def __init__(self, texts: Sequence[str]) -> None:
        self._characters = characters = CodePointBatch(texts)
        classes = characters.map(_character_class, np.int8)
        after_digits = np.flatnonzero(classes[:-2] == _DIGIT) + 1
        separators = after_digits[
            np.isin(characters.points[after_digits], _DIGIT_SEPARATORS)
        ]
        classes[separators[classes[separators + 1] == _DIGIT]] = _DIGIT
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH))
            + 1
        )
        start_indices = np.flatnonzero(classes[boundaries] != _OTHER)
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]

        self.text = characters.owners(self._starts)
        self.bounds = np.searchsorted(self._starts, characters.bounds)
        self.values = SpanHasher(characters.map(folded, np.uint64))(
            self._starts, self._ends
        )
        is_upper = characters.map(str.isupper, bool)
        self.is_capitalised = is_upper[self._starts] & ~is_upper[self._ends - 1]
        self.is_number = classes[self._starts] == _DIGIT

    def join(self, indices: np.ndarray) -> None:
        """Merge each token at `indices` into the preceding token."""
        starts = np.delete(np.arange(len(self.values)), indices)
        ends = np.r_[starts[1:], len(self.values)]
        self.values = np.where(
            ends - starts > 1,
            SpanHasher(self.values)(starts, ends),
            self.values[starts],
        )
        self._starts, self._ends = self._starts[starts], self._ends[ends - 1]
        self.text, self.bounds = self.text[starts], np.searchsorted(starts, self.bounds)
        self.is_capitalised, self.is_number = (
            self.is_capitalised[starts],
            self.is_number[starts],
        )

    def spans(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each window within its text, in code points."""
        text_starts = self._characters.bounds[self.text[windows.starts]]
        return (
            self._starts[windows.starts] - text_starts,
            self._ends[windows.starts + windows.lengths - 1] - text_starts,
        )

    def count_before(self, text_index: int, offset: int) -> int:
        """Count the tokens in a text that start before the given character offset."""
        return int(
            np.searchsorted(self._starts, self._characters.bounds[text_index] + offset)
            - self.bounds[text_index]
        )

    def gaps(self) -> np.ndarray:
        """Return the distance in tokens to each token's previous occurrence in its text, or 0 if there is none."""
        order = np.lexsort((self.values, self.text))
        is_repeat = (np.diff(self.values[order]) == 0) & (
            np.diff(self.text[order]) == 0
        )
        gaps = np.zeros(len(order), np.int64)
        gaps[order[1:][is_repeat]] = np.diff(order)[is_repeat]
        return gaps


class Lexicon:
    """Classifies tokens by kind. Unknown capitalised words are treated as names."""

    def __init__(self) -> None:
        words = Tokens(list(_LEXICON.values()))
        self._words = HashIndex(words.values)
        self._kinds = np.array(list(_LEXICON), np.int8)[
            words.text[np.argsort(words.values)]
        ]
        self._ones, self._tens, self._scales = (
            Tokens([group]).values for group in (_ONES, _TENS, _SCALES)
        )

    def kinds(self, tokens: Tokens) -> np.ndarray:
        kinds = tokens.is_number * np.int8(NUMBER) + tokens.is_capitalised * np.int8(
            NAME
        )
        token_indices, word_indices = self._words.find(tokens.values)
        kinds[token_indices] = self._kinds[word_indices]
        return kinds

    def continuations(self, tokens: Tokens, kinds: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that continue a number, as in `twenty-five`, `3 million` and `hundred ten`."""
        candidates = np.flatnonzero((kinds[:-1] == NUMBER) & (kinds[1:] == NUMBER)) + 1
        candidates = candidates[
            ~tokens.is_number[candidates]
            & (tokens.text[candidates - 1] == tokens.text[candidates])
        ]
        first = tokens.values[candidates - 1]
        second = tokens.values[candidates]
        has_scale = np.isin(first, self._scales) | np.isin(second, self._scales)
        return candidates[
            has_scale | (np.isin(first, self._tens) & np.isin(second, self._ones))
        ]


class Templates:
    """Template windows and their slot values for a batch of text chunks."""

    def __init__(
        self, chunks: TextChunks, lexicon: Lexicon, previous: "Templates | None" = None
    ) -> None:
        """`previous` is the preceding batch, required when the first chunk continues that batch's last text."""
        self.stretches = chunks
        self.tokens = Tokens(chunks.texts)
        self.kinds = lexicon.kinds(self.tokens)
        if len(continuations := lexicon.continuations(self.tokens, self.kinds)):
            self.tokens.join(continuations)
            self.kinds = np.delete(self.kinds, continuations)
        self._tokens_before = np.zeros(len(chunks.texts), np.int64)
        if chunks.starts[0] > 0:
            last_index = len(previous.stretches.texts) - 1
            offset = chunks.starts[0] - previous.stretches.starts[-1]
            self._tokens_before[0] = previous._tokens_before[
                last_index
            ] + previous.tokens.count_before(last_index, offset)
        placeholders = self.kinds.astype(np.uint64)
        self._hashers = [
            SpanHasher(np.where(self._is_slot(view), placeholders, self.tokens.values))
            for view in _TOKEN_KIND_VIEWS
        ]

    def places(self, token_indices: np.ndarray) -> np.ndarray:
        """Convert batch token indices to token positions within their full texts."""
        chunk_indices = self.tokens.text[token_indices]
        return (
            token_indices
            - self.tokens.bounds[chunk_indices]
            + self._tokens_before[chunk_indices]
        )

    def sliding(self, length: int) -> Iterator[Windows]:
        """Return all sliding windows of `length` tokens."""
        text_indices = self.tokens.text
        starts = np.flatnonzero(
            text_indices[length - 1 :]
            == text_indices[: max(0, len(text_indices) - length + 1)]
        )
        return self._in_all_views(starts, np.full(len(starts), length))

    def whole(self, shorter_than: int) -> Iterator[Windows]:
        """Return a whole-text window for each text with at least one and fewer than `shorter_than` tokens."""
        lengths = np.diff(self.tokens.bounds)
        is_short = (lengths > 0) & (lengths < shorter_than) & (self._tokens_before == 0)
        return self._in_all_views(self.tokens.bounds[:-1][is_short], lengths[is_short])

    def slots(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot count per window and the slots' token indices, flattened in window order."""
        offsets = np.arange(windows.lengths.max(initial=0))
        token_indices = np.minimum(
            windows.starts[:, None] + offsets, len(self.kinds) - 1
        )
        is_slot = self._is_slot(windows.view)[token_indices] & (
            offsets < windows.lengths[:, None]
        )
        return is_slot.sum(axis=1), token_indices[is_slot]

    def anchored(self, windows: Windows) -> Iterator[Windows]:
        """Yield the windows that are at least half slots, anchored once on each non-overlapping token pair.

        Two windows with the same template that match in over half their tokens must match in a full pair, so they
        share a hash.
        """
        if windows.view == LITERAL:
            return
        slot_prefix_sums = np.r_[0, self._is_slot(windows.view).cumsum()]
        n_slots = (
            slot_prefix_sums[windows.starts + windows.lengths]
            - slot_prefix_sums[windows.starts]
        )
        windows = windows.where(2 * n_slots >= windows.lengths)
        for offset in range(0, windows.lengths.max(initial=0), 2):
            eligible = windows.where(windows.lengths > offset)
            pair_hashes = self._hashers[0](
                eligible.starts + offset,
                eligible.starts + np.minimum(offset + 2, eligible.lengths),
            )
            yield eligible._replace(
                hashes=eligible.hashes ^ (pair_hashes * np.uint64(offset + 3)),
                anchored=True,
            )

    def _is_slot(self, view: int) -> np.ndarray:
        return (self.kinds != LITERAL) & (self.kinds <= view)

    def _in_all_views(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Windows]:
        """Yield the windows for each view, skipping those whose hash is unchanged from the previous view."""
        ends, previous = starts + lengths, None
        for view, hasher in zip(_TOKEN_KIND_VIEWS, self._hashers):
            windows = Windows(view, starts, lengths, hasher(starts, ends))
            yield (
                windows
                if previous is None
                else windows.where(np.flatnonzero(windows.hashes != previous.hashes))
            )
            previous = windows


def _character_class(character: str) -> int:
    if character.isdecimal():
        return _DIGIT
    if not character.isalpha():
        return _OTHER
    # Kana and Chinese characters are written without spaces, so each is a token.
    return _IDEOGRAPH if 0x3040 <= ord(character) <= 0x9FFF else _LETTER

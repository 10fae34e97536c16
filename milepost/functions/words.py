"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

# Word characters, written as the body of a regex character class. Java's predefined class for ASCII letters,
# digits and underscore is faster than the equivalent explicit ranges.
ASCII_WORD_CHARS = r"\w"
UNICODE_WORD_CHARS = r"\p{L}\p{M}\p{Nd}_"


def words(text: Column | str, word_chars: str = ASCII_WORD_CHARS) -> Column:
    """Lowercase the text and tokenize it into an array of maximal runs of `word_chars`."""
    return regexp_extract_all(lower(text), lit(f"[{word_chars}]+"), 0)

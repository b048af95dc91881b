"""Column expressions for counts, tokens and n-grams of listing text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    zip_with,
)

# Matches Unicode whitespace and the four ASCII separator control characters.
WHITESPACE_PATTERN = r"(?U:[\s\x1c-\x1f])"
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
DIGIT_PATTERN = r"[\p{Nd}⁰¹²³⁴-⁹₀-₉]"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Matches a number in any script, plus enough trailing characters to cover the longest unit name.
NUMBER_PHRASE_PATTERN = rf"\p{{N}}[\p{{N}}.]*+{WHITESPACE_PATTERN}*+\P{{N}}{{0,8}}+"


def text_len(text: Column) -> Column:
    """Return the text length in code points."""
    return length(text).cast("bigint")


def num_words(text: Column) -> Column:
    """Count whitespace-separated words. Splitting is several times faster than matching each word."""
    return array_size(array_remove(split(text, WHITESPACE_PATTERN), "")).cast("bigint")


def num_digits(text: Column) -> Column:
    """Count decimal digits in any script, including superscripts and subscripts."""
    return regexp_count(extract_number_phrases(text), lit(DIGIT_PATTERN)).cast("bigint")


def extract_number_phrases(text: Column) -> Column:
    """Extract every number along with the characters that directly follow it, joined by '|'.

    Spark evaluates a common subexpression once per row, so all digit-based rules share one scan of the text.
    """
    return array_join(regexp_extract_all(text, lit(NUMBER_PHRASE_PATTERN), 0), "|")


def first_token(text: Column) -> Column:
    """Return the first word (usually the brand), preserving case, or '' for blank text."""
    return regexp_extract(text, WORD_PATTERN, 0)


def tokenize(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def word_ngrams(tokens: Column, ngram_range: tuple[int, int] = (1, 2)) -> Column:
    """Return all space-joined word n-grams for each n in the inclusive `ngram_range`.

    `tokens` is evaluated several times, so pass a named column rather than an expensive expression.
    """

    def build_ngrams(n: int) -> Column:
        if n == 1:
            return tokens
        num_ngrams = greatest(size(tokens) - n + 1, lit(0))
        prefixes = F.slice(build_ngrams(n - 1), 1, num_ngrams)
        last_tokens = F.slice(tokens, n, num_ngrams)
        return zip_with(
            prefixes, last_tokens, lambda prefix, token: concat(prefix, lit(" "), token)
        )

    min_n, max_n = ngram_range
    return concat(*(build_ngrams(n) for n in range(min_n, max_n + 1)))

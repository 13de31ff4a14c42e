"""Column expressions for cleaning post text.

Every function takes and returns a ``Column`` built from Spark's native
string, regex and higher-order array functions, so a whole cleaning job is
one projection inside the JVM: no Python UDF, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.split() and str.strip() treat as whitespace:
# \t \n \x0b \x0c \r, \x1c-\x1f, space, \x85, \xa0, \u1680, \u2000-\u200a,
# \u2028, \u2029, \u202f, \u205f and \u3000, written as a Java regex class.
# Those up to \xa0 stand one by one, which Java looks up in a table; the others
# are tried only for characters in the range that holds them all.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x{85}\xA0"
    r"[\u1680-\u3000&&[\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]]]"
)

# Span from the first letter to the last letter (letters: Unicode category L).
_LETTER_SPAN = r"(?s)\p{L}(?:.*\p{L})?"

# Endings that make one word an inflection of another.
INFLECTION_ENDINGS = ["'s", "s", "es", "ing", "ed", "d"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_field(value) -> Column:
    """The text before the first comma (the whole value without a comma)."""
    return F.substring_index(_col(value), ",", 1)


def extract_polarity(value) -> Column:
    """Polarity digit: the second character of the first comma field.

    Null unless that character is an ASCII digit, which rejects empty,
    unquoted, header and byte-order-mark lines.
    """
    ch = F.substring(first_field(value), 2, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def unquoted_field(value, index: int) -> Column:
    """Comma field ``index`` (0-based) without its enclosing double quotes.

    Null when the line has no such field or the field is empty.
    """
    # The last part holds all further fields, which needn't be told apart.
    field = F.get(F.split(_col(value), ",", index + 2), index)
    unquoted = F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    return F.nullif(unquoted, F.lit(""))


def post_id(value) -> Column:
    """The post id: the second comma field without its enclosing quotes."""
    return unquoted_field(value, 1)


def user_handle(value) -> Column:
    """The user handle: the fifth comma field without its enclosing quotes."""
    return unquoted_field(value, 4)


# Creation time as written in the third field: "Sat Mar 02 14:05:11 UTC 2024".
CREATED_AT = r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$"


def _with_creation_time(value, use) -> Column:
    """``use(field)`` of the third field where it reads as a creation time, else null.

    The field is bound as a lambda's variable: as a plain expression it would be
    cut out of the line anew at each of its many uses. Its parts have fixed places.
    """
    times = F.filter(F.array(unquoted_field(value, 2)), lambda field: field.rlike(CREATED_AT))
    return F.get(F.transform(times, use), 0)


def _written_date(field) -> Column:
    return F.try_to_date(F.concat_ws(" ", F.substring(field, 5, 6), F.substring(field, 25, 4)), "MMM dd yyyy")


def created_date(value) -> Column:
    """The UTC calendar date of a post's creation time, or null if unreadable."""
    return _with_creation_time(value, _written_date)


def created_epoch_seconds(value) -> Column:
    """Seconds since 1970-01-01 UTC of a post's creation time, or null.

    Computed from the written date and clock fields, so the session time zone
    never shifts it. Hours above 23 or minutes and seconds above 59 are
    unreadable.
    """
    def seconds(field):
        h, m, s = (F.substring(field, place, 2).cast("long") for place in (12, 15, 18))
        since = F.unix_date(_written_date(field)).cast("long") * 86400 + h * 3600 + m * 60 + s
        return F.when((h <= 23) & (m <= 59) & (s <= 59), since)

    return _with_creation_time(value, seconds)


def binarize_label(polarity) -> Column:
    """Class label: polarity divided by four, rounded down (null stays null)."""
    return F.floor(_col(polarity) / F.lit(4)).cast("int")


def extract_text(value) -> Column:
    """Fields six onward of a comma split, joined by single spaces.

    No quote handling: commas inside the text become spaces and the
    enclosing double quotes stay. Fewer than six fields give ''.
    """
    parts = F.split(_col(value), ",", -1)
    n = F.size(parts)
    return F.when(n < 6, F.lit("")).otherwise(
        F.array_join(F.slice(parts, 6, n - 5), " ")
    )


def lowercase(text) -> Column:
    """Full Unicode lowercasing (context rules such as final sigma included)."""
    return F.lower(_col(text))


def split_whitespace(text) -> Column:
    """Tokens between runs of Unicode whitespace; never yields ''."""
    parts = F.split(_col(text), WHITESPACE_CLASS + "+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def trim_whitespace(text) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        _col(text), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def is_link_or_mention(token) -> Column:
    """True for a token containing 'http' or '@'."""
    return _col(token).contains("http") | _col(token).contains("@")


def blank_link_or_mention(token) -> Column:
    """'' for a token containing 'http' or '@', else the trimmed token."""
    t = trim_whitespace(token)
    return F.when(is_link_or_mention(t), F.lit("")).otherwise(t)


def drop_links_mentions(tokens) -> Column:
    """Blank link and mention tokens, keeping the list's length and order."""
    return F.transform(_col(tokens), blank_link_or_mention)


def strip_non_alpha(text) -> Column:
    """Cut to the span from the first letter to the last ('' without one)."""
    return F.regexp_extract(_col(text), _LETTER_SPAN, 0)


def drop_empty_tokens(tokens) -> Column:
    """Remove '' elements; an all-empty list becomes []."""
    return F.filter(_col(tokens), lambda t: t != F.lit(""))


def join_tokens(tokens) -> Column:
    """Join with exactly one space between neighbours."""
    return F.array_join(_col(tokens), " ")


def cleaned_tokens(text) -> Column:
    """Lowercase, split, drop links and mentions, strip edges, drop blanks.

    Tokens split at whitespace hold none, so there is none to trim. Blanks at
    the ends of the text go with those that stripping leaves.
    """
    tokens = F.filter(F.split(lowercase(text), WHITESPACE_CLASS + "+", -1), lambda t: ~is_link_or_mention(t))
    return drop_empty_tokens(F.transform(tokens, strip_non_alpha))


def clean_sentence(text) -> Column:
    """The cleaned sentence of a post text (the body of ``clean_corpus``)."""
    return join_tokens(cleaned_tokens(text))


def normalize_word(word) -> Column:
    """Lowercase, trim and strip a word to its letter span for comparisons."""
    return strip_non_alpha(lowercase(_col(word)))


def _is_inflection_normalized(a: Column, b: Column) -> Column:
    endings = F.array(*[F.lit(e) for e in INFLECTION_ENDINGS])
    return (a == b) | F.exists(endings, lambda e: a == F.concat(b, e))


def is_inflection(a, b) -> Column:
    """True when normalised ``a`` is normalised ``b`` or ``b`` plus an ending.

    Null when either side is null.
    """
    a, b = _col(a), _col(b)
    na, nb = normalize_word(a), normalize_word(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(
        _is_inflection_normalized(na, nb)
    )


def same_word(a, b) -> Column:
    """``is_inflection`` in either direction; null when a side is null."""
    a, b = _col(a), _col(b)
    na, nb = normalize_word(a), normalize_word(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(
        _is_inflection_normalized(na, nb) | _is_inflection_normalized(nb, na)
    )


def inflection_keys(normalized) -> Column:
    """Every normalised entry that can be ``same_word`` as this normalised word.

    Those are the word itself, the word plus each ending, and the word minus
    each ending it ends with (the stem may be empty). Looking these keys up
    with an equi-join replaces a nested-loop scan of the word list.
    """
    w = _col(normalized)
    grown = [F.concat(w, F.lit(e)) for e in INFLECTION_ENDINGS]
    cut = [
        F.when(w.endswith(e), w.substr(F.lit(1), F.length(w) - F.lit(len(e))))
        for e in INFLECTION_ENDINGS
    ]
    keys = F.array(w, *grown, *cut)
    return F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))


def space_words(sentence) -> Column:
    """Split on each single space, keeping case and empty strings."""
    return F.split(_col(sentence), " ", -1)

"""First-match lookup of words in an ordered word list, up to inflection.

A word matches an entry when, after lowercasing and cutting both to their
letter spans, one is the other or the other plus one of the endings 's, s,
es, ing, ed, d. Instead of testing every (word, entry) pair, each word is
expanded to the few normalised entries it could match (``inflection_keys``)
and looked up with an equi-join against the list reduced to its earliest
entry per normalised form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import inflection_keys, normalize_word, trim_whitespace

# Word lists at or below this many distinct normalised entries are
# broadcast; larger lists take a shuffle join.
BROADCAST_MAX_ENTRIES = 2_000_000


def entry_index(word_list: DataFrame) -> DataFrame:
    """``key, pos, entry``: the earliest list entry for each normalised form.

    ``entry`` is the list line with surrounding whitespace removed.
    """
    keyed = word_list.select(
        normalize_word(F.col("entry")).alias("key"),
        "pos",
        trim_whitespace(F.col("entry")).alias("entry"),
    )
    return keyed.groupBy("key").agg(
        F.min("pos").alias("pos"), F.min_by("entry", "pos").alias("entry")
    )


def _maybe_broadcast(index: DataFrame) -> DataFrame:
    n = index.count()
    return F.broadcast(index) if n <= BROADCAST_MAX_ENTRIES else index


def lookup(words: DataFrame, word_list: DataFrame, id_col: str, word_col: str) -> DataFrame:
    """``id_col, match``: first entry in list order that is the same word.

    ``match`` is null when no entry matches or the word is null. The list
    index is broadcast only after its size is checked.
    """
    index = _maybe_broadcast(entry_index(word_list))
    keys = words.select(
        id_col, F.explode_outer(inflection_keys(normalize_word(F.col(word_col)))).alias("key")
    )
    hits = keys.join(index, "key", "left")
    return hits.groupBy(id_col).agg(F.min_by("entry", "pos").alias("match"))


def matched_counts(
    counts: DataFrame, word_list: DataFrame, word_col: str, group_cols, count_col: str
) -> DataFrame:
    """Counted words mapped to their first matching list entry.

    ``counts`` holds one row per (``word_col``, ``*group_cols``) with a
    count; returns ``entry, *group_cols, count_col`` summed over the words
    that match each entry. Words are looked up straight from the count rows,
    so no separate distinct-word table is built and joined back, and words
    without a match drop out at the join.
    """
    g = list(group_cols)
    index = _maybe_broadcast(entry_index(word_list))
    keyed = counts.select(
        word_col, *g, count_col,
        F.explode(inflection_keys(normalize_word(F.col(word_col)))).alias("key"),
    )
    best = keyed.join(index, "key").groupBy(word_col, *g).agg(
        F.min_by("entry", "pos").alias("entry"), F.max(count_col).alias(count_col)
    )
    return best.groupBy("entry", *g).agg(F.sum(count_col).cast("long").alias(count_col))

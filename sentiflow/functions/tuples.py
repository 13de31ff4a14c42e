"""Codec for labelled sentences stored as Python tuple-literal text.

A stored line looks like ``(1, 'good day')`` or ``(0, "can't sleep")``.
Decoding never evaluates the line: a regular expression checks the exact
shape (a 0/1 label and one string literal) and the string escapes are
decoded with native Spark expressions (``unhex`` + ``decode`` for ``\\x``,
``\\u``, ``\\U`` and octal escapes). Encoding produces the canonical form
Python's ``repr`` gives, so a written line decodes back to the same pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS

# '(' label ',' spaces [u|U] quoted-literal ')' with optional spaces inside the
# brackets. Group 1: label, group 2: the literal including its quotes.
# The literal is written as an unrolled loop with possessive quantifiers, so
# Java's regex engine recurses once per escape rather than once per character.
TUPLE_LINE = (
    r"^\( *([01]), *[uU]?"
    r"('[^'\\\r\n]*+(?:\\[\s\S][^'\\\r\n]*+)*+'"
    r"|\"[^\"\\\r\n]*+(?:\\[\s\S][^\"\\\r\n]*+)*+\")"
    r" *\)$"
)

# One escape sequence, or a run of characters without a backslash.
_ESCAPE_PIECES = (
    r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}"
    r"|N\{[^}]*\}|[\s\S])|[^\\]+"
)

# Single-character escapes of Python string literals and what they stand for.
_SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\x0b",
}

# Characters Python's repr() writes as escapes: categories Cc, Cf, Cs, Co, Cn,
# Zl, Zp and Zs except the ASCII space.
_NOT_PRINTABLE = r"\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}"
_NEEDS_ESCAPE = rf"[\\'\"{_NOT_PRINTABLE}&&[^ ]]"
_ORDINARY = r"[^\\'\"\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}[\p{Zs}&&[^ ]]]"
_ENCODE_PIECES = rf"{_ORDINARY}++|[\s\S]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_whitespace(value) -> Column:
    """Remove trailing Unicode whitespace (stored lines may end in spaces or a carriage return)."""
    return F.regexp_replace(_col(value), WHITESPACE_CLASS + "+$", "")


def tuple_literal(value) -> Column:
    """The quoted literal of a well-formed line (quotes kept), else ''.

    A literal is at least its two quotes long, so '' marks a rejected line.
    """
    return F.regexp_extract(strip_trailing_whitespace(value), TUPLE_LINE, 2)


def tuple_label(value) -> Column:
    """The 0/1 label of a well-formed line, else null."""
    line = strip_trailing_whitespace(value)
    return F.nullif(F.regexp_extract(line, TUPLE_LINE, 1), F.lit("")).cast("int")


def _named_char(p: Column) -> Column:
    """Character for a ``\\N{name}`` escape via ``Character.codePointOf``."""
    name = p.substr(F.lit(4), F.length(p) - F.lit(4))
    cp = F.call_function(
        "try_reflect", F.lit("java.lang.Character"), F.lit("codePointOf"), name
    ).cast("long")
    return F.when(
        cp.isNotNull(), F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    )


def _decode_piece(p: Column) -> Column:
    """Decoded text of one piece; null for an escape Python rejects."""
    second = F.substring(p, 2, 1)
    n = F.length(p)
    branch = F.when(~p.startswith("\\"), p)
    for esc, ch in _SIMPLE_ESCAPES.items():
        branch = branch.when(p == F.lit(esc), F.lit(ch))
    u32 = F.conv(F.substring(p, 3, 8), 16, 10).cast("long")
    # Halves of a surrogate pair are no characters, and UTF-8 cannot hold them.
    code = F.when((second == "u") & (n == 6), F.conv(F.substring(p, 3, 4), 16, 10).cast("long")).when((second == "U") & (n == 10), u32)
    return (
        branch.when(code.between(0xD800, 0xDFFF), F.lit(None).cast("string"))
        .when(
            (second == "x") & (n == 4),
            F.decode(F.unhex(F.concat(F.lit("00"), F.substring(p, 3, 2))), "UTF-16BE"),
        )
        .when((second == "u") & (n == 6), F.decode(F.unhex(F.substring(p, 3, 4)), "UTF-16BE"))
        .when(
            (second == "U") & (n == 10) & (u32 <= F.lit(0x10FFFF)),
            F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32"),
        )
        .when(second.isin("x", "u", "U"), F.lit(None).cast("string"))
        .when(second.rlike("^[0-7]$"), F.decode(
            F.unhex(F.lpad(F.conv(F.substring(p, 2, 3), 8, 16), 4, "0")), "UTF-16BE"
        ))
        .when(p.startswith("\\N{"), _named_char(p))
        .when(second == "N", F.lit(None).cast("string"))
        .otherwise(p)
    )


def decode_literal(literal) -> Column:
    """The string a quoted literal stands for; null for '' or a bad escape."""
    lit = F.nullif(_col(literal), F.lit(""))
    body = lit.substr(F.lit(2), F.length(lit) - F.lit(2))
    pieces = F.transform(
        F.regexp_extract_all(body, F.lit(_ESCAPE_PIECES), 0), _decode_piece
    )
    decoded = F.when(
        F.exists(pieces, lambda x: x.isNull()), F.lit(None).cast("string")
    ).otherwise(F.array_join(pieces, ""))
    return F.when(lit.isNull(), F.lit(None).cast("string")).when(
        ~body.contains("\\"), body
    ).otherwise(decoded)


def decoded_sentence(value) -> Column:
    """The decoded string of a well-formed line; null for any other line."""
    return decode_literal(tuple_literal(value))


def _escape_piece(p: Column, quote: Column) -> Column:
    cp = F.ascii(p)
    hexcp = F.lower(F.hex(cp))
    special = p.rlike(f"^{_NEEDS_ESCAPE}$")
    return (
        F.when(~special, p)
        .when(p == F.lit("\\"), F.lit("\\\\"))
        .when(p == quote, F.concat(F.lit("\\"), p))
        .when(p.isin("'", '"'), p)
        .when(p == F.lit("\t"), F.lit("\\t"))
        .when(p == F.lit("\n"), F.lit("\\n"))
        .when(p == F.lit("\r"), F.lit("\\r"))
        .when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(hexcp, 2, "0")))
        .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(hexcp, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(hexcp, 8, "0")))
    )


def quoted_string(s) -> Column:
    """Python's canonical quoted form of a string (as ``repr`` writes it)."""
    s = _col(s)
    quote = F.when(s.contains("'") & ~s.contains('"'), F.lit('"')).otherwise(F.lit("'"))
    pieces = F.regexp_extract_all(s, F.lit(_ENCODE_PIECES), 0)
    escaped = F.when(s.rlike(_NEEDS_ESCAPE), F.array_join(
        F.transform(pieces, lambda p: _escape_piece(p, quote)), ""
    )).otherwise(s)
    return F.concat(quote, escaped, quote)


def writable(label, sentence) -> Column:
    """True when the pair can be written: a 0/1 label and a non-null sentence."""
    return _col(label).isin(0, 1) & _col(sentence).isNotNull()


def tuple_line(label, sentence) -> Column:
    """``(label, 'sentence')`` in canonical tuple-literal text; null if unwritable."""
    label, sentence = _col(label), _col(sentence)
    return F.when(
        writable(label, sentence),
        F.concat(F.lit("("), label.cast("string"), F.lit(", "), quoted_string(sentence), F.lit(")")),
    )

"""Text cleaning expressions.

Stripping follows the Unicode White_Space property, not only ASCII spaces,
because records arrive padded with tabs, line breaks and no-break spaces.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Exact tokens that earlier tooling wrote for missing values.
MISSING_TOKENS = ("None", "nan", "NaN")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays.

    Trimming a set of characters looks at every character of a text, so texts that begin
    and end with a visible ASCII character, most of them, are passed on as they are.
    """
    last = F.substring(c.cast("binary"), -1, 1)
    visible = (c >= "!") & (c < "\x7f") & (last >= F.lit("!").cast("binary")) & (last < F.lit("\x7f").cast("binary"))
    return F.when(visible, c).otherwise(F.trim(c, F.lit(UNICODE_WHITESPACE)))


def clean_text(c: Column) -> Column:
    """Silver text rule: strip, then null and the missing tokens become ''."""
    s = strip_ws(c)
    return F.when(s.isNull() | s.isin(*MISSING_TOKENS), F.lit("")).otherwise(s)


def bounded_text(c: Column, n: int | None = None) -> Column:
    """Gold text rule: strip; '' and the missing tokens become NULL; cut to n characters."""
    s = strip_ws(c)
    s = F.when((s == "") | s.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(s)
    if n is not None:
        s = F.substring(s, 1, n)
    return s


def like_escape_backslash(term: str) -> str:
    """Make a search term safe for LIKE: a backslash is literal, % and _ stay wildcards."""
    return term.replace("\\", "\\\\")


@cache
def _accented() -> tuple[str, str]:
    """Letters with accents in lower case, and the same letters without."""
    accented, plain = [], []
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", c)
        if len(parts) > 1 and c == c.lower():
            base = [p for p in parts if unicodedata.category(p) != "Mn"]
            if len(base) == 1 and base[0].isalpha():
                accented.append(c)
                plain.append(base[0])
    return "".join(accented), "".join(plain)


def without_accents(c: Column) -> Column:
    """Lower-case text without accents, be they part of a letter or characters of their own."""
    return F.regexp_replace(F.translate(F.lower(c), *_accented()), r"\p{Mn}+", "")


def words(c: Column) -> Column:
    """The longest runs of letters and digits of a text, in lower case and without accents; none for a null text."""
    return F.regexp_extract_all(without_accents(F.coalesce(c, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def accented_words(c: Column) -> Column:
    """The texts that `words` makes its words of: in lower case, accents included."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*"), F.lit(0))


def words_starting_like(found: Column, terms: Sequence[str]) -> Column:
    """Of `accented_words`, those that start with the first letter of a term, without accents.

    Taking accents off a whole text is slow, and few of its words can equal a term.
    """
    first = {t[0] for t in terms}
    first |= {accented for accented, plain in zip(*_accented()) if plain in first}
    return F.transform(F.filter(found, lambda w: F.substring(w, 1, 1).isin(*sorted(first))), without_accents)

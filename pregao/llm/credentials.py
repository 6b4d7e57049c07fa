"""Secrets in texts: fixed patterns, and values beside credential words that are too costly to guess.

A value that follows a word such as "password" is a secret only if an attacker
would need many guesses for it. Its cost is that of the cheapest way to cut it
into common words, dates, repeats, keyboard walks and single characters.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "credential")
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: A credential word, what joins it to its value, and the value.
CONTEXT = re.compile(
    r"(?:passw(?:or)?d|pass(?:phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[ _-]?key)[\"']?"
    r"(?:\s?(?P<sign>[:=]{1,2}>?)\s?|\s(?:is\s|was\s)?)[\"']?(?P<value>[^\s\"'<>,;]{6,})",
    re.IGNORECASE | re.ASCII,
)

#: Powers of ten of guesses from which on a value counts as a secret.
COSTLY = 8.0
#: Words whose rank by frequency is known to an attacker, the fewest texts that hold one, and the longest of them.
WORDS, FEWEST, LONGEST = 20_000, 20, 20
#: Keys that follow each other on a keyboard, in rows and in columns, and in the alphabet.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz2wsx3edc4rfv5tgb6yhn7ujm", "abcdefghijklmnopqrstuvwxyz")
STEPS = frozenset(pair for row in WALKS for a, b in zip(row, row[1:]) for pair in (a + b, b + a))
#: Capitals, and the digits and signs that stand in for letters.
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
PLAIN = str.maketrans(ascii_uppercase + "013457@$", ascii_lowercase + "oleastas")
YEAR = re.compile(r"(?:19|20)[0-9]{2}")
DATE = re.compile(r"(?:19|20)[0-9]{2}([-./]?)[01][0-9]\1[0-3][0-9]|[0-3][0-9]([-./]?)[01][0-9]\2(?:19|20)[0-9]{2}")
YEARS, DAYS = 200, 366


def common_words(docs: DataFrame, limit: int = WORDS, fewest: int = FEWEST) -> dict[str, int]:
    """The words of three or more letters a-z that most texts hold, with their rank from 1.

    Counted over all texts; only the `limit` most frequent ones leave the cluster. Words of
    fewer than `fewest` texts are left out, since parts of random values are among them.
    """
    words = F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))
    counted = docs.select(F.explode(words).alias("word")).where(F.length("word").between(3, LONGEST)).groupBy("word").count().where(F.col("count") >= fewest)
    return {r.word: k for k, r in enumerate(counted.orderBy(F.desc("count"), "word").limit(limit).collect(), 1)}


def _character(c: str) -> float:
    return math.log10(10 if "0" <= c <= "9" else 26 if c.isascii() and c.isalpha() else 33)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Power of ten of the guesses that the cheapest segmentation of a value needs.

    Takes time in proportion to the length of the value.
    """
    plain, lower = value.translate(PLAIN), value.translate(LOWER)
    best = [0.0] + [math.inf] * len(value)
    same = walk = 0
    for at, c in enumerate(value):
        # Spans that end with this character: the character, a repeat, a walk, a word.
        end = at + 1
        if at and c != value[at - 1]:
            same = at
        if at and lower[at - 1:end] not in STEPS:
            walk = at
        cost = min(best[end], best[at] + _character(c))
        if end - same > 2:
            cost = min(cost, best[same] + _character(c) + math.log10(end - same))
        if end - walk > 2:
            cost = min(cost, best[walk] + math.log10(len(STEPS) * (end - walk)))
        for start in range(max(0, end - LONGEST), end - 2):
            rank = ranks.get(plain[start:end])
            if rank:
                # Capitals and stand-ins double the guesses for a word.
                altered = plain[start:end] != value[start:end]
                cost = min(cost, best[start] + math.log10(rank * (1 + altered) + 1))
        best[end] = cost
        # Dates are found from their first digit, before anything that follows them is priced.
        if c in "0123":
            for pattern, many in ((YEAR, YEARS), (DATE, YEARS * DAYS)):
                if m := pattern.match(value, at):
                    best[m.end()] = min(best[m.end()], best[at] + math.log10(many))
    return best[-1]


def spans(text: str | None, ranks: dict[str, int]) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text by start, then kind; places are code points, the end exclusive.

    assign, access and hex cover whole matches of their patterns. credential
    covers a value beside a credential word that is costly to guess; without
    a colon or equals sign between them the value must hold a digit, since
    prose follows such words too. Null counts as empty.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(kind, *m.span()) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    for m in CONTEXT.finditer(text):
        value = m["value"].rstrip(".:!?)]}")
        if (m["sign"] or re.search("[0-9]", value)) and guess_cost(value, ranks) >= COSTLY:
            found.append(("credential", m.start("value"), m.start("value") + len(value)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_spans(text, ranks: dict[str, int]):
    """Column of the spans of whole texts, given the ranks of common words."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans(t, ranks)] for t in texts], dtype=object)

    return of(text)

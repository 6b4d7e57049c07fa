"""Personal data in texts: anchors found by one automaton, spans grown by small parsers.

An Aho-Corasick automaton finds the characters and words that personal data
cannot be without: at-signs, plus signs, digits, URL schemes and names of
secrets and accounts. From each anchor a parser for its kind grows the span
to its boundaries and checks it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "url", "secret", "account")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A web address that names a user or carries an identifier in its query.
URL = re.compile(r"://[^\s<>\"']*(?:@|[?&](?:user|email|token|session|id)=)[^\s<>\"']*")
URL_END = re.compile(r"[\s<>\"']|$")
#: What follows the name of a secret, up to its value.
SEPARATOR = re.compile(r"[\"']?\s?[=:]\s?[\"']?")
#: The value of a secret; it has at least eight characters and a digit.
VALUE = re.compile(r"[^\s\"',;]*")
DIGIT = re.compile("[0-9]")
ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?))?\s?[:#]?\s?([A-Z]{0,2}[0-9](?:[\x20-]?[0-9A-Z]){6,30})(?![0-9A-Za-z])")
SECRET_NAMES = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key")
ACCOUNT_NAMES = ("iban", "account", "passport", "konto", "cuenta", "compte")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for c in "0123456789":
        found.add_word(c, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for scheme in ("http", "https", "ftp"):
        found.add_word(f"{scheme}://", ("url", len(scheme) + 3))
    for kind, names in (("secret", SECRET_NAMES), ("account", ACCOUNT_NAMES)):
        for name in names:
            for form in (name, name.upper(), name.capitalize()):
                found.add_word(form, (kind, len(name)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(part: str) -> str:
    return "".join(c for c in part if "0" <= c <= "9")


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text by start, then kind; places are code points, the end exclusive.

    Spans of one kind never overlap; those of different kinds can. A
    candidate that fails its check is skipped whole, so the work grows in
    proportion to the text, whatever it repeats. Null counts as empty.
    """
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            # A number is read from its first digit; the others are inside it.
            if at >= free["ip"] and (at == free["ip"] or not "0" <= text[at - 1] <= "9") and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = _digits(m[0])
                take("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif anchor == "plus":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "url":
            if at >= free["url"]:
                # Without a user or identifier from here on, schemes later in the same address have none either.
                m = URL.match(text, last - 2)
                take("url", at, m.end() if m else URL_END.search(text, last + 1).start(), bool(m))
        elif anchor == "secret":
            m = SEPARATOR.match(text, last + 1)
            if m and m.end() >= free["secret"]:
                # If this value is too short or has no digit, so has any that starts inside it.
                start, end = VALUE.match(text, m.end()).span()
                take("secret", start, end, end - start >= 8 and bool(DIGIT.search(text, start, end)))
        elif (m := ACCOUNT.match(text, last + 1)) and m.start(1) >= free["account"]:
            take("account", *m.span(1))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str | None) -> str | None:
    """The text with each personal span, or run of overlapping spans, replaced by its kind in brackets."""
    out, done, open_end = [], 0, -1
    for kind, start, end in spans(text):
        if start >= open_end:
            out += [text[done:start], f"[{kind.upper()}]"]
        open_end = done = max(open_end, end)
    return text if not out else "".join([*out, text[done:]])


def find_spans(text):
    """Column of the spans of whole texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans(t)] for t in texts], dtype=object)

    return of(text)


def mask(text):
    """Column of the masked texts; null stays null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return of(text)

"""Personal data in texts, disguised or not, with spans in the original text.

Plain identifiers are matched in the text as it stands. For disguised ones the text runs through three
transducers, which undo look-alike characters, "at"/"dot" spellings and spelled digits. Each keeps
track of where its output came from, so a match in the normalised text maps back to the characters
that a reader of the original sees.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from shopscope.llm.shared import map_texts

KINDS = ("email", "ip", "card", "phone")

# Latin letters and their look-alikes in the Cyrillic and Greek alphabets, small and capital.
LOOKALIKES = dict(zip("авсԁеһіјкӏмнорԛѕтуѵԝх", "abcdehijklmhopqstyvwx")) | dict(zip("αβεηικνορτυχωγ", "abenikvoptuxwy"))
LOOKALIKES |= dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")) | dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_GLYPH = re.compile("[" + "".join(LOOKALIKES) + "𝐀-𝟿！-～٠-٩۰-۹०-९​-‍⁠﻿­]")
_WORD = "(?<![a-z])(?:" + "|".join(DIGIT_WORDS) + ")(?![a-z])"
# A spelled digit, with what parts it from the next one; in the second pattern, also from figures on either side.
_SPELLED = re.compile(rf"{_WORD}(?:[ ,-]++(?={_WORD}))?", re.I)
_SPELLED_AMID = re.compile(rf"(?:(?<=[0-9])[ ,-]++)?{_WORD}(?:[ ,-]++(?=[0-9]|{_WORD}))?", re.I)
_MIXED = re.compile(rf"[0-9][ ,-]++{_WORD}|{_WORD}[ ,-]++[0-9]", re.I)
_DISGUISE = re.compile(
    r"[ ]?[\[({<][ ]?(?P<at>at)[ ]?[\])}>][ ]?|[ ]?[\[({<][ ]?dot[ ]?[\])}>][ ]?"
    r"|(?<=[a-z0-9])[ ](?P<bare>at)[ ](?=[a-z0-9-]+(?:[ ]dot[ ][a-z0-9-]+)+)|(?<=[a-z0-9])[ ]dot[ ](?=[a-z0-9])", re.I)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost local part, "@" and domain. Searching from the "@" keeps long runs of letters linear."""
    if "@" not in text:
        return
    backwards, last = text[::-1], 0
    for m in _DOMAIN.finditer(text):
        local = _LOCAL_BACKWARDS.match(backwards, len(text) - m.start(), len(text) - last)
        if local:
            yield len(text) - local.end(), m.end()
            last = m.end()


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each identifier, by kind and then start; non-overlapping within a kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return found


class Rewritten:
    """The output of a transducer: ``text``, and the source characters of any span of it."""

    def __init__(self, source: str, pattern: re.Pattern, write: Callable[[re.Match], str]):
        pieces, self._out, self._in, self._changed, at = [], [0], [0], [False], 0
        length = 0

        def add(piece: str, end: int, changed: bool) -> None:
            nonlocal at, length
            pieces.append(piece)
            length += len(piece)
            at = end
            self._changed[-1] = changed
            self._out.append(length)
            self._in.append(end)
            self._changed.append(False)

        for m in pattern.finditer(source):
            add(source[at:m.start()], m.start(), False)
            add(write(m), m.end(), True)
        add(source[at:], len(source), False)
        self.text = "".join(pieces)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where a span of the output lies in the source; a rewritten piece counts as a whole."""
        i, j = bisect_right(self._out, start) - 1, bisect_right(self._out, end - 1) - 1
        first = self._in[i] if self._changed[i] else self._in[i] + start - self._out[i]
        last = self._in[j + 1] if self._changed[j] else self._in[j] + end - self._out[j]
        return first, last


def _plain_glyph(m: re.Match) -> str:
    c = m[0]
    if c >= "𝐀":  # mathematical letters and digits
        c = unicodedata.normalize("NFKC", c)
        return LOOKALIKES.get(c, c)
    return LOOKALIKES.get(c) or (chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else str(int(c)) if c.isdecimal() else "")


def _plain_digits(m: re.Match) -> str:
    return "".join(DIGIT_WORDS[w.lower()] for w in re.findall(r"[A-Za-z]+", m[0]))


def _plain_sign(m: re.Match) -> str:
    return "@" if m["at"] or m["bare"] else "."


def disguised(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that appear only after normalisation, as spans of ``text``.

    Spelled digits are read in each way that makes sense: as words, as digits, and as digits that continue
    the figures beside them. The identifiers' patterns tell which reading holds.
    """
    first: list[Rewritten] = []
    plain = text
    if not text.isascii() and _GLYPH.search(text):
        first.append(Rewritten(text, _GLYPH, _plain_glyph))
        plain = first[-1].text
    low = plain.lower()
    signs = "dot" in low or any(b + "at" in low or b + " at" in low for b in "[({<")
    readings: list[re.Pattern | None] = [None]
    if _SPELLED.search(low):
        readings += [_SPELLED, _SPELLED_AMID] if _MIXED.search(low) else [_SPELLED]
    found: dict[tuple[str, int, int], None] = {}
    for spelled in readings:
        steps, now = [*first], plain
        for pattern, write in ((spelled, _plain_digits), (_DISGUISE if signs else None, _plain_sign)):
            if pattern:
                steps.append(Rewritten(now, pattern, write))
                now = steps[-1].text
        for kind, start, end in identifiers(now) if now != text else ():
            for step in reversed(steps):
                start, end = step.source(start, end)
            found[kind, start, end] = None
    return list(found)


def personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by kind and start.

    A disguised span may overlap plain ones: of an address with one look-alike letter, the rest can be a
    plain address too. Only spans that are plain as a whole aren't repeated.
    """
    text = text or ""
    plain = identifiers(text)
    known = set(plain)
    hidden = [h for h in disguised(text) if h not in known]
    return sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden], key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``spans``: array of (kind, start, end, disguised), by kind and start.

    Positions count code points of the original text, end exclusive. Null and empty texts have no
    spans, repeated rows each get a row, and an empty table gives an empty result.
    """
    def work(texts: list[str | None]) -> dict[str, list]:
        return {"spans": [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in personal_data(t)] for t in texts]}

    return map_texts(docs, text, list(keep), "spans array<struct<kind:string,start:int,end:int,disguised:boolean>>", work)

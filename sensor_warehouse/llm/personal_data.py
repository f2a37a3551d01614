"""Personal data in text, also when its writer disguised it.

Plain identifiers are found in the text itself.  Then three transducers rewrite look-alike and
invisible characters, spelled digits and spelled ``at`` and ``dot``.  Each remembers what it
replaced, so an identifier found in the rewritten text is traced back to the characters that
stand for it in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its first digit: later starts fail for the same reason.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:\x20?[0-9]|-?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters and the Latin letters that they look like.
LOOK_ALIKES = dict(zip(
    "авеікмнорстухѕјԁһАВЕІКМНОРСТУХЅЈαβεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeikmhopctyxsjdhABEIKMHOPCTYXSJabeikvoptuxABEZHIKMNOPTYX"))
#: Dots, hyphens and blanks that stand for the ASCII ones.
LOOK_ALIKES |= {"。": ".", "․": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", " ": " ", " ": " "}
_INVISIBLE = "­​‌‍⁠﻿"
_ODD = re.compile(
    "[" + re.escape("".join(LOOK_ALIKES) + _INVISIBLE) + "٠-٩۰-۹०-९"
    "！-～①-⑨\U0001d400-\U0001d7ff]")

#: Digits zero to nine in English, German, French and Spanish.
DIGIT_WORDS = {w: str(i) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for i, w in enumerate(words.split())}
_SIGNS = {"oh": "0", "plus": "+", "dot": ".", "punkt": ".", "point": ".", "punto": ".", "dash": "-"}
_DIGIT_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_SPOKEN = f"(?:{_DIGIT_WORD}|{'|'.join(_SIGNS)}|[0-9]+)"
_SPELLED = re.compile(rf"(?<!\w)(?:plus\s+)?(?:{_DIGIT_WORD}|[0-9]+)(?:[\s,-]{{1,2}}{_SPOKEN}){{3,}}(?!\w)", re.I)
_TOKEN = re.compile(r"\w+")

_AT, _DOT = "(?:at|arroba|arobase)", "(?:dot|punkt|punto|point)"
_BRACKETED = re.compile(rf"\s*[\[({{<]\s*(?:(?P<at>{_AT}|@)|{_DOT}|\.)\s*[\])}}>]\s*", re.I)
_NAME = r"[A-Za-z0-9_%+-]+"
_SPOKEN_ADDRESS = re.compile(
    rf"(?<![\w.%+-]){_NAME}(?:(?:\.|\s+{_DOT}\s+){_NAME})*(?:\s+{_AT}\s+|@)[A-Za-z0-9-]+(?:(?:\.|\s+{_DOT}\s+)[A-Za-z0-9-]+)+", re.I)
_TOP_LEVEL = re.compile(r"[A-Za-z]{2,}$")
#: Words that announce an address, in English, German, French and Spanish.
CONTACT_WORDS = ("mail", "write", "contact", "reach", "address", "message", "schreib", "kontakt", "adresse", "erreich",
                 "écri", "courriel", "joindre", "correo", "escrib", "escríb", "dirección", "contacto")
_ANNOUNCED = re.compile(rf"(?:{'|'.join(CONTACT_WORDS)})\w*\W(?:[^.!?\n]{{0,24}}\W)?$", re.I)
_SPOKEN_SIGN = re.compile(rf"\s+(?:(?P<at>{_AT})|{_DOT})\s+", re.I)
_SAID_DOT = re.compile(r"\sdot\s", re.I)
# The linear-time matcher knows only ASCII blanks by \s, and no dotless or dotted i as forms of i.
_BLANK = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
_BETWEEN = rf"(?:{_BLANK}|[,-]){{1,2}}"
#: Texts without any of these hold neither an identifier nor a disguise.  Read by a linear-time matcher.
_HINTS = "|".join((
    r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){13}", _ODD.pattern,
    rf"(?:^|[^\pL])(?:(?:{_DIGIT_WORD}){_BETWEEN}{_SPOKEN}|{_SPOKEN}{_BETWEEN}(?:{_DIGIT_WORD}))(?:$|[^\pL\pN_])",
    rf"[\[({{<]{_BLANK}*(?:{_AT}|{_DOT}|\.){_BLANK}*[\])}}>]", rf"{_BLANK}{_DOT}{_BLANK}",
    rf"{_BLANK}{_AT}{_BLANK}+[A-Za-z0-9-]+\.[A-Za-z0-9-]", "[ıİ]"))


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Grow each address from its @ sign, which keeps long texts linear."""
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def find_plain(text: str) -> list[Span]:
    """Identifiers written plainly, ordered by start and then kind."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


class Rewritten:
    """A text with replaced pieces that knows where each piece came from."""

    def __init__(self, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str | None]):
        parts, at, length = [], 0, 0
        self.starts, self.ends, self.sources = [], [], []
        for m in pattern.finditer(text):
            new = replace(m)
            if new is None:
                continue
            length += m.start() - at
            parts += (text[at:m.start()], new)
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            self.sources.append(m.span())
            at = m.end()
        self.text = "".join([*parts, text[at:]]) if parts else text

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Span in the text before the rewrite of what is now ``start`` to ``end``."""
        return self._back(start, 0), self._back(end - 1, 1)

    def _back(self, at: int, side: int) -> int:
        i = bisect_right(self.starts, at) - 1
        while i >= 0 and self.starts[i] == self.ends[i]:  # deleted characters hold nothing
            if at >= self.ends[i]:
                return at - self.ends[i] + self.sources[i][1] + side
            i -= 1
        if i < 0:
            return at + side
        if at < self.ends[i]:
            return self.sources[i][side]
        return at - self.ends[i] + self.sources[i][1] + side


def _plain_character(m: re.Match) -> str:
    c = m[0]
    if c in _INVISIBLE:
        return ""
    return LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", str(unicodedata.digit(c, c)))


def _spoken_digits(m: re.Match) -> str | None:
    tokens = _TOKEN.findall(m[0].lower())
    if sum(t in DIGIT_WORDS for t in tokens) < 2:
        return None
    return "".join(DIGIT_WORDS.get(t) or _SIGNS.get(t, t) for t in tokens)


def _spoken_address(m: re.Match) -> str | None:
    """The address with its signs, unless it reads as ordinary text ("the docs at python.org").

    Only "dot" gives an address away by itself.  A plain dot or a word such as "point" after a spoken
    "at" counts if a contact word stands shortly before.
    """
    if not _TOP_LEVEL.search(m[0]):
        return None
    if "@" not in m[0] and not _SAID_DOT.search(m[0]) and not _ANNOUNCED.search(m.string[max(0, m.start() - 48):m.start()]):
        return None
    return _SPOKEN_SIGN.sub(lambda s: "@" if s["at"] else ".", m[0])


def _sign(m: re.Match) -> str:
    return "@" if m["at"] else "."


def find_disguised(text: str) -> list[Span]:
    """Identifiers that only show once disguises are undone, as spans of ``text``."""
    steps: list[Rewritten] = []

    def apply(pattern: re.Pattern, replace: Callable[[re.Match], str | None]) -> None:
        step = Rewritten(steps[-1].text if steps else text, pattern, replace)
        if step.sources:
            steps.append(step)

    if not text.isascii():
        apply(_ODD, _plain_character)
    apply(_SPELLED, _spoken_digits)
    apply(_BRACKETED, _sign)
    apply(_SPOKEN_ADDRESS, _spoken_address)
    if not steps:
        return []
    found = []
    for kind, start, end in find_plain(steps[-1].text):
        for step in reversed(steps):
            start, end = step.source(start, end)
        found.append((kind, start, end))
    return found


def find_identifiers(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans ``(kind, start, end, disguised)`` in code points, by start and then kind.

    A disguised span is left out where a plain one of its kind covers it.
    """
    if not text:
        return []
    plain = find_plain(text)
    more = {s for s in find_disguised(text)
            if not any(s[0] == p[0] and p[1] <= s[1] and s[2] <= p[2] for p in plain)}
    return sorted([(*s, False) for s in plain] + [(*s, True) for s in more], key=_place)


def hinted(texts: pa.Array) -> pa.Array:
    """Whether each text needs a search at all."""
    return pc.fill_null(pc.match_substring_regex(texts, _HINTS, ignore_case=True), False)


SPANS = "array<struct<kind:string,start:long,end:long,disguised:boolean>>"


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; other columns are ignored.

    A null or empty text has no spans.  Repeated rows are searched each on its own.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def search(batches):
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in find_identifiers(t.as_py())]
                    if hint else [] for t, hint in zip(batch.column(1), hinted(batch.column(1)).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ')}, spans {SPANS}")


def mask_personal_data(text: str | None) -> str | None:
    """Put ``[kind]`` in place of every span; of spans that overlap, the first names the piece."""
    spans = find_identifiers(text)
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop, _ in spans:
        if start >= end:
            parts += (text[end:start], f"[{kind}]")
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def masked(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in ``text`` and ``n_chars`` set anew."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        hints = hinted(pa.array(texts, pa.large_string())).to_pylist()
        return pd.Series([mask_personal_data(t) if hint else t for t, hint in zip(texts, hints)])

    out = docs.withColumn("text", mask("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark, tables: str) -> DataFrame:
    """Counts and a digest of the plain identifiers of every document, and all spans."""
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data_spans(read_table(spark, tables, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(joined_spans(plain), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))

"""Whole records of a reply that broke off or was damaged on the way."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

_SPACE = re.compile(r"[ \t\n\r]*")


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_not_json)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _sign(text: str, at: int, wanted: str) -> int:
    """Place after the next sign, which must be one of ``wanted``."""
    at = _skip(text, at)
    if at == len(text) or text[at] not in wanted:
        raise ValueError("the text ends or is damaged here")
    return at + 1


def _each(text: str, at: int, close: str, read: Callable[[int], int]) -> int:
    """Read the items of the object or array that opens before ``at``; returns the place after its end."""
    if text.startswith(close, _skip(text, at)):
        return _skip(text, at) + 1
    while True:
        at = _sign(text, read(at), "," + close)
        if text[at - 1] == close:
            return at


def whole_records(text: str, key: str = "results") -> list[tuple[int, dict]] | None:
    """Objects in the array under ``key`` that close before the text ends or is damaged.

    Each comes with its place in the array, from 1.  A text that is valid JSON gives None.  If the
    key is repeated the last one counts, and nesting too deep for the decoder counts as damage.
    """
    found: list[tuple[int, dict]] = []

    def value(at: int) -> tuple[object, int]:
        return _DECODER.raw_decode(text, _skip(text, at))

    def member(at: int) -> int:
        name, at = value(at)
        if not isinstance(name, str):
            raise ValueError("a name must be text")
        at = _skip(text, _sign(text, at, ":"))
        if name != key:
            return value(at)[1]
        found.clear()
        if text[at:at + 1] != "[":
            return value(at)[1]
        place = 0

        def element(at: int) -> int:
            nonlocal place
            record, at = value(at)
            place += 1
            if isinstance(record, dict):
                found.append((place, record))
            return at

        return _each(text, at + 1, "]", element)

    try:
        start = _skip(text, 0)
        end = _each(text, start + 1, "}", member) if text[start:start + 1] == "{" else value(start)[1]
        return None if _skip(text, end) == len(text) else found
    except (ValueError, RecursionError):
        return found

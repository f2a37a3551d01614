"""Disguised identifiers, searched and masked in tables."""

import random
import re
import time

import pytest

from sensor_warehouse.llm import personal_data


@pytest.mark.parametrize("text, masked", [  # addresses and numbers made up for the test
    ("write to john at example.com", "write to [email]"),
    ("write to john\u2003at\u2003example.com", "write to [email]"),
    ("ring plus 1 five 5 five 1 two 3 four 5 six 7", "ring [phone]"),
    ("jane dot doe at example dot org", "[email]"),
    ("joe [at] mail (dot) example.com", "[email]"),
])
def test_disguises_pass_the_search_for_hints(spark, text, masked):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [s.disguised for s in personal_data.personal_data_spans(docs).first().spans] == [True]
    assert personal_data.masked(docs).first().text == masked


@pytest.mark.parametrize("text", [
    "See the docs at python.org", "He arrived at 3.15", "She looked at me.Then she left", "It stopped at some point in May",
    "We met at noon point taken", "Write less. The code at github.com has it", "Er kam am Punkt an", "Open at 9 dot 30",
])
def test_ordinary_text_stays(text):
    assert personal_data.mask_personal_data(text) == text


@pytest.mark.parametrize("text, masked", [  # addresses made up for the test
    ("My e-mail address is ann.lee at example.org.", "My e-mail address is [email]."),
    ("Schreiben Sie an max at beispiel punkt de", "Schreiben Sie an [email]"),
    ("contact: joe at example.com, docs at python.org", "contact: [email], docs at python.org"),
])
def test_announced_addresses_are_found(text, masked):
    assert personal_data.mask_personal_data(text) == masked


@pytest.mark.parametrize("text", ["-" * 100_000, "a-" * 50_000, "one " * 25_000, "x at " * 20_000, "1-" * 50_000, "a." * 50_000])
def test_long_runs_take_linear_time(text):
    start = time.perf_counter()
    personal_data.find_identifiers(text)
    assert time.perf_counter() - start < 2


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_definition(text):
    """Plain identifiers by one pattern per kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(kind, *m.span()) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m)]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_plain_identifiers_match_their_definition():
    rng = random.Random(6)
    parts = ["a.b", "@", "x-y", ".", "com", " ", "+", "1", "255", "256", "4111 1111 1111 1111", "-", "(0)", "00", "é", "%", "5500-0000-0000-0004", "12345"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert personal_data.find_plain(text) == by_definition(text), text

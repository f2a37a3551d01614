"""Byte-level BPE: texts to token ids and back, by DuckDB queries inside each Spark partition.

A text is split into words by the vocabulary's pattern.  A word that is no token itself starts as
its bytes.  A recursive query joins neighbouring tokens with the table of merges and contracts each
word's leftmost pair of least rank, until no pair of any word can be merged.  Short words are strings
with a character for each token, long ones have a row for each token.
Ordered aggregations put the ids of a text together, and the bytes of its ids again.

Nothing is shuffled.  A worker handles a few megabytes of text at a time, one text never cut, and
remembers a bounded number of words.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.llm.hashing import text_runs
from sensor_warehouse.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary splits a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"
#: Words whose ids a worker remembers.
REMEMBERED = 500_000
#: Bytes of text handled at a time.
RUN = 2 << 20
#: Bytes of the longest word kept as a string; its places fit into 7 bits.
SHORT = 64
#: Character of the token 0.
FIRST = 0x10000

MERGES = """
CREATE TABLE merges AS
SELECT a.id AS first, b.id AS second, whole.id AS id
FROM (SELECT id, token, unnest(range(2, length(token), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary a ON a.token = whole.token[:cut]
JOIN vocabulary b ON b.token = whole.token[cut + 1:]
"""

# ``place`` is added to ``key``, so that the least key is the leftmost pair of least rank.  Bit 7 marks
# tokens that two unlike pairs sharing a token can both make, as in a-aa-a: they are made one at a time.
PAIRS = f"""
CREATE TABLE pairs AS
SELECT chr({FIRST} + first) || chr({FIRST} + second) AS pair, id::BIGINT << 8 | CASE WHEN id IN (
  SELECT a.id FROM merges a JOIN merges b ON a.id = b.id AND a.second = b.first
  WHERE a.first <> b.first OR a.second <> b.second) THEN 128 ELSE 0 END AS key
FROM merges
"""

CONTRACT_SHORT = f"""
WITH RECURSIVE state(word, tokens) AS (
  SELECT word, tokens FROM short
  UNION ALL
  SELECT word, CASE WHEN least & 128 = 0 THEN replace(tokens, substr(tokens, place, 2), made)
                    ELSE substr(tokens, 1, place - 1) || made || substr(tokens, place + 2) END
  FROM (SELECT word, tokens, least, (least & 127)::INTEGER AS place, chr({FIRST} + (least >> 8)::INTEGER) AS made
        FROM (SELECT word, any_value(tokens) AS tokens, min(key + place) AS least
              FROM (SELECT word, tokens, place, substr(tokens, place, 2) AS pair
                    FROM (SELECT word, tokens, unnest(range(1, length(tokens))) AS place FROM state))
              JOIN pairs USING (pair) GROUP BY word)))
INSERT INTO words
SELECT word, list_transform(range(1, length(tokens) + 1), lambda place: unicode(substr(tokens, place, 1)) - {FIRST})
FROM (SELECT word, arg_min(tokens, length(tokens)) AS tokens FROM state GROUP BY word)
"""

# A contracted pair leaves its new id on the first row and null on the second.  Equal pairs of one
# word are contracted together, every other one where they overlap: a merge never makes a pair of
# lower rank possible, so one at a time would take them in turn.
CONTRACT = """
WITH RECURSIVE state(word, pos, id) USING KEY (word, pos) AS (
  SELECT word, pos, id FROM spelled
  UNION
  (WITH live AS (
     SELECT word, pos, id, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos, row_number() OVER w AS place
     FROM recurring.state WHERE id IS NOT NULL AND word IN (SELECT word FROM state)
     WINDOW w AS (PARTITION BY word ORDER BY pos)),
   pairs AS (
     SELECT word, pos, next_pos, place, merges.id, min(merges.id) OVER (PARTITION BY word) AS least
     FROM live JOIN merges ON first = live.id AND second = next_id),
   leftmost AS (
     SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS chain FROM pairs WHERE id = least),
   chosen AS (
     SELECT word, pos, next_pos, id FROM leftmost
     QUALIFY (place - min(place) OVER (PARTITION BY word, chain)) % 2 = 0)
   SELECT word, pos, id FROM chosen UNION ALL SELECT word, next_pos, NULL FROM chosen))
INSERT INTO words SELECT word, list(id ORDER BY pos) FROM state WHERE id IS NOT NULL GROUP BY word
"""

ENCODE = """
SELECT text, flatten(list(ids ORDER BY place)) AS ids FROM occurrences JOIN words USING (word) GROUP BY text
"""

# Sorted first, as the single thread of the database keeps that order.
DECODE = """
SELECT (place >> 32)::INTEGER AS text, unhex(string_agg(token, '')) AS bytes
FROM (SELECT place, token
      FROM (SELECT text::BIGINT << 32 | generate_subscripts(ids, 1) AS place, unnest(ids) AS id FROM encoded)
      JOIN vocabulary USING (id) ORDER BY place)
GROUP BY 1
"""


def _disputed() -> tuple[set[str], set[str]]:
    r"""Characters that this worker's ``regex`` library counts as ``\p{L}`` or ``\p{N}`` and tiktoken does not.

    The two follow different versions of Unicode, so they would split the newest letters apart.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    return tuple(set(regex.findall(name, every)) - set(bytes(tiktoken.Encoding(
        "bytes", pat_str=name, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)).decode())
        for name in (r"\p{L}", r"\p{N}"))


class Splitter:
    """Splits texts into words as tiktoken does."""

    def __init__(self):
        letters, numbers = _disputed()
        self.disputed = letters | numbers
        self.plain = regex.compile(SPLIT.format(letter=r"\p{L}", number=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
        beside = "".join(sorted(self.disputed)) or "\0"
        self.exact = regex.compile(SPLIT.format(
            letter=rf"[\p{{L}}--[{beside}]]", number=rf"[\p{{N}}--[{beside}]]",
            other=rf"(?:[^\s\p{{L}}\p{{N}}]|[{beside}])"), regex.V1)

    def __call__(self, text: str) -> list[str]:
        known = text.isascii() or self.disputed.isdisjoint(text)
        return (self.plain if known else self.exact).findall(text)


class Vocabulary:
    """Tokens, merges and the words seen so far, in an in-memory database of the worker."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.database = duckdb.connect(config={"threads": 1})  # Spark runs a worker per core
        self._run("CREATE TABLE vocabulary AS SELECT id, hex(token) AS token FROM given", given=pa.table(
            {"token": pa.array(ranks, pa.binary()), "id": pa.array(ranks.values(), pa.int32())}))
        self._run(MERGES)
        self._run(PAIRS)
        self._run("CREATE TABLE words (word INTEGER, ids INTEGER[])")
        self.ranks = ranks
        self.split = Splitter()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_tokens = {b: chr(FIRST + i) for b, i in enumerate(self.byte_ids.tolist())}
        self.numbers: dict[str, int] = {}

    def _run(self, sql: str, **tables: pa.Table) -> None:
        for name, table in tables.items():
            self.database.register(name, table)
        self.database.execute(sql)
        for name in tables:
            self.database.unregister(name)

    def _select(self, sql: str, column: str, rows: int, empty: pa.Array, **tables: pa.Table) -> pa.Array:
        """A column by the number of its text; texts without a row get ``empty``."""
        for name, table in tables.items():
            self.database.register(name, table)
        found = self.database.sql(sql).to_arrow_table()
        for name in tables:
            self.database.unregister(name)
        at = np.full(rows, found.num_rows)
        at[found["text"].to_numpy()] = np.arange(found.num_rows)
        return pa.concat_arrays([*found[column].cast(empty.type).chunks, empty]).take(pa.array(at))

    def _learn(self, words: set[str]) -> None:
        """Find the ids of words not met before."""
        if len(self.numbers) + len(words) > REMEMBERED:
            self.numbers.clear()
            self._run("TRUNCATE words")
        new = [word for word in words if word not in self.numbers]
        numbers = np.arange(len(self.numbers), len(self.numbers) + len(new), dtype=np.int32)
        self.numbers.update(zip(new, numbers.tolist(), strict=True))
        spelled = [word.encode() for word in new]
        ids = [self.ranks.get(word) for word in spelled]
        whole = np.array([i is not None for i in ids], bool)
        self._run("INSERT INTO words SELECT word, [id] FROM whole", whole=pa.table(
            {"word": numbers[whole], "id": pa.array([i for i in ids if i is not None], pa.int32())}))
        short = np.array([len(word) <= SHORT for word in spelled], bool) & ~whole
        self._run(CONTRACT_SHORT, short=pa.table({"word": numbers[short], "tokens": pa.array(
            [spelled[i].decode("latin-1").translate(self.byte_tokens) for i in np.flatnonzero(short)], pa.string())}))
        long = ~whole & ~short
        if long.any():
            self._learn_long(numbers[long], [spelled[i] for i in np.flatnonzero(long)])

    def _learn_long(self, numbers: np.ndarray, spelled: list[bytes]) -> None:
        lengths = np.array([len(word) for word in spelled], np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        self._run(CONTRACT, spelled=pa.table({
            "word": np.repeat(numbers, lengths),
            "pos": (np.arange(len(letters)) - np.repeat(starts, lengths)).astype(np.int32),
            "id": self.byte_ids[letters]}))

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of each text."""
        split = [self.split(text) for text in texts]
        self._learn(set().union(*split))
        word = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int32)
        return self._select(ENCODE, "ids", len(texts), pa.array([[]], pa.list_(pa.int32())), occurrences=pa.table({
            "text": np.repeat(np.arange(len(texts), dtype=np.int32), [len(words) for words in split]),
            "place": np.arange(len(word), dtype=np.int32), "word": word}))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes that each list of token ids stands for."""
        return self._select(DECODE, "bytes", len(ids), pa.array([b""], pa.binary()), encoded=pa.table(
            {"text": np.arange(len(ids), dtype=np.int32), "ids": ids}))


@cache
def _vocabulary(path: str | None) -> Vocabulary:
    """One vocabulary per worker process, shared by the tasks that it runs."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encoded(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document of ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id`` and ``ids``.  A null or empty text has no ids; repeated rows stay repeated.
    Names of special tokens are ordinary text.  ``vocabulary`` is a file of ranks that every worker
    can read; by default it lies in ``TOKENIZER_DIR``.
    """

    def encode(batches):
        tokens = _vocabulary(vocabulary)
        for batch in batches:
            for run in text_runs(batch.column(1), RUN):
                ids = tokens.encode([run.text(i).decode() for i in range(len(run))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first, len(run)), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``bytes``, what the ids of each row of ``doc_id`` and ``ids`` stand for; null ids are none.

    An id that the vocabulary lacks adds nothing.
    """

    def decode(batches):
        known = _vocabulary(vocabulary)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy())
            first = 0
            while first < len(ends):
                before = ends[first - 1] if first else 0
                part = batch.slice(first, max(1, int(np.searchsorted(ends, before + RUN // 4, "right")) - first))
                yield pa.RecordBatch.from_arrays([*part.columns, known.decode(part.column(1))], ["doc_id", "ids", "bytes"])
                first += len(part)

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, bytes binary")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and hash of the token ids of all documents, and the hash of the text decoded from them."""
    return decoded(encoded(read_table(spark, tables, "documents"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))

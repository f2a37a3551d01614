"""Pack tokenised documents into sequences of a fixed length, planned on the length histogram.

Documents longer than a sequence are cut; everything else stays whole.  There are at most as many
lengths as a sequence has tokens, so best-fit packing runs over counts per length in one place,
however many documents there are.  Each document then takes the slot planned for its rank among
the documents of its length.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.hashing import text_runs
from sensor_warehouse.llm.tables import stored, with_rank
from sensor_warehouse.sources.tables import read_table

SEQUENCE = 2048
VOCABULARY = "word_bpe_49k.json"
#: Words whose token ids a worker remembers.
REMEMBERED = 1_000_000
_CLOSING = b".,;:!?)\"%$&*#|"


def _is_plain(word: bytes) -> bool:
    """Whether the word is letters only and already as the vocabulary wants it."""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode("utf-8", "replace")
    return text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)


class WordIds(dict):
    """Packed little-endian token ids of the words seen so far.

    The vocabulary never joins characters across white space, nor letters with punctuation, so
    words can be encoded apart from their text.  New words are encoded many at a time.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)  # for runs of lower-case letters
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = words
        letters, closed = set(), []
        for word in new:
            stem = word.rstrip(_CLOSING)
            if _is_plain(stem):
                letters.add(stem)
                if len(stem) < len(word):
                    closed.append(word)
            else:
                self[word] = self._encode(word.decode("utf-8", "replace")).tobytes()
        for tail in {word[len(word.rstrip(_CLOSING)):] for word in closed}:
            self[tail] = self._encode(tail.decode()).tobytes()
        ordered = [word for word in letters if word not in self]
        for at in range(0, len(ordered), 256):  # each word ends with a closing token
            part = ordered[at:at + 256]
            ids = np.array(self.plain.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids, "<u4")
            packed, start = ids.tobytes(), 0
            for word, end in zip(part, ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist(), strict=True):
                self[word] = packed[start:end]
                start = end
        for word in closed:
            stem = word.rstrip(_CLOSING)
            self[word] = self[stem] + self[word[len(stem):]]


@cache
def word_ids(path: str) -> WordIds:
    """One memory of words per worker process, shared by the tasks that it runs."""
    return WordIds(path)


def _words(text: bytes) -> list[bytes]:
    """Words in lower case, as the vocabulary takes them; names of special tokens stay as written."""
    return (text if b"<|" in text else text.lower()).split()


def tokenized_pieces(docs: DataFrame, sequence: int = SEQUENCE, vocabulary: str | None = None) -> DataFrame:
    """Cut every document's ids, closed by id 0, into pieces of at most ``sequence`` tokens."""

    def tokenize(batches):
        ids_of = word_ids(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            rows, doc = [], 0
            for run in text_runs(batch.column(1)):
                texts = [_words(run.text(i)) for i in range(len(run))]
                ids_of.learn(set().union(*texts))
                for words in texts:
                    packed = b"".join(map(ids_of.__getitem__, words)) + bytes(4)
                    for piece, at in enumerate(range(0, len(packed), 4 * sequence)):
                        part = packed[at:at + 4 * sequence]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    doc += 1
            of, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> np.ndarray:
    """Best-fit decreasing over counts per length.

    Returns runs, one per row: length, first rank, pieces per sequence, first sequence, offset of
    the first piece.  Sequences with equal room are planned together; among the open ones the
    fullest that still fits comes first.
    """
    runs, opened, sequences = [], [], 0  # opened: (room, first sequence, how many)
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            i = bisect_left(opened, (length,))
            if i < len(opened):
                room, first, many = opened.pop(i)
            else:
                room, first, many = sequence, sequences, -(-left // (sequence // length))
                sequences += many
            each = room // length
            full = min(many, left // each)
            parts = [(full, each)] if full else []
            if full < many and left > full * each:
                parts.append((1, left - full * each))
            for bins, pieces in parts:
                runs.append((length, rank, pieces, first, sequence - room))
                if room > pieces * length:
                    insort(opened, (room - pieces * length, first, bins))
                rank, left = rank + bins * pieces, left - bins * pieces
                first, many = first + bins, many - bins
            if many:
                insort(opened, (room, first, many))
    return np.array(runs, np.int64).reshape(-1, 5)


def packed_sequences(docs: DataFrame, sequence: int = SEQUENCE, vocabulary: str | None = None) -> DataFrame:
    """Place of every piece of every document of ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  A null or empty text is one piece with the closing id.  Repeated rows are packed
    once each.  ``vocabulary`` is a tokenizer file that every worker can read; by default it lies
    in ``TOKENIZER_DIR``.
    """
    pieces = stored(tokenized_pieces(docs, sequence, vocabulary), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``sequence`` rows
    runs = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, sequence))
    ranked = with_rank(pieces.withColumn("_id", F.struct("doc_id", "piece")), "length", "_id", "_rank").drop("_id")

    def place(batches):
        plan = runs.value
        plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            run = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            bins, slot = np.divmod(rank - run[:, 1], run[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + bins), pa.array(run[:, 4] + slot * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packing(spark, tables: str) -> DataFrame:
    """Packed sequences of all documents of a table folder."""
    return packed_sequences(read_table(spark, tables, "documents"))

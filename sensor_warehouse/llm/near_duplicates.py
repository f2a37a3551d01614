"""Near-duplicate documents: a Jaccard join over word shingles.

A document's set holds its distinct shingles of five words, with A-Z taken as a-z.  Two documents
are linked when their sets overlap by at least 75 per cent of their union.

1. Documents with equal sets form a class; only its first document goes on.
2. Classes are dealt into neighbourhoods.  Each class has 48 minimum hashes, and every pair of
   them is a key.  Classes that share a key are compared by their minimum hashes, and all that
   are somewhat alike end up in one neighbourhood.  At the threshold two classes miss each other on
   all 24 keys once in 4e8 times, and less the more alike they are.
3. Within a neighbourhood a T-occurrence search over inverted lists finds the exact links.  Short
   lists are merged, the long lists of very common shingles are only probed for the documents
   that the short ones bring up, as in the DivideSkip algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.components import connected_components
from sensor_warehouse.llm.hashing import FOLDED_CODES, mix, text_runs, windows, words
from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
HASHES = 48
#: Documents of one neighbourhood that a task compares at once.
BLOCK = 4096
#: Size of the filter that spares documents without neighbours a shuffle.
FILTER_BITS = 1 << 26
#: Share of equal minimum hashes at which a class joins a neighbourhood, and at which its own
#: neighbours need no comparison with it, as those of the class it joined cover them.
ALIKE, COVERED = 0.25, 0.85
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of texts, the distinct shingles text by text and each text's bounds in them."""
    for run in text_runs(column):
        hashed, bounds = words(run, FOLDED_CODES)
        at, found = windows(hashed, bounds, SHINGLE, True)
        owner = np.repeat(np.arange(len(run), dtype=np.uint64), np.diff(bounds))[at]
        own = found + owner * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(own)
        first = np.ones(len(own), bool)
        first[1:] = own[order][1:] != own[order][:-1]
        keep = np.sort(order[first])
        yield found[keep], np.searchsorted(owner[keep], np.arange(len(run) + 1, dtype=np.uint64))


def _sketches(docs: DataFrame) -> DataFrame:
    """Size, digest and minimum hashes of every document's set."""

    def sketch(batches):
        for batch in batches:
            sizes, digests, others, minima = [], [], [], []
            for found, bounds in shingle_sets(batch.column(1)):
                size = np.diff(bounds)
                full = size > 0
                starts = bounds[:-1][full]
                low = np.zeros((len(size), HASHES), np.uint64)
                one = np.zeros(len(size), np.uint64)
                two = one.copy()
                if len(starts):
                    for j, factor in enumerate(_FACTORS):
                        low[full, j] = np.minimum.reduceat((found ^ (factor >> np.uint64(7))) * factor, starts)
                    one[full] = np.add.reduceat(mix(found), starts)
                    two[full] = np.add.reduceat(mix(found ^ _FACTORS[0]), starts)
                sizes.append(size), digests.append(one), others.append(two), minima.append(low)
            if not sizes:
                continue
            low = np.concatenate(minima)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * HASHES), len(low), [None, pa.py_buffer(low.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes).astype(np.int64)),
                 pa.array(np.concatenate(digests).view(np.int64)), pa.array(np.concatenate(others).view(np.int64)),
                 packed.cast(pa.binary())], ["doc_id", "n_shingles", "one", "two", "minima"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, one long, two long, minima binary")


def _keyed(classes: DataFrame) -> DataFrame:
    """A row for each class and key, with one byte of each minimum hash."""

    def spread(batches):
        for batch in batches:
            n = batch.num_rows
            low = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(n, HASHES)
            keys = mix(low[:, 0::2] * np.uint64(3) + mix(low[:, 1::2]) + np.arange(HASHES // 2, dtype=np.uint64))
            short = (mix(low) & np.uint64(255)).astype(np.uint8)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for j in range(HASHES // 2):
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(HASHES), n, [None, pa.py_buffer(short.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, j].view(np.int64)), pa.array(ids), packed.cast(pa.binary())], ["key", "id", "short"])

    return classes.select("id", "minima").mapInArrow(spread, "key long, id long, short binary")


def _neighbour_links(keyed: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between classes that share a key and are somewhat alike.

    Rows of a key arrive together.  They are held against leaders, and a class that no leader
    covers becomes one.  Leaders are kept while a key lasts, its other rows are not.  A key gives
    fewer links than it has rows and leaders.
    """

    def link(batches):
        last, leaders, groups = None, [], []

        def compare(ids, short, out):
            """Link each row to the first leader like it, and leaders that share a row once."""
            rest, first = np.ones(len(ids), bool), np.full(len(ids), -1)

            def hold(i):
                same = (short == leaders[i][1]).mean(axis=1)
                near = same >= ALIKE
                for other in np.unique(first[near & (first >= 0)]):
                    if groups[other] != groups[i]:
                        out.append((leaders[other][0], leaders[i][0]))
                        groups[:] = [groups[other] if g == groups[i] else g for g in groups]
                new = near & (first < 0)
                first[new] = i
                out.extend((leaders[i][0], x) for x in ids[new] if x != leaders[i][0])
                return same < COVERED

            for i in range(len(leaders)):
                rest &= hold(i)
            while rest.any():
                i = int(np.argmax(rest))
                leaders.append((ids[i], short[i]))
                groups.append(len(groups))
                rest &= hold(len(leaders) - 1)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            ids = batch.column(1).to_numpy()
            short = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, HASHES)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.concatenate([starts[1:], [len(keys)]])
            out: list = []
            for s, e in zip(starts, ends):
                if keys[s] != last:
                    leaders, groups = [], []
                    if e - s == 1 and e < len(keys):
                        continue
                last = keys[s]
                compare(ids[s:e], short[s:e], out)
            if out:
                a, b = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(link, "a long, b long")


class InvertedLists:
    """Sets of one neighbourhood by shingle, for T-occurrence searches."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.size)])
        tokens, self.token = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.size)
        order = np.argsort(self.token, kind="stable")
        self.owner = owner[order]
        self.starts = np.searchsorted(self.token[order], np.arange(len(tokens) + 1))

    def linked(self, i: int, percent: int = PERCENT) -> np.ndarray:
        """Sets that overlap set ``i`` by at least ``percent`` of the union."""
        own = self.token[self.bounds[i]:self.bounds[i + 1]]
        length = self.starts[own + 1] - self.starts[own]
        need = -(-percent * len(own) // 100)
        order = np.argsort(length, kind="stable")
        longest = min(need - 1, int((length > 16 * max(1, np.median(length))).sum()))
        merged, probed = own[order[:len(own) - longest]], own[order[len(own) - longest:]]
        count = np.bincount(self._members(merged), minlength=len(self.size))
        near = np.flatnonzero(count >= need - longest)
        overlap = count[near]
        for token in probed:
            holders = self.owner[self.starts[token]:self.starts[token + 1]]
            at = np.minimum(np.searchsorted(holders, near), len(holders) - 1)
            overlap = overlap + (holders[at] == near)
        return near[100 * overlap >= percent * (len(own) + self.size[near] - overlap)]

    def _members(self, tokens: np.ndarray) -> np.ndarray:
        length = self.starts[tokens + 1] - self.starts[tokens]
        skip = np.repeat(self.starts[tokens] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        return self.owner[skip + np.arange(length.sum())]


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Component of each set, named by its first member, when all links between sets count.

    A link between two components has an end outside the largest, so members of the largest
    never need a search of their own.
    """
    lists, label = InvertedLists(sets), np.arange(len(sets))
    searched = np.zeros(len(sets), bool)
    while True:
        largest = np.bincount(label).argmax()
        left = np.flatnonzero(~searched & (label != largest))
        if not len(left):
            return label
        i = left[0]
        searched[i] = True
        joined = np.unique(label[np.append(lists.linked(i), i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents that may be among ``members`` (column ``node``).

    Most documents have no neighbour.  A bit map of fixed size, marked at the hash of each member,
    drops them before their texts are shuffled; the join that follows is exact.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    marks = (members.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).cast("int").alias("part"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas())  # FILTER_BITS / 64 rows at most
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[marks["part"].to_numpy(int)] = marks["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def keep(batches):
        bits = shared.value
        for batch in batches:
            at = batch.column("place").to_numpy()
            marked = bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
            yield batch.select(["id", "text"]).filter(pa.array(marked.astype(bool)))

    ids = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("node is not null")
    return ids.select(F.col("node").alias("id"), "text", place.alias("place")).mapInArrow(keep, "id long, text string")


def _exact_links(members: DataFrame) -> DataFrame:
    """Links found by exact search in each neighbourhood, at most BLOCK x 2 texts at a time."""
    size = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = (members.join(size, "component").withColumn("mine", block).withColumn("other", other)
             .where("blocks = 1 or mine <> other")
             .select("component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "id", "text"))

    def search(key, table):
        ids, sets = table.column("id").to_numpy(), []
        for chunk in table.column("text").chunks:
            for found, bounds in shingle_sets(chunk):
                sets.extend(np.split(found, bounds[1:-1]))
        label = link_sets(sets)
        return pa.table({"a": ids[label], "b": ids})

    return dealt.groupBy("component", "i", "j").applyInArrow(search, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Component of every document of ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.  Texts that are null, empty or without words have an empty set and are linked with
    nothing.  Repeated texts share a component.  ``doc_id`` must tell the documents apart.
    """
    sketched = stored(_sketches(docs), "sketches")
    classes = (sketched.where("n_shingles > 0").groupBy("one", "two", "n_shingles")
               .agg(F.min(F.struct("doc_id", "minima")).alias("first"))
               .select(F.col("first.doc_id").alias("id"), F.col("first.minima").alias("minima"), "one", "two",
                       F.col("n_shingles").alias("n")))
    classes = stored(classes, "classes")
    around = connected_components(_neighbour_links(_keyed(classes)))
    members = around.join(_likely_members(docs, around), F.col("node") == F.col("id"))
    linked = connected_components(_exact_links(members.select("component", "id", "text")))
    named = (classes.join(linked, F.col("id") == F.col("node"), "left")
             .select("one", "two", "n", F.coalesce("component", "id").alias("component_id")))
    same = (sketched["one"] == named["one"]) & (sketched["two"] == named["two"]) & (F.col("n_shingles") == F.col("n"))
    return sketched.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark, tables: str) -> DataFrame:
    """Near-duplicate component of every document of a table folder."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))

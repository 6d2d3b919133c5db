"""Exact Jaccard self-join of word n-gram sets, reduced to groups of linked texts.

Texts with the same set are one set from the start.  For the rest:

1. **Index lists.**  The codes of a set, in order, are cut into segments by position.  A set with
   more filled segments than linked sets have differing n-grams must agree with each of
   them on a whole segment.  A segment's content is the key of an index list; unlike a single n-gram,
   a key is hardly ever shared by unlike sets, however common its n-grams are.  The few
   sets with too many empty segments are also listed under their lowest n-grams, of which two
   linked sets share at least one.  Lists that hold the same sets count as one list.
2. **Block skipping.**  A list is sorted by set size.  For each set only the block whose sizes can
   reach the threshold is looked at, and within it only sets whose parity sketches
   (a lower bound of the number of differing n-grams) allow a link.  Sketches grow with the sets: a full one
   would allow every link, and long texts that share a passage would become one neighbourhood.
3. **Derived answers.**  A set that was reached from a similar one takes over that set's
   answers: it is compared only with sets that no one in its neighbourhood has reached yet, so n similar sets
   give n - 1 pairs instead of all of them.  Pairs from lists only say which sets belong to one neighbourhood.
4. **Links.**  Within a neighbourhood each set is looked at once, with a sketch that grows with the set, and
   the pairs found are compared exactly.  First blocks of sets are connected, then one set of each group, then every set with
   the closest of each other group, and last all that is left between groups.  So no link is lost, and
   texts that are just too different to link cost comparisons within a task, not rows.

Texts without words have an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import words as W
from paidtrail.llm.components import connected_components
from paidtrail.llm.storage import stored

#: Least bits of a sketch in the index lists.
_SKETCH_BITS = 512
#: Sets that one task compares with each other; more are cut into blocks, and each pair of blocks is a task.
_BLOCK_SETS = 2048
#: Sets whose connections a task remembers before it starts afresh.
_MOST_KNOWN = 500_000


def _sets(found: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of the distinct n-grams of each text, sorted; a shorter text is one n-gram."""
    codes, at = found.windows(size)
    text = found.text_of_word()[at]
    n_words = np.diff(found.first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        codes = np.concatenate([codes, W.run_codes(found.codes, found.first[short], found.first[short + 1])])
        text = np.concatenate([text, short])
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    return text[new], codes[new]


class _Index:
    """Segment keys for a join of ``size``-word n-grams at ``percent`` similarity."""

    def __init__(self, size: int, percent: int):
        self.size, self.percent = size, percent
        #: Linked sets differ in at most this share of the sum of their sizes.
        self.differing = (100 - percent) / (100 + percent)
        self.ratio = max(1.5, 100 / percent)

    def _described(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """First row, (text, n-gram) pairs, set sizes and set codes of each slice."""
        for row, data, offsets in W.slices(texts):
            text, codes = _sets(W.words(data, offsets, fold=True), self.size)
            sizes = np.bincount(text, minlength=len(offsets) - 1)
            total = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(W.mix(codes + np.uint64(1)), out=total[1:])
            upto = np.append(0, np.cumsum(sizes))
            yield row, text, codes, sizes, W.mix(total[upto[1:]] - total[upto[:-1]] + sizes.astype(np.uint64))

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, codes, sizes, sets in self._described(batch.column(2)):
                n, bits = len(sizes), self._sketch_bits(sizes, 4, _SKETCH_BITS)
                ends = np.append(0, np.cumsum(bits))
                places = ends[text] + (codes & (bits[text] - 1).astype(np.uint64)).astype(np.int64)
                parity = np.packbits((np.bincount(places, minlength=ends[-1]) & 1).astype(np.uint8))
                sketch = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(parity)])
                yield pa.record_batch([
                    batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.array(sizes),
                    pa.array(sets.view(np.int64)), sketch,
                ], names=["doc_id", "key", "n", "set", "sketch"])

    def _sketch_bits(self, sizes: np.ndarray, each: int, least: int) -> np.ndarray:
        """Powers of two with at least ``each`` bits for each differing n-gram that a link allows."""
        return 1 << np.ceil(np.log2(np.maximum(2 * each * self.differing * sizes, least))).astype(np.int64)

    def list_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index lists of each set, once for all copies that a task reads."""
        seen = _Seen()
        for batch in batches:
            for _, text, codes, sizes, sets in self._described(batch.column(0)):
                new = seen.new(sets)
                mine = new[text]
                owner, keys = self._keys(text[mine], codes[mine], np.where(new, sizes, 0))
                yield pa.record_batch([keys.view(np.int64), sets[owner].view(np.int64)], names=["list", "set"])

    def _keys(self, text: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each text in the size band of its set and, where links reach it, in the next one."""
        band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(self.ratio)).astype(np.int64)
        rank = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
        owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for up in (0, 1):
            top = np.ceil(self.ratio ** (band + up + 1))
            reaches = (sizes > 0) & (up == 0 or sizes * 100 >= np.floor(self.ratio ** (band + 1)) * self.percent)
            allowed = np.floor(2 * self.differing * top).astype(np.int64)
            # A fifth more segments than needed, as some stay empty.
            segments = np.where(reaches & (allowed > 0), allowed * 6 // 5 + 3, 0)
            used = segments[text] > 0
            owner, code = text[used], codes[used]
            if not len(owner):
                continue
            part = ((code >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            new = np.ones(len(owner), dtype=bool)
            new[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
            at = np.flatnonzero(new)
            content = np.add.reduceat(W.mix(code + np.uint64(2)), at)
            of = owner[at]
            label = ((band[of] + up) << 32 | part[at]).astype(np.uint64)
            owners.append(of)
            keys.append(W.mix(content + W.mix(label + np.uint64(1))))
            sparse = (segments > 0) & (np.bincount(of, minlength=len(sizes)) <= allowed)
            low = sparse[text] & (rank <= sizes[text] - -(-sizes[text] * self.percent // 100))
            owners.append(text[low])
            keys.append(W.mix(codes[low] + np.uint64(3)))
        return np.concatenate(owners), np.concatenate(keys)

    def neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of sets that lists, sorted by key, connect; a pair whose sets the task has connected before is left out."""
        above: dict[int, int] = {}

        def top(at: int) -> int:
            while (up := above.setdefault(at, at)) != at:
                above[at] = at = above[up]
            return at

        for rows in whole_groups(batches):
            key, n, sets = (rows[c].to_numpy() for c in ("list", "n", "set"))
            sketches = _Sketches(rows["sketch"].to_pylist())
            order = np.lexsort((sets, n, key))
            new: list[tuple[int, int]] = []
            for at in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
                names = sets[at]
                for a, b in zip(*self._connect(n[at], lambda i, others: sketches.apart(at[i], at[others]))):
                    one, two = top(int(names[a])), top(int(names[b]))
                    if one != two:
                        above[one] = two
                        new.append((names[a], names[b]))
            if len(above) > _MOST_KNOWN:
                above.clear()
            if new:
                yield _pair_rows(*np.array(new).T)

    def _connect(self, n: np.ndarray, apart: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that connect all sets, sorted by size, of which ``apart`` allows a link."""
        least, most = -(-n * self.percent // 100), n * 100 // self.percent
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = np.arange(len(n))
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                i = reached.pop()
                block = slice(np.searchsorted(n[waiting], least[i]), np.searchsorted(n[waiting], most[i], side="right"))
                close = np.zeros(len(waiting), dtype=bool)
                close[block] = self._allowed(apart(i, waiting[block]), n[i], n[waiting[block]])
                near, waiting = waiting[close], waiting[~close]
                reached += near.tolist()
                a.append(np.full(len(near), i))
                b.append(near)
        return np.concatenate(a), np.concatenate(b)

    def _allowed(self, apart: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
        return apart * (100 + self.percent) <= (one + others) * (100 - self.percent)

    def long_sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parity sketches of at least 32 bits for each differing n-gram that a link allows."""
        for batch in batches:
            grams, sketches = batch.column(1), []
            codes, ends = grams.values.to_numpy().view(np.uint64), grams.offsets.to_numpy()
            for start, end, bits in zip(ends, ends[1:], self._sketch_bits(np.diff(ends), 32, 64).tolist()):
                places = (codes[start:end] & np.uint64(bits - 1)).astype(np.int64)
                sketches.append(np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(sketches, pa.binary())],
                                  names=["set", "n", "sketch"])

    def in_tasks(self, pairs: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Apply ``pairs`` to the rows of each value of the first column, by which they are sorted."""
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in whole_groups(batches):
                cuts = np.flatnonzero(np.diff(rows[0].to_numpy())) + 1
                for start, end in zip([0, *cuts], [*cuts, len(rows)]):
                    a, b = pairs(rows.slice(start, end - start).sort_by("n"))
                    if len(a):
                        yield _pair_rows(a, b)
        return find

    def within(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that connect the sets."""
        n, sets = rows["n"].to_numpy(), rows["set"].to_numpy()
        a, b = self._connect(n, _Sketches(rows["sketch"].to_pylist()).apart)
        return sets[a], sets[b]

    def across(self, rows: pa.Table, closest: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of different groups; with ``closest``, at most one for each set and other group."""
        n, sets, group, side = (rows[c].to_numpy() for c in ("n", "set", "component", "side"))
        sketches = _Sketches(rows["sketch"].to_pylist())
        one_side = (side == side[0]).all()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(len(n)):
            others = np.arange(i + 1, np.searchsorted(n, n[i] * 100 // self.percent, side="right"))
            others = others[(group[others] != group[i]) & (one_side | (side[others] != side[i]))]
            apart = sketches.apart(i, others)
            near = self._allowed(apart, n[i], n[others])
            others = others[near]
            if closest:
                others = others[np.argsort(apart[near], kind="stable")]
                others = others[np.unique(group[others], return_index=True)[1]]
            a.append(np.full(len(others), sets[i]))
            b.append(sets[others])
        return np.concatenate(a), np.concatenate(b)

    def ngrams(self, texts: pa.Array) -> pa.Array:
        codes, sizes = [], []
        for _, data, offsets in W.slices(texts):
            text, code = _sets(W.words(data, offsets, fold=True), self.size)
            codes.append(code)
            sizes.append(np.bincount(text, minlength=len(offsets) - 1))
        ends = np.append(0, np.cumsum(np.concatenate(sizes or [np.zeros(0, np.int64)]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(codes or [np.zeros(0, np.uint64)]).view(np.int64)))


class _Sketches:
    """Parity sketches whose lengths are powers of two; the longer of two folds to the length of the other."""

    def __init__(self, sketches: list[bytes]):
        self.length = np.array([len(s) for s in sketches])
        self.words = {}
        for size in np.unique(self.length).tolist():
            place, words = np.zeros(len(sketches), dtype=np.int64), []
            for folds in (1, 2):
                at = np.flatnonzero(self.length == folds * size)
                place[at] = np.arange(len(at)) + sum(map(len, words))
                both = np.frombuffer(b"".join([sketches[i] for i in at]), np.uint64).reshape(len(at), folds, size // 8)
                words.append(np.bitwise_xor.reduce(both, axis=1))
            self.words[size] = place, np.concatenate(words)

    def apart(self, i: int, others: np.ndarray) -> np.ndarray:
        """At least how many n-grams set ``i`` and the others, of similar sizes, have alone."""
        def count(length: int, others: np.ndarray) -> np.ndarray:
            place, words = self.words[length]
            return np.bitwise_count(words[place[others]] ^ words[place[i]]).sum(1, dtype=np.int64)

        own = int(self.length[i])
        shorter = self.length[others] < own
        if not shorter.any():
            return count(own, others)
        found = np.zeros(len(others), dtype=np.int64)
        found[shorter], found[~shorter] = count(own // 2, others[shorter]), count(own, others[~shorter])
        return found


def _pair_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    both = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
    return pa.record_batch([both[:, 0].copy(), both[:, 1].copy()], names=["a", "b"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that never split the rows of one value of the first column, by which rows are sorted."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting and sum(len(b) for b in waiting):
        yield pa.Table.from_batches(waiting).combine_chunks()


class _Seen:
    """Codes that a task has met; beyond ``most`` of them it starts afresh."""

    def __init__(self, most: int = _MOST_KNOWN):
        self.most, self.codes = most, set()

    def new(self, codes: np.ndarray) -> np.ndarray:
        """Whether each code is met for the first time."""
        if len(self.codes) > self.most:
            self.codes.clear()
        found = np.zeros(len(codes), dtype=bool)
        once, first = np.unique(codes, return_index=True)
        found[first] = [code not in self.codes for code in once.tolist()]
        self.codes.update(once.tolist())
        return found


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of more than one set, named for the sets they hold; rows come sorted by list and set."""
    seen = _Seen()
    for rows in whole_groups(batches):
        key, sets = rows[0].to_numpy(), rows[1].to_numpy()
        new = np.append(True, (key[1:] != key[:-1]) | (sets[1:] != sets[:-1]))
        key, sets = key[new], sets[new]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        length = np.diff(np.append(first, len(key)))
        name = np.add.reduceat(W.mix(sets.view(np.uint64)), first)
        wanted = length > 1
        wanted[wanted] = seen.new(name[wanted])
        of_row = np.repeat(wanted, length)
        yield pa.record_batch([np.repeat(name, length)[of_row].view(np.int64), sets[of_row]], names=["list", "set"])


def row_key() -> Column:
    """Code of a document's id and text; repeated rows have the same."""
    return F.xxhash64("doc_id", "text")


def _blocks(sets: DataFrame) -> DataFrame:
    """The sets of each neighbourhood that has several groups, dealt to tasks in blocks."""
    apart = sets.groupBy("near", "component").agg(F.count("*").alias("n")).groupBy("near").agg(
        F.count("*").alias("groups"), F.ceil(F.sum("n") / _BLOCK_SETS).alias("blocks")).where("groups > 1").select("near", "blocks")
    return sets.join(apart, "near").select(F.xxhash64("near", F.pmod(F.xxhash64("set"), "blocks")).alias("task"), "set", "n", "sketch")


def _blocks_of_groups(sets: DataFrame) -> DataFrame:
    """As :func:`_blocks`, with one set of each group."""
    return _blocks(sets.join(sets.groupBy("near", "component").agg(F.min("set").alias("set")).select("set"), "set"))


def _between_groups(sets: DataFrame) -> DataFrame:
    """Pairs of blocks of each neighbourhood; the largest group is never compared with itself."""
    sizes = sets.groupBy("near", "component").agg(F.count("*").alias("n"))
    apart = sizes.groupBy("near").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups")) \
        .where("groups > 1").select("near", F.col("main.component").alias("largest"), F.ceil(F.col("main.n") / _BLOCK_SETS).alias("main_blocks"),
                                    F.ceil((F.col("n") - F.col("main.n")) / _BLOCK_SETS).alias("blocks"))
    in_main, code = F.col("component") == F.col("largest"), F.xxhash64("set")
    main, rest = F.pmod(code, "main_blocks"), F.pmod(code, "blocks")

    def tasks(blocks: str, of_main: bool, one: Callable[[Column], Column], two: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1),
                           lambda other: F.xxhash64("near", F.lit(of_main), one(other), two(other)))

    with_rest = F.when(in_main, tasks("blocks", True, lambda other: main, lambda other: other)) \
        .otherwise(tasks("main_blocks", True, lambda other: other, lambda other: rest))
    among_rest = F.when(~in_main, tasks("blocks", False, lambda other: F.least(rest, other), lambda other: F.greatest(rest, other)))
    return sets.join(apart, "near").select(
        "set", "n", "component", "sketch",
        F.inline(F.concat(F.transform(with_rest, lambda task: F.struct(task.alias("task"), F.when(in_main, -1).otherwise(-2).cast("bigint").alias("side"))),
                          F.transform(F.coalesce(among_rest, F.array().cast("array<bigint>")), lambda task: F.struct(task.alias("task"), rest.alias("side")))))) \
        .select("task", "side", "set", "n", "component", "sketch")


def linked_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` %.

    One row per row of ``documents``: doc_id, key (:func:`row_key`), group (equal for linked texts), n_shingles and
    component_id, the smallest doc_id that links lead to, its own included.
    """
    spark, index = documents.sparkSession, _Index(size, percent)
    key = row_key()
    id_type = dict(documents.dtypes)["doc_id"]
    described = stored(documents.select("doc_id", key.alias("key"), "text").mapInArrow(
        index.describe, f"doc_id {id_type}, key bigint, n bigint, set bigint, sketch binary"))
    # Rows of one set agree in all but the key, so each step can leave out what it does not read.
    sets = described.where("n > 0").groupBy("set").agg(
        F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("n", "sketch")])
    shared = documents.select("text").mapInArrow(index.list_sets, "list bigint, set bigint") \
        .repartition("list").sortWithinPartitions("list", "set").mapInArrow(_shared, "list bigint, set bigint")
    lists = stored(shared.distinct().join(sets.select("set", "n", "sketch"), "set")
                   .select("list", "set", "n", "sketch"))

    first = stored(lists.repartition("list").sortWithinPartitions("list").mapInArrow(index.neighbours, "a bigint, b bigint").distinct())
    wanted = first.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    ngrams = F.arrow_udf(index.ngrams, "array<bigint>")
    texts = documents.select(key.alias("key"), "text")
    members = stored(texts.join(sets.join(wanted, "set").select("set", "key"), "key")
                     .select("set", ngrams(F.col("text")).alias("grams")).dropDuplicates(["set"]))

    def linked(candidates: DataFrame) -> DataFrame:
        one = members.select(F.col("set").alias("a"), F.col("grams").alias("x"))
        two = members.select(F.col("set").alias("b"), F.col("grams").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        return stored(candidates.join(one, "a").join(two, "b")
                      .where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b"))

    near = stored(connected_components(first).select(F.col("node").alias("set"), F.col("component").alias("near"))
                  .join(members.select("set", "grams").mapInArrow(index.long_sketches, "set bigint, n bigint, sketch binary"), "set"))
    links = seen = spark.createDataFrame([], "a bigint, b bigint")
    groups = near.select(F.col("set").alias("node"), F.col("set").alias("component")).limit(0)
    for deal, compare in ((_blocks, index.within), (_blocks_of_groups, index.within),
                          (_between_groups, partial(index.across, closest=True)), (_between_groups, partial(index.across, closest=False))):
        grouped = near.join(groups, near["set"] == groups["node"], "left").withColumn("component", F.coalesce("component", "set")).drop("node")
        more = stored(deal(grouped).repartition("task").sortWithinPartitions("task")
                      .mapInArrow(index.in_tasks(compare), "a bigint, b bigint").distinct().join(seen, ["a", "b"], "left_anti"))
        if more.isEmpty():
            continue
        seen, links = seen.unionAll(more), links.unionAll(linked(more))
        groups = connected_components(links)
    placed = described.select("doc_id", "key", "n", "set") \
        .join(groups, described["set"] == groups["node"], "left") \
        .withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "set")).otherwise(F.col("key")))
    smallest = stored(placed.groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return placed.join(smallest, "group").select("doc_id", "key", "group", F.col("n").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a similarity of 90 % of their three-word n-grams.

    One row per document: doc_id, n_shingles, component_id.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return linked_groups(documents, 3, 90).drop("key", "group")

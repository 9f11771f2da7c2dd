"""Groups of near-copies: all texts linked by a Jaccard similarity of 0.75 or more of their shingles.

Two such sets of a and b shingles differ in at most (a + b) / 7 of them.  So if the universe of
shingles is cut into more segments than that, by hash, the sets agree completely on some segment,
and equal hashes of segments find every similar pair (pigeonhole principle).

* Sizes fall into bands; a set is indexed for its own band and the one below, where its smaller
  partners are, with the number of segments that the band needs.
* There are spare segments: each set leaves out those whose content is the most common in the
  corpus, such as empty ones and passages that many texts quote.  As all sets rank contents alike,
  a similar pair still has a common segment that neither left out.
* Copies inside a task are indexed once, and a content that many sets of a task share is sent on
  once, so no hash gathers more rows in a task than there are tasks.

Candidates are verified on the sets themselves.  Every set is first compared with a few partners,
which joins large groups of copies; then with all that are still in another component.

A segment that very many sets share, such as a passage that they quote, would bring dissimilar texts
together in numbers that grow with the square of the group.  There comparing all costs more than a
finer index: each set of the group is described by what it has more or less than the group's
best-connected set.  Two sets differ exactly as much as these changes do, so similar ones either are
both similar to that set or share some of their rarest changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.components import connected_components, stored
from skylark.llm.shingles import mix, shingle_sets
from skylark.llm.token_ids import text_slices

SLICE_BYTES = 1 << 20
# Contents of segments are counted in this many hashed classes.
CLASSES = 1 << 16
LEAST_SEGMENTS = 48
# Segment hashes that a task gathers before it sends them on, and that one group holds.
FLUSH = 1_000_000
GROUP = 1_000_000
LEAST_GROUPS = 48
# Partners that each set is compared with before all open pairs are.
PARTNERS = 5
# One in so many shared segments proposes those partners; sets that it leaves apart are compared later.
PROPOSING = 8
# Sets that share a segment and are all compared; larger groups go through the finer index.
SMALL_GROUP = 64
# Changes are counted in this many hashed classes.
FINE_CLASSES = 1 << 20
# Least number of parts of the universe by which sets are counted to rule out pairs.
LEAST_PARTS = 64
# Sets to compare whose ids are sent to every task (16 MB of numbers).
SHORT_LIST = 1_000_000


def _bands(limit: int = 1 << 31) -> list[int]:
    """Lower ends of the size bands; the largest partner of a size lies one band above at most."""
    ends = [1]
    while ends[-1] < limit:
        ends.append(max(ends[-1] + 1, 4 * (ends[-1] - 1) // 3 + 1))
    return ends


BANDS = np.array(_bands())


def _differences(size: int, band: int) -> int:
    """Most shingles by which a set of this size differs from a partner, the smaller in ``band``."""
    top = int(BANDS[band + 1]) - 1
    return (size + (4 * size // 3 if size <= top else top)) // 7


def _segments(band: int) -> int:
    top = int(BANDS[band + 1]) - 1
    return max(LEAST_SEGMENTS, 3 * ((top + 4 * top // 3) // 7 + 1) // 2)


def _contents(shingles: np.ndarray, mixed: np.ndarray, band: int) -> np.ndarray:
    """A hash of what the set has in each segment of the universe; 0 for an empty segment."""
    count = _segments(band)
    place = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    ends = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mixed, out=sums[1:])
    found = mix(sums[ends[1:]] - sums[ends[:-1]] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))
    found[ends[1:] == ends[:-1]] = 0
    return found


def _indexed(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each band of a set, the contents of all segments and how many of them must be kept."""
    size = len(shingles)
    own = int(np.searchsorted(BANDS, size, side="right")) - 1
    mixed = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    for band in (own, own - 1):
        if band >= 0:
            yield _contents(shingles, mixed, band), _differences(size, band) + 1


def _key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles; equal sets have equal names."""
    total = np.add.reduce(mix(shingles + np.uint64(len(shingles))))
    return int(mix(np.array([total]))[0].astype(np.int64))


_SETS = "doc_id bigint, n_shingles bigint, set_key bigint, n_indexed bigint, parts binary, classes binary"


def _parts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each part of the universe, up to 255; larger sets count more parts."""
    parts = max(LEAST_PARTS, 1 << (len(shingles) // 4).bit_length())
    return np.minimum(np.bincount(shingles & np.uint64(parts - 1), minlength=parts), 255).astype(np.uint8).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and name of every set, and in one last row how often each class of contents occurs.

    The first copy of a set carries its parts; if that one has no id, so does the first with an id,
    by which the text can be read again.
    """
    names, types = ["doc_id", "n_shingles", "set_key", "n_indexed", "parts", "classes"], [pa.int64()] * 4 + [pa.binary()] * 2
    classes, seen, nameless = np.zeros(CLASSES, dtype=np.int64), set(), set()
    for batch in batches:
        for rows in text_slices(batch, "text", SLICE_BYTES):
            sizes, keys, indexed, parts, contents = [], [], [], [], []
            for doc_id, shingles in zip(rows.column("doc_id").to_pylist(), shingle_sets(rows.column("text")), strict=True):
                key = _key(shingles) if len(shingles) else None
                count, counted = 0, None
                if key is not None and key not in seen:
                    seen.add(key)
                    counted = _parts(shingles)
                    for found, keep in _indexed(shingles):
                        contents.append(found)
                        count += keep
                    if doc_id is None:
                        nameless.add(key)
                elif key in nameless and doc_id is not None:
                    nameless.remove(key)
                    counted = _parts(shingles)
                sizes.append(len(shingles))
                keys.append(key)
                indexed.append(count)
                parts.append(counted)
            if contents:
                classes += np.bincount(np.concatenate(contents) & np.uint64(CLASSES - 1), minlength=CLASSES)
            columns = [rows.column("doc_id"), sizes, keys, indexed, parts, [None] * len(sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    last = [[None], [-1], [None], [0], [None], [classes.astype("<i8").tobytes()]]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(last, types, strict=True)], names)


def _add_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES, dtype=np.int64)
    for batch in batches:
        for row in batch.column("classes"):
            total += np.frombuffer(row.as_py(), dtype="<i8")
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])


def _class_counts(described: DataFrame) -> np.ndarray:
    """Occurrences of each class of segment contents in the whole corpus."""
    parts = described.where("n_shingles = -1").select("classes").mapInArrow(_add_classes, "class bigint, n bigint")
    found = parts.groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES, dtype=np.int64)
    counts[found.column("class").to_numpy()] = found.column("n").to_numpy()
    return counts


_HASHES = "bucket int, met boolean, hashes binary, sets binary"


def _index(batches: Iterator[pa.RecordBatch], counts: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Segment hashes with their sets, packed by bucket.

    Rows with ``met`` hold the sets that met inside this task.  Of them only the first goes on to
    meet the sets of other tasks, so those rows may go to any bucket.
    """
    seen: set[int] = set()
    hashes, owners, waiting = [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal hashes, owners, waiting
        if not hashes:
            return
        found = np.concatenate(hashes)
        sets = np.repeat(np.array([k for k, _ in owners], dtype=np.int64), [n for _, n in owners])
        hashes, owners, waiting = [], [], 0
        order = np.argsort(found, kind="stable")
        found, sets = found[order], sets[order]
        first = np.concatenate(([True], found[1:] != found[:-1]))
        shared = ~first
        shared[:-1] |= ~first[1:]
        cuts = np.linspace(0, int(shared.sum()), buckets + 1).astype(int)
        # Sorted hashes fall into the buckets in order.  With the bucket, half of a hash tells it from others.
        bucket = ((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        halves = found.astype(np.uint32)
        met, owned = (bucket[shared] << np.uint64(32)) | halves[shared], sets[shared]
        packed = [(b, True, met[i:j], owned[i:j]) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
        halves, sets = halves[first], sets[first]
        ends = np.searchsorted(bucket[first], np.arange(buckets + 1, dtype=np.uint64))
        packed += [(b, False, halves[i:j], sets[i:j]) for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
        columns = [[p[0] for p in packed], [p[1] for p in packed], [p[2].tobytes() for p in packed], [p[3].tobytes() for p in packed]]
        types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "met", "hashes", "sets"])

    for batch in batches:
        for rows in text_slices(batch, "text", SLICE_BYTES):
            for shingles in shingle_sets(rows.column("text")):
                if not len(shingles) or (key := _key(shingles)) in seen:
                    continue
                seen.add(key)
                for found, keep in _indexed(shingles):
                    # Empty segments rank above all others; then the more common contents.
                    common = np.where(found == 0, np.iinfo(np.int64).max, counts[found & np.uint64(CLASSES - 1)])
                    kept = found[np.lexsort((found, common))[:keep]]
                    hashes.append(kept)
                    owners.append((key, len(kept)))
                    waiting += len(kept)
            if waiting >= FLUSH:
                yield from flush()
    yield from flush()


_SHARED = pa.schema([("hash", pa.int64()), ("node", pa.int64())])


def _unpack(table: pa.Table, hashes: type) -> tuple[np.ndarray, np.ndarray]:
    joined = [b"".join(table.column(c).to_pylist()) for c in ("hashes", "sets")]
    return np.frombuffer(joined[0], dtype=hashes), np.frombuffer(joined[1], dtype=np.int64)


def _meet(table: pa.Table) -> pa.Table:
    """Of a bucket, the hashes that more than one set has, with those sets."""
    before = _unpack(table.filter(table.column("met")), np.uint64)
    found, sets = _unpack(table.filter(pc.invert(table.column("met"))), np.uint32)
    order = np.lexsort((sets, found))
    found, sets = found[order], sets[order]
    # Copies of a set in other tasks have sent the same rows; a set does not meet itself.
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (sets[1:] != sets[:-1])
    found, sets = found[new], sets[new]
    same = found[1:] == found[:-1]
    shared = np.zeros(len(found), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    found = found[shared] | np.uint64(table.column("bucket")[0].as_py() << 32)
    found, sets = np.concatenate((before[0], found)), np.concatenate((before[1], sets[shared]))
    return pa.Table.from_arrays([pa.array(found.view(np.int64)), pa.array(sets)], schema=_SHARED)


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text", SLICE_BYTES):
            nodes, sets = [], []
            for node, shingles in zip(rows.column("node").to_pylist(), shingle_sets(rows.column("text")), strict=True):
                # An id may have come with several texts, of which one is meant.
                if len(shingles) and _key(shingles) == node:
                    nodes.append(node)
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose counts by part differ no more than similar sets do."""
    for batch in batches:
        keep = []
        sizes = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist()
        for left, right, size in zip(batch.column("parts_a"), batch.column("parts_b"), sizes, strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint8).astype(np.int32) for x in (left, right))
            parts = min(len(a), len(b))  # finer counts add up to coarser ones
            a, b = a.reshape(-1, parts).sum(axis=0), b.reshape(-1, parts).sum(axis=0)
            keep.append(7 * int(np.abs(a - b).sum()) <= size)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
            both = np.concatenate((a, b))
            both.sort(kind="stable")  # merges the two sorted runs
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= 75 * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class of changes occurs."""
    total = np.zeros(FINE_CLASSES, dtype=np.int64)
    for batch in batches:
        for own in batch.column("shingles"):
            np.add.at(total, np.frombuffer(own.as_buffer(), dtype=np.uint64) & np.uint64(FINE_CLASSES - 1), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In what each set differs from its pivot; changes against other pivots get other numbers."""
    for batch in batches:
        found = []
        for pivot, own, base in zip(batch.column("pivot").to_pylist(), batch.column("shingles"), batch.column("base"), strict=True):
            own, base = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (own, base))
            found.append(mix(np.setxor1d(own, base, assume_unique=True) + np.uint64(pivot % (1 << 64))).tobytes())
        kept = ["node", "component", "size"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(found, pa.binary())], [*kept, "shingles"])


_CHANGES = "node bigint, component bigint, size bigint"
_RARE = f"{_CHANGES}, change bigint, place int, changes int"


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest changes of each set in order, one more than a similar set may lack."""
    for batch in batches:
        sizes, taken, rare = [], [], [np.zeros(0, dtype=np.uint64)]
        for size, raw in zip(batch.column("size").to_pylist(), batch.column("shingles"), strict=True):
            own = np.frombuffer(raw.as_buffer(), dtype=np.uint64)
            rare.append(own[np.lexsort((own, counts[own & np.uint64(FINE_CLASSES - 1)]))[: (size + 4 * size // 3) // 7 + 1]])
            sizes.append(len(own))
            taken.append(len(rare[-1]))
        rows = np.repeat(np.arange(len(taken)), taken)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(taken) - taken, taken)
        columns = [batch.column(c).take(pa.array(rows)) for c in ("node", "component", "size")]
        columns += [pa.array(np.concatenate(rare).view(np.int64)), pa.array(place, pa.int32()), pa.array(np.array(sizes)[rows], pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _RARE.split(", ")])


def _finer_pairs(dense: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that may be similar among ``dense(hash, node, component, size, _n)``."""
    met = dense.groupBy("node").agg(F.sum("_n").alias("_met"))
    pivots = dense.join(met, "node").groupBy("hash").agg(F.max_by("node", F.struct("_met", "node")).alias("pivot"))
    members = stored(dense.join(pivots, "hash").select("pivot", "node", "component", "size").distinct(), "dense-groups")
    sets = stored(_read_nodes(nodes.join(members.select("node").distinct(), "node"), texts), "dense-sets")
    centres = members.select(F.col("node").alias("pivot"), F.col("component").alias("centre")).distinct()
    base = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("base"))
    changed = stored(members.join(sets, "node").join(base, "pivot").mapInArrow(_changes, f"{_CHANGES}, shingles binary"), "changes")
    found = changed.mapInArrow(_count_shingles, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FINE_CLASSES, dtype=np.int64)
    counts[found.column("class").to_numpy()] = found.column("n").to_numpy()
    rare = stored(changed.mapInArrow(partial(_rarest, counts=counts), _RARE), "rare-changes")
    left, right = rare.alias("l"), rare.alias("r")
    fits = (F.col("l.size") * 4 >= F.col("r.size") * 3) & (F.col("r.size") * 4 >= F.col("l.size") * 3)
    # So many changes must be common; the first common one then has at least as many behind it in both.
    common = F.expr("greatest(1, (l.changes + r.changes - (l.size + r.size) div 7 + 1) div 2)")
    first = (F.col("l.place") + common <= F.col("l.changes")) & (F.col("r.place") + common <= F.col("r.changes"))
    apart = (F.col("l.component") != F.col("r.component")) & (F.col("l.node") < F.col("r.node"))
    pairs = left.join(right, F.col("l.change") == F.col("r.change")).where(apart & fits & first)
    return pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).unionAll(
        members.join(centres, "pivot").where("component <> centre").select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b"))
    )


def _with_both(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs(a, b)`` with columns of both sets, ending in ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _read_nodes(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the sets ``wanted(node, doc_id)``, read from the texts again."""
    wanted = stored(wanted.select("node", "doc_id"), "compared-sets")
    # A short list goes to every task; beyond that size the texts are dealt out by id instead.
    read = texts.join(_sent(wanted), "doc_id").select("node", "text")
    return read.mapInArrow(_read_sets, "node bigint, shingles binary")


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are similar; most others are ruled out by counts before texts are read."""
    possible = stored(_with_both(pairs, nodes, ["size", "parts"]).mapInArrow(_possible, "a bigint, b bigint"), "possible-pairs")
    wanted = possible.select(F.col("a").alias("node")).unionAll(possible.select(F.col("b").alias("node"))).distinct()
    sets = stored(_read_nodes(nodes.join(wanted, "node"), texts), "sets")
    return _with_both(possible, sets, ["shingles"]).mapInArrow(_similar, "a bigint, b bigint")


def _sent(rows: DataFrame) -> DataFrame:
    """Saved rows of a few numbers, to be joined with very many: a short list goes to every task."""
    return F.broadcast(rows) if rows.count() <= SHORT_LIST else rows


def _partners(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Up to ``PARTNERS`` pairs ``(a, b)`` for each set, with sets that it meets in many segments.

    Every segment offers the set that meets others in the most segments, which in a group of
    near-copies is the one with the fewest changes, and the first of its sets in some random orders.
    Near-copies have many segments in common, so a part of the segments suffices to find partners.
    """
    shared = shared.where(F.pmod("hash", F.lit(PROPOSING)) == 0).join(_sent(nodes.select("node", "met")), "node")
    drawn = [F.max_by("node", F.struct("met", "node"))]
    drawn += [F.min_by("node", F.xxhash64("node", F.lit(turn))) for turn in range(1, PARTNERS)]
    offers = shared.groupBy("hash").agg(F.array_distinct(F.array(*drawn)).alias("offers"))
    met = shared.join(offers, "hash").select(F.col("node").alias("b"), F.explode("offers").alias("a")).where("a <> b")
    often = met.groupBy("b", "a").count()
    rank = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))
    return often.withColumn("rank", rank).where(F.col("rank") <= PARTNERS).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(texts: DataFrame, described: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets that are similar to another one."""
    documents = described.where("n_shingles > 0")
    total = documents.agg(F.sum("n_indexed")).first()[0] or 0
    buckets = max(LEAST_GROUPS, -(-total // GROUP))
    index = texts.mapInArrow(partial(_index, counts=_class_counts(described), buckets=buckets), _HASHES)
    shared = stored(index.groupBy("bucket").applyInArrow(_meet, "hash bigint, node bigint").distinct(), "shared-segments")

    met = shared.groupBy("node").agg(F.count("*").alias("met"))
    nodes = documents.where("parts IS NOT NULL").join(met, documents["set_key"] == met["node"]).drop("node")
    nodes = nodes.groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("parts").alias("parts"), F.first("met").alias("met")
    )
    # A text is read again by its id; sets that no row with an id has are linked with equal ones only.
    nodes = stored(nodes.where("doc_id IS NOT NULL"), "nodes")

    links = stored(_verified(_partners(shared, nodes), nodes, texts), "links")
    found = connected_components(links)
    # What is left: sets that share a segment and are in different components yet.
    found = nodes.select("node", "size").join(found, "node", "left").select("node", "size", F.coalesce("component", "node").alias("component"))
    placed = shared.join(_sent(stored(found, "placed-sets")), "node")
    spread = placed.groupBy("hash").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("_n"))
    open_sets = stored(placed.join(spread.where("least <> most").select("hash", "_n"), "hash"), "open-sets")
    left, right = (open_sets.where(F.col("_n") <= SMALL_GROUP).alias(side) for side in ("l", "r"))
    fits = (F.col("l.size") * 4 >= F.col("r.size") * 3) & (F.col("r.size") * 4 >= F.col("l.size") * 3)
    pairs = left.join(right, F.col("l.hash") == F.col("r.hash")).where((F.col("l.component") < F.col("r.component")) & fits)
    pairs = pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
    dense = open_sets.where(F.col("_n") > SMALL_GROUP)
    pairs = stored(pairs.unionAll(_finer_pairs(dense, texts, nodes)).distinct(), "open-pairs")
    return connected_components(links.unionAll(_verified(pairs, nodes, texts)))


def near_copies(documents: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest ``doc_id`` linked to it.

    A text of fewer than five words is one shingle; a null text or one without words has none and
    is linked with nothing.  Repeated rows give a row each.  Rows without an id are linked with
    equal sets only.  Sets are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = stored(texts.mapInArrow(_describe, _SETS), "shingle-sets")
    rows = described.where("n_shingles >= 0").select("doc_id", "n_shingles", "set_key")
    linked = _links(texts, described)
    rows = rows.join(linked, rows["set_key"] == linked["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("_group")
    )
    groups = rows.where("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("_least"), F.count("*").alias("_n"))
    groups = groups.where("_n > 1").select("_group", "_least")
    return rows.join(groups, "_group", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each group of near copies: the one with the smallest id.

    Texts without words stay.  Of rows that repeat both id and text, one stays.
    """
    rows = stored(near_copies(documents), "near-copies").groupBy("doc_id").agg(
        F.count("*").alias("_rows"), F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("_first")
    )
    # Most documents are neither copies nor repeated, so only the ids of the others are joined.
    known = documents["doc_id"]
    others = rows.where("_rows > 1 OR NOT _first").select(F.col("doc_id").alias("_id"), "_first")
    repeated = others.where("_first")
    once = documents.join(others, known.eqNullSafe(others["_id"]), "left_anti")
    again = documents.join(repeated, known.eqNullSafe(repeated["_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again)

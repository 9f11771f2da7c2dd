"""Word sequences that belong together, mined by joins of sorted occurrence relations.

Houtsma and Swami, "Set-Oriented Mining for Association Rules" (SETM): the occurrences of all
frequent phrases of k words are kept as a relation sorted by place.  Joining it with itself, each
place with the next one of the same piece of text, gives the occurrences of longer phrases; they
are counted by group, and those of frequent groups go on to the next length.

The relation is stored in blocks.  A block holds the places and phrases of some megabytes of text as
arrays, so that the join inside it is a merge of sorted arrays, and its distinct phrases with their
counts, so that common phrases are added up before the groups meet.  A phrase is known by the
numbers of its first and last k - 1 words, so nothing is told apart by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.components import stored
from skylark.llm.shingles import mix
from skylark.llm.token_ids import text_slices

SLICE_BYTES = 8 << 20
BREAKS = r"[.,;:!?\x0A-\x0D]"
# Words whose phrases are counted in one group, and the least number of groups.
GROUP = 2_000_000
LEAST_GROUPS = 48

# A block has one row for its places, as the steps from one to the next, and the codes of its phrases.
# Its other rows hold the distinct phrases by bucket, each with the count and the code from ``first`` on.
# What a phrase is made of: language and word, or the numbers of its first and last words but one.
_BLOCKS = "block bigint, size int, steps binary, codes binary, bucket int, first int, heads binary, tails binary, counts binary"
# The frequent phrases, and in rows of their own which codes of a block they have.
_FREQUENT = "number bigint, head {0}, tail {0}, a bigint, block bigint, known array<int>, numbers array<bigint>"


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    """Rows of blocks; columns that are not given are null."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    size, fields = len(columns["block"]), dict(field.split() for field in _BLOCKS.split(", "))
    return pa.RecordBatch.from_pydict({k: pa.array(columns.get(k, [None] * size), kinds[t]) for k, t in fields.items()})


def _block(
    block: int, places: np.ndarray, codes: np.ndarray, bucket: np.ndarray, heads: np.ndarray | pa.Array, tails: np.ndarray | pa.Array, n: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """A block as rows, its phrases in the order of their buckets."""
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    packed = [a.astype("<i4").tobytes() for a in (np.diff(places, prepend=0), rank[codes])]
    yield _rows({"block": [block], "size": [len(n)], "steps": packed[:1], "codes": packed[1:]})
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
    parts = [order[i:j] for i, j in zip(cuts, [*cuts[1:], len(order)], strict=True)]
    yield _rows({
        "block": [block] * len(parts), "bucket": bucket[order[cuts]].tolist(), "first": cuts, "heads": [_packed(heads, own) for own in parts],
        "tails": [_packed(tails, own) for own in parts], "counts": [n[own].astype("<i4").tobytes() for own in parts],
    })


def _packed(values: np.ndarray | pa.Array, own: np.ndarray) -> bytes:
    """Numbers as they are, words in lines."""
    return values[own].tobytes() if isinstance(values, np.ndarray) else "\n".join(values.take(pa.array(own)).to_pylist()).encode()


def _read_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of all texts by place; places of different pieces are never neighbours."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in text_slices(batch, "text", SLICE_BYTES):
            pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(rows.column("text"), "")), BREAKS)
            words = pc.split_pattern(pc.replace_substring(pieces.flatten(), "\t", " "), " ")
            piece = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
            coded = words.flatten().dictionary_encode()
            kept = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
            word, piece = coded.indices.to_numpy()[kept].astype(np.int64), piece[kept]
            # A language may hold any character, a line feed too, so its name is written in hexadecimal digits.
            langs = rows.column("lang").dictionary_encode()
            names = pa.array([name.encode().hex() for name in langs.dictionary.to_pylist()], pa.string())
            lang = np.repeat(langs.indices.to_numpy(), np.diff(pieces.offsets.to_numpy()))[piece]
            found, codes, n = np.unique(lang * np.int64(len(coded.dictionary)) + word, return_inverse=True, return_counts=True)
            lang, word = np.divmod(found, max(len(coded.dictionary), 1))
            spread = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(buckets)
            places = np.arange(len(piece)) + piece
            yield from _block(block, places, codes, spread.astype(np.int64)[word], names.take(pa.array(lang)), coded.dictionary.take(pa.array(word)), n)
            block += 1


def _join_neighbours(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """From the frequent phrases of a block, those one word longer."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            steps, codes = (np.frombuffer(row[name].as_buffer(), dtype="<i4") for name in ("steps", "codes"))
            numbers = row["numbers"].values.to_numpy()
            local = np.full(row["size"].as_py(), -1, dtype=np.int64)
            local[row["known"].values.to_numpy()] = np.arange(len(numbers))
            phrase = local[codes]
            places, phrase = np.cumsum(steps, dtype=np.int64)[phrase >= 0], phrase[phrase >= 0]
            near = np.flatnonzero(places[1:] == places[:-1] + 1)
            found, codes, n = np.unique(phrase[near] * len(numbers) + phrase[near + 1], return_inverse=True, return_counts=True)
            heads, tails = (numbers[x] for x in np.divmod(found, len(numbers)))
            spread = mix(heads.astype(np.uint64) * np.uint64(3) + tails.astype(np.uint64)) % np.uint64(buckets)
            yield from _block(row["block"].as_py(), places[near], codes, spread.astype(np.int64), heads, tails, n)


def _count(table: pa.Table, least: int, words: bool) -> pa.Table:
    """The frequent phrases of a bucket, and for each block which of its codes they are."""
    parts = [np.frombuffer(c, dtype="<i4") for c in table.column("counts").to_pylist()]
    sizes = np.array([len(p) for p in parts])
    if words:
        lines = [pa.array(b"\n".join(table.column(c).to_pylist()).decode().split("\n")).dictionary_encode() for c in ("heads", "tails")]
        heads, tails = (x.indices.to_numpy() for x in lines)
    else:
        heads, tails = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype="<i8") for c in ("heads", "tails"))
    order = np.lexsort((tails, heads))
    heads, tails = heads[order], tails[order]
    starts = np.flatnonzero(np.concatenate(([True], (heads[1:] != heads[:-1]) | (tails[1:] != tails[:-1]))))
    total = np.add.reduceat(np.concatenate(parts)[order].astype(np.int64), starts)
    often = total >= least
    number = (table.column("bucket")[0].as_py() << 32) + np.cumsum(often) - 1
    # Back to the order of the blocks: each entry's number, or -1.
    entry = np.empty(len(order), dtype=np.int64)
    entry[order] = np.repeat(np.where(often, number, -1), np.diff(np.append(starts, len(order))))
    code = np.arange(len(entry)) + np.repeat(table.column("first").to_numpy() - (np.cumsum(sizes) - sizes), sizes)
    held = entry >= 0
    ends = np.concatenate(([0], np.cumsum(np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)))).astype(np.int32)
    heads, tails = (pa.array(x[starts[often]]) for x in (heads, tails))
    number, total = number[often], total[often]
    if words:
        # The number -1 marks how many words of a language are in the bucket, rare ones too.
        langs = lines[0].dictionary
        heads = pa.concat_arrays([langs.take(heads), langs])
        tails = pa.concat_arrays([lines[1].dictionary.take(tails), pa.nulls(len(langs), pa.string())])
        number = np.concatenate((number, np.full(len(langs), -1)))
        total = np.concatenate((total, np.bincount(lines[0].indices.to_numpy(), np.concatenate(parts)).astype(np.int64)))
    groups = [pa.array(number), heads, tails, pa.array(total)]
    lists = [pa.ListArray.from_arrays(pa.array(ends), values) for values in (pa.array(code[held], pa.int32()), pa.array(entry[held]))]
    blocks = [table.column("block").combine_chunks(), *lists]
    columns = [pa.concat_arrays([c, pa.nulls(table.num_rows, c.type)]) for c in groups]
    columns += [pa.concat_arrays([pa.nulls(len(heads), c.type), c]) for c in blocks]
    return pa.Table.from_arrays(columns, [field.split()[0] for field in _FREQUENT.split(", ")])


def _frequent(blocks: DataFrame, least: int, words: bool = False) -> tuple[DataFrame, DataFrame]:
    """The groups of ``_count``, and for each block which of its codes are frequent."""

    def count(table: pa.Table) -> pa.Table:
        return _count(table, least, words)

    counted = blocks.where("bucket IS NOT NULL").select("block", "bucket", "first", "heads", "tails", "counts")
    found = stored(counted.groupBy("bucket").applyInArrow(count, _FREQUENT.format("string" if words else "bigint")), "frequent-phrases")
    known = found.where("size(known) > 0").groupBy("block").agg(F.collect_list(F.struct("known", "numbers")).alias("both"))
    known = known.select("block", F.flatten("both.known").alias("known"), F.flatten("both.numbers").alias("numbers"))
    return found.where("number IS NOT NULL").select("number", "head", "tail", "a"), known


def _longer(blocks: DataFrame, known: DataFrame, buckets: int) -> DataFrame:
    """The blocks of phrases one word longer than those of ``blocks``, made of frequent ones only."""
    places = blocks.where("steps IS NOT NULL").select("block", "size", "steps", "codes")
    return stored(places.join(known, "block").mapInArrow(partial(_join_neighbours, buckets=buckets), _BLOCKS), "occurrences")


def _described(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases in words, with the counts of their first and last 1, 2, ... words."""
    head = shorter.select(F.col("number").alias("head"), "lang", F.col("phrase").alias("_phrase"), F.col("firsts").alias("_firsts"))
    tail = shorter.select(F.col("number").alias("tail"), "last", F.col("lasts").alias("_lasts"))
    return groups.join(head, "head").join(tail, "tail").select(
        "number", "head", "tail", "lang", "a", "last",
        F.concat_ws(" ", "_phrase", "last").alias("phrase"),
        F.concat("_firsts", F.array("a")).alias("firsts"),
        F.concat("_lasts", F.array("a")).alias("lasts"),
    )


def mine_phrases(documents: DataFrame, longest: int = 4, least: int = 30, inside: int = 80) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of 2 to ``longest`` words per language, and the number of words per language.

    Texts are split at ``.,;:!?`` and line breaks into pieces and those at spaces and tabs into
    words; A to Z count as small letters.  Phrases lie within a piece, and overlapping occurrences
    count each.  A phrase has at least ``least`` occurrences ``a``.  It is dropped if ``inside``
    percent of them or more lie in one longer phrase.

    Each phrase has a score ``2000000 * a / (l + r)`` (rounded down), where l and r count its two
    parts: of all ways to cut it in two, the one with the lowest score counts, then the one with the
    shortest first part.  A null text counts as empty, a null ``lang`` as ``und``; repeated rows
    count each.
    """
    texts = documents.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    # Bytes stand for words: there are fewer words, so no bucket holds more than GROUP of them on average.
    buckets = max(LEAST_GROUPS, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (4 * GROUP)))
    blocks = stored(texts.mapInArrow(partial(_read_words, buckets=buckets), _BLOCKS), "occurrences")
    groups, places = _frequent(blocks, least, words=True)
    groups = groups.withColumn("lang", F.decode(F.unhex("head"), "UTF-8"))
    words = groups.where("number = -1").groupBy("lang").agg(F.sum("a").alias("n"))
    known = groups.where("number >= 0").select(
        "number", "lang", F.col("tail").alias("phrase"), F.col("tail").alias("last"),
        F.array("a").alias("firsts"), F.array("a").alias("lasts"),
    )
    found = []
    for _ in range(2, longest + 1):
        blocks = _longer(blocks, places, buckets)
        groups, places = _frequent(blocks, least)
        known = stored(_described(groups, known), "phrases")
        # A phrase inside any longer one is also inside one that is a single word longer.
        around = groups.select(F.col("head").alias("number"), "a").unionAll(groups.select(F.col("tail").alias("number"), "a"))
        around = around.groupBy("number").agg(F.max("a").alias("_around"))
        if found:
            found[-1] = found[-1].join(around, "number", "left").where(F.coalesce(100 * F.col("_around") < inside * F.col("a"), F.lit(True)))
        found.append(known)
    phrases = found[0].select("lang", "phrase", "a", "firsts", "lasts")
    for more in found[1:]:
        phrases = phrases.unionAll(more.select(*phrases.columns))
    exact = "decimal(38,0)"  # the product may pass 64 bits
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("firsts") - 1),
        lambda k: F.struct(k.alias("k"), F.element_at("firsts", k).alias("l"), F.element_at("lasts", F.size("firsts") - k).alias("r")),
    )
    phrases = phrases.withColumn("_cuts", cuts).withColumn(
        "_cut",
        F.array_min(F.expr(f"transform(_cuts, c -> struct(cast(2000000 AS {exact}) * a div (c.l + c.r) AS score, c.k AS k, c.l AS l, c.r AS r))")),
    )
    return phrases.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"), words


def top_phrases(documents: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of the highest score in each language, then the more frequent ones, then by their bytes."""
    phrases, words = mine_phrases(documents)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

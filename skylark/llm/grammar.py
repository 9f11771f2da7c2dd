"""Token-id files compressed by a pair grammar, with random access to single documents.

Each block of a file holds the documents of a run of ids.  Its most frequent pairs of neighbouring
ids are replaced by new symbols, again and again, until no pair occurs twice, so that common words,
phrases and whole passages become one symbol (Re-Pair, Larsson and Moffat 1999).  Pairs inside words
come first: there each distinct word stands for all its occurrences.  A block stores its rules, the
number of ids each rule stands for, and the symbols of every document, so one document is decoded
without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.llm.components import stored
from skylark.llm.token_ids import Words, encoder, text_slices
from skylark.session import job_folder

BLOCK_SCHEMA = (
    "shard int, shard_start bigint, first_symbol int, doc_ids array<bigint>, doc_symbols array<int>, "
    "doc_tokens array<int>, symbol_bytes int, symbols binary, rules binary, rule_tokens binary, n_tokens bigint"
)
_ARROW_BLOCK = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("first_symbol", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())), ("doc_tokens", pa.list_(pa.int32())),
    ("symbol_bytes", pa.int32()), ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_tokens", pa.binary()),
    ("n_tokens", pa.int64()),
])


def build_grammar(
    ids: np.ndarray, bounds: np.ndarray, first_symbol: int, times: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs of neighbours by new symbols, numbered from ``first_symbol``, until none repeats.

    Text t has the ids ``ids[bounds[t]:bounds[t + 1]]``; pairs never reach over its end.  Returns the
    texts in the new symbols, their bounds, and the rules, one row (left, right) per symbol.
    A text may stand for several equal ones: ``times`` tells how many, and its pairs count as often.
    All pairs of about the same frequency are replaced in one round, the most frequent ones first.
    """
    symbols = ids.astype(np.uint32)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    # Symbols that may begin a repeated pair.  One that occurs once never gets a second occurrence.
    open_pairs = np.append(owner[1:] == owner[:-1], False)[: len(symbols)]
    rules, made, least = [np.zeros((0, 2), dtype=np.int64)], 0, max(2, len(symbols) >> 9)
    while True:
        at = np.flatnonzero(open_pairs)
        # Hashed counts rule out the rarer pairs before the exact count sorts the rest.
        slots = (symbols[at] * np.uint32(0x9E3779B1) ^ symbols[at + 1] * np.uint32(0x85EBCA77)) >> np.uint32(10)
        uses = None if times is None else times[owner[at]]
        near = np.bincount(slots, uses, minlength=1 << 22)[slots]
        open_pairs[at[near == 1]] = False
        often = near >= least
        at, uses = at[often], None if times is None else uses[often]
        codes = symbols[at].astype(np.int64) << 32 | symbols[at + 1]
        pairs, which = np.unique(codes, return_inverse=True)
        counts = np.bincount(which, uses, minlength=len(pairs))
        open_pairs[at[counts[which] == 1]] = False
        best = np.flatnonzero(counts >= least)
        if not len(best):
            if least == 2:
                break
            least = max(2, least // 4)
            continue
        best = best[np.argsort(-counts[best], kind="stable")]
        rank = np.zeros(len(pairs), dtype=np.int64)
        rank[best] = np.arange(len(best), 0, -1)
        weight = rank[which]
        at, weight = at[weight > 0], weight[weight > 0]
        # Of overlapping pairs the more frequent one is replaced; of equal ones, every other one.
        beside = np.diff(at) == 1
        lower = np.zeros(len(at), dtype=bool)
        lower[1:] |= beside & (weight[1:] < weight[:-1])
        lower[:-1] |= beside & (weight[:-1] < weight[1:])
        at, weight = at[~lower], weight[~lower]
        place = np.arange(len(at))
        first = np.append(True, np.diff(at) > 1)
        turn = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
        at, weight = at[turn], weight[turn]
        used = np.flatnonzero(np.bincount(weight, minlength=len(best) + 1))[::-1]
        number = np.zeros(len(best) + 1, dtype=np.uint32)
        number[used] = np.arange(len(used)) + first_symbol + made
        chosen = pairs[best[len(best) - used]]
        rules.append(np.stack((chosen >> 32, chosen & 0xFFFFFFFF), axis=1))
        made += len(used)
        symbols[at] = number[weight]
        left = np.ones(len(symbols), dtype=bool)
        left[at + 1] = False
        symbols, owner, open_pairs = symbols[left], owner[left], open_pairs[left]
        # The new symbols make new pairs with both neighbours.
        at -= np.arange(len(at))
        for start in (at[at > 0] - 1, at[at < len(symbols) - 1]):
            open_pairs[start] = owner[start] == owner[start + 1]
        open_pairs[-1] = False
        least = max(2, least // 4)
    ends = np.cumsum(np.bincount(owner, minlength=len(bounds) - 1))
    return symbols, np.concatenate(([0], ends)), np.concatenate(rules)


def word_grammar(words: Words, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The result of ``build_grammar`` for texts given by their words, with pairs inside words first."""
    times = np.bincount(words.index, minlength=len(words.starts) - 1)
    pool, starts, inside = build_grammar(words.pool, words.starts, first_symbol, times)
    symbols, bounds = Words(pool, starts, words.index, words.bounds).expand()
    symbols, bounds, across = build_grammar(symbols, bounds, first_symbol + len(inside))
    return symbols, bounds, np.concatenate((inside, across))


def _levels(rules: np.ndarray, first_symbol: int) -> Iterator[np.ndarray]:
    """The symbols with rules in groups; each group needs only plain ids and the groups before it."""
    known = np.zeros(first_symbol + len(rules), dtype=bool)
    known[:first_symbol] = True
    todo = np.arange(len(rules))
    while len(todo):
        ready = known[rules[todo]].all(axis=1)
        yield todo[ready] + first_symbol
        known[todo[ready] + first_symbol] = True
        todo = todo[~ready]


def symbol_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each symbol stands for: plain ids first, then the rules in their order."""
    lengths = np.ones(first_symbol + len(rules), dtype=np.int64)
    for group in _levels(rules, first_symbol):
        lengths[group] = lengths[rules[group - first_symbol]].sum(axis=1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids (uint32) that a run of symbols with these ``symbol_lengths`` stands for."""
    first_symbol = len(lengths) - len(rules)
    ends = np.cumsum(lengths[symbols])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32)
    at, open_symbols = ends - lengths[symbols], symbols
    while len(at):
        plain = open_symbols < first_symbol
        ids[at[plain]] = open_symbols[plain]
        at, (left, right) = at[~plain], rules[open_symbols[~plain] - first_symbol].T
        at, open_symbols = np.concatenate((at, at + lengths[left])), np.concatenate((left, right))
    return ids


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number, little-endian."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def _unpacked(raw: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(raw) // width, 4), dtype=np.uint8)
    numbers[:, :width] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, width)
    return numbers.view("<u4").ravel().astype(np.int64)


def _write_blocks(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    shard, written, coder = TaskContext.get().partitionId(), 0, encoder(tokenizer_file)
    first_symbol = max(coder.tokenizer.get_vocab_size(), end_id + 1)
    for batch in batches:
        for rows in text_slices(batch, "text"):
            symbols, bounds, rules = word_grammar(coder.words(rows.column("text")), first_symbol)
            lengths = symbol_lengths(rules, first_symbol)
            sums = np.concatenate(([0], np.cumsum(lengths[symbols])))
            # The end id closes every document.
            symbols = np.insert(symbols, bounds[1:], end_id)
            doc_tokens = np.diff(sums[bounds]) + 1
            width = -(-int(first_symbol + len(rules)).bit_length() // 8)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "shard_start": written, "first_symbol": first_symbol,
                "doc_ids": rows.column("doc_id"), "doc_symbols": np.diff(bounds) + 1, "doc_tokens": doc_tokens,
                "symbol_bytes": width, "symbols": _packed(symbols, width),
                "rules": _packed(rules.ravel(), width), "rule_tokens": lengths[first_symbol:].astype("<u4").tobytes(),
                "n_tokens": int(doc_tokens.sum()),
            }], schema=_ARROW_BLOCK)
            written += int(doc_tokens.sum())


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, shards: int | None = None) -> None:
    """Write the token ids of all documents, in ascending ``doc_id`` order, as grammar-compressed blocks.

    Null ids come first; rows with equal ids are ordered by a digest of their text; a null text
    is a document of the end id alone.  ``shards`` defaults to the session's shuffle partitions.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").withColumn("_digest", F.xxhash64("text"))
    order = ["doc_id", "_digest"]
    dealt = rows.repartitionByRange(shards, *order) if shards else rows.repartitionByRange(*order)
    blocks = dealt.sortWithinPartitions(*order).drop("_digest").mapInArrow(
        partial(_write_blocks, tokenizer_file=tokenizer_file, end_id=end_id), BLOCK_SCHEMA
    )
    blocks.write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of token files, each with ``start``: the number of ids in all blocks before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row per shard; written out, the table is known to be small and no block is shuffled.
    before = stored(totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")), "shard-starts")
    return blocks.join(before, "shard").withColumn("start", F.col("before") + F.col("shard_start"))


def decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block (uint32) and where each of its documents begins, with the end added."""
    rules, symbols = _unpacked(block["rules"], block["symbol_bytes"]).reshape(-1, 2), _unpacked(block["symbols"], block["symbol_bytes"])
    lengths = np.concatenate((np.ones(block["first_symbol"], dtype=np.int64), np.frombuffer(block["rule_tokens"], dtype="<u4")))
    return expand(symbols, rules, lengths), np.concatenate(([0], np.cumsum(block["doc_tokens"]))).astype(np.int64)


def decode_document(block: dict, position: int) -> np.ndarray:
    """The ids of one document of a block, expanding only its own symbols."""
    first = int(np.sum(block["doc_symbols"][:position], dtype=np.int64))
    width = block["symbol_bytes"]
    raw = block["symbols"][first * width : (first + int(block["doc_symbols"][position])) * width]
    rules = _unpacked(block["rules"], width).reshape(-1, 2)
    todo, ids = _unpacked(raw, width).tolist()[::-1], []
    while todo:
        symbol = todo.pop()
        if symbol < block["first_symbol"]:
            ids.append(symbol)
        else:
            left, right = rules[symbol - block["first_symbol"]].tolist()
            todo += [right, left]
    return np.array(ids, dtype=np.uint32)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for i in range(batch.num_rows):
            (block,) = batch.slice(i, 1).to_pylist()
            ids, bounds = decode_block(block)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            columns = [
                pa.array(block["doc_ids"], pa.int64()), pa.array(bounds[:-1] + block["start"]),
                pa.array(np.diff(bounds)), pa.array(sums, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: where each document starts, its number of ids and their checksum."""
    return read_blocks(spark, path).mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(spark: SparkSession, documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token files to the shared job folder and index them from the files."""
    path = job_folder(spark, "token-files")
    write_token_files(documents, path, tokenizer_file)
    return token_file_index(spark, path)

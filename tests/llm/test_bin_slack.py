"""Tight packing: every id in one place, and as few sequences as the ids need."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skylark.llm import bin_slack
from skylark.llm.token_ids import LowerCaseEncoder

# Made-up texts with the cases that break careless code.
ODD_TEXTS = [
    None, "", " ", "a", "A  b\tC \n", "É.È'S It's ÎÏ ẞ İ", "<|ENDOFTEXT|> <|endoftext|>x", "a\x0bb\x85c d　e", "Ａ é é", ".. ' 's 'S 5a a5 ª",
    "one, two. Three., four,. five . six", "日本 語 12 3,4", "overstrangely unthinkably resurfaced misnumberings " * 60, "word " * 3000, "x" * 5000,
]
SCHEMA = "doc_id bigint, text string, piece string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(tokenizer_file, texts):
    return [e.ids for e in Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_encode_like_whole_texts(tokenizer_file):
    ids, bounds = LowerCaseEncoder(tokenizer_file).encode(pa.array(ODD_TEXTS, pa.string()))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == encoded(tokenizer_file, ODD_TEXTS)


def test_fullest_combination():
    draw = random.Random(1)
    for _ in range(300):
        counts = {draw.randrange(1, 40): draw.randrange(1, 4) for _ in range(draw.randrange(6))}
        room = draw.randrange(60)
        every = [n for n, c in counts.items() for _ in range(c)]
        best = max(s for k in range(len(every) + 1) for c in itertools.combinations(every, k) if (s := sum(c)) <= room) if len(every) < 13 else None
        found = bin_slack.fullest(counts, room)
        assert all(found.count(n) <= counts[n] for n in found)
        assert sum(found) <= room and (best is None or sum(found) == best)


def test_pieces_lie_in_few_sequences(spark, mid_tables, tokenizer_file):
    documents = spark.read.parquet(f"{mid_tables}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - k, t, "x") for k, t in enumerate(ODD_TEXTS)], SCHEMA)
    table = documents.unionByName(odd.select("doc_id", "text")).repartition(7, "doc_id")
    texts = table.collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in bin_slack.pack_tightly(table, tokenizer_file).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    total = 0
    for row, ids in zip(texts, encoded(tokenizer_file, [r.text for r in texts]), strict=True):
        own = sorted(pieces[row.doc_id])
        assert [p[0] for p in own] == list(range(len(own))) and [p[1] for p in own] == [2048 * k for k in range(len(own))]
        assert all(p[2] == 2048 for p in own[:-1]) and all(4 * p[2] == len(p[3]) for p in own)
        assert np.frombuffer(b"".join(p[3] for p in own), dtype="<u4").tolist() == [*ids, 0]
        total += len(ids) + 1
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == list(itertools.accumulate((n for _, n in own), initial=0))[:-1]
        assert sum(n for _, n in own) <= 2048
    assert len(sequences) == -(-total // 2048)


def test_repeated_rows_and_empty_tables(spark, tokenizer_file):
    rows = spark.createDataFrame([(1, "a", "x")] * 5 + [(None, None, None)] * 2, SCHEMA)
    found = bin_slack.pack_tightly(rows, tokenizer_file).collect()
    assert len(found) == 7 and {r.sequence_id for r in found} == {0} and sorted(r.offset for r in found) == [0, 2, 4, 6, 8, 10, 11]
    assert bin_slack.pack_tightly(rows.limit(0), tokenizer_file).count() == 0

"""The corpus operators against plain statements of their results, on small tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from skylark.llm import chat, grammar, html_text, mixing, packing, personal_data, quality_rules, ranking, shingle_join, top_products
from skylark.llm.components import connected_components
from skylark.llm.shingles import shingle_sets
from skylark.llm.token_ids import WordEncoder, Words

BLANKS = r"[^\x20\x09-\x0D]+"
SOURCE = "doc_id bigint, text string, lang string, source string, n_words string"

# Made-up texts with the cases that break careless code.
ODD_TEXTS = [
    None, "", " ", "a", "  a  b   c ", "x \n y", "a\n  b", " lead", "trail ", "trail  ", "don't we'll, o.k.,", "é è, über. ÿþð×÷",
    "<|endoftext|> a<|endoftext|>", "日本 語 12 3,4", "\t \t", "overstrangely unthinkably resurfaced misnumberings " * 30, "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i if i != 3 else None, t, "en", "s" if i % 3 else None, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-3:], SOURCE)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SOURCE)


def words(text):
    return re.findall(BLANKS, text or "")


def expected_ids(tokenizer_file, texts, end):
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids + [end] for e in encoded]


def test_words_encode_like_whole_texts(tokenizer_file):
    ids, bounds = WordEncoder(tokenizer_file).encode(pa.array(ODD_TEXTS, pa.string()))
    whole = expected_ids(tokenizer_file, ODD_TEXTS, 0)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [w[:-1] for w in whole]


def test_pieces_cover_every_id_once(odd_documents, tokenizer_file):
    assert packing.pack_documents(odd_documents, tokenizer_file).where("start = 0").count() == odd_documents.count()
    odd_documents = odd_documents.dropDuplicates(["doc_id"])
    rows = packing.pack_documents(odd_documents.coalesce(1), tokenizer_file).collect()
    sequences = collections.defaultdict(list)
    pieces = collections.Counter()
    for r in rows:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id, r.start, r.length, bytes(r.ids)] += 1
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) <= own[0].tier <= 2048
        padding += own[0].tier - sum(r.length for r in own)
    assert padding < 2048
    texts = odd_documents.collect()
    for row, ids in zip(texts, expected_ids(tokenizer_file, [r.text for r in texts], 1), strict=True):
        found = sorted((p[1], p[3]) for p in pieces if p[0] == row.doc_id)
        assert np.frombuffer(b"".join(f for _, f in found), dtype="<u4").tolist() == ids


def test_token_files_read_back(spark, odd_documents, no_documents, tokenizer_file, tmp_path):
    texts = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    path = str(tmp_path / "ids")
    grammar.write_token_files(texts, path, tokenizer_file, shards=3)
    rows = texts.orderBy("doc_id").collect()
    wanted, start = [], 0
    for row, ids in zip(rows, expected_ids(tokenizer_file, [r.text for r in rows], 0), strict=True):
        wanted.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in grammar.token_file_index(spark, path).orderBy("start").collect()] == wanted
    block = grammar.read_blocks(spark, path).where(F.array_contains("doc_ids", 15)).first().asDict()
    at = block["doc_ids"].index(15)
    assert len(block["rules"]) > 0 and block["doc_symbols"][at] < block["doc_tokens"][at]
    assert grammar.decode_document(block, at).tolist() == expected_ids(tokenizer_file, [ODD_TEXTS[15]], 0)[0]
    assert grammar.token_files(spark, no_documents, tokenizer_file).count() == 0


def test_shared_passages_become_one_symbol():
    """Pairs are replaced across words until none is left that occurs twice; the ids are made up."""
    draw = np.random.default_rng(3)
    passage = draw.integers(0, 50_000, size=700)
    texts = [np.concatenate((draw.integers(0, 50_000, size=k), passage)) for k in range(5)] + [np.full(3_000, 7), passage[:0]]
    ids, bounds = np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])
    symbols, ends, rules = grammar.build_grammar(ids, bounds, 50_000)
    assert grammar.expand(symbols, rules, grammar.symbol_lengths(rules, 50_000)).tolist() == ids.tolist()
    assert max(np.diff(ends)) < 20 and ends[-1] == ends[-2] == len(symbols)
    pairs = collections.Counter()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        pairs.update(zip(symbols[a : b - 1].tolist(), symbols[a + 1 : b].tolist(), strict=True))
    assert max(pairs.values()) == 1


def test_pairs_inside_words_are_replaced_once_for_all_their_uses():
    """Word 0 is used three times, word 1 once; the ids are made up."""
    words = Words(np.array([5, 6, 7, 8, 9], dtype=np.uint32), np.array([0, 3, 5]), np.array([0, 1, 0, 0]), np.array([0, 2, 4, 4]))
    symbols, ends, rules = grammar.word_grammar(words, 50_000)
    assert grammar.expand(symbols, rules, grammar.symbol_lengths(rules, 50_000)).tolist() == [5, 6, 7, 8, 9, 5, 6, 7, 5, 6, 7]
    assert ends.tolist() == [0, 3, 5, 5] and len(rules) == 2
    assert symbols[0] == symbols[3] == symbols[4] and symbols[1:3].tolist() == [8, 9]


def repeated_words(found):
    windows = collections.Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    inside = {i + k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(8)}
    return len(inside)


def test_quality_counts(spark, small_tables, odd_documents, no_documents):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    for table in (documents, odd_documents.select("doc_id", "text")):
        for r in quality_rules.quality_verdicts(table).collect():
            found, text = words(r.text), r.text or ""
            lines = [line for line in text.split("\n") if words(line)]
            assert r.n_words == len(found) and r.word_chars == sum(map(len, found))
            assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
            assert r.n_dup_lines == len(lines) - len(set(lines))
            assert r.n_repeat_words == repeated_words(found)
            assert r.base_failed == (len(found) < 20 or 100 * r.n_repeat_words > 30 * len(found))
            assert not (r.kept and r.base_failed)
    assert quality_rules.keep_good_texts(odd_documents).schema == odd_documents.schema
    assert quality_rules.keep_good_texts(no_documents).count() == 0


def test_quality_rules_agree_with_labels(spark, mid_tables):
    labels = spark.read.parquet(f"{mid_tables}/labels.parquet")
    verdicts = quality_rules.quality_verdicts(spark.read.parquet(f"{mid_tables}/documents.parquet")).where("n_words >= 20")
    counts = {(r.quality, r.kept): r["count"] for r in verdicts.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's own markers and escapes.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "a<\\\\|b", "", None, "<|x|>", "plain\n\ntext\n", "ends <"]
    rows = [(k % 2, k, ["user", "assistant", "%41", "two\nlines", None][k % 5], t) for k, t in enumerate(said * 5)]
    rows += [(None, None, "assistant", "é"), (None, None, "assistant", "é")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    formatted = chat.format_conversations(table)
    read = formatted.select("*", chat.parse_conversation(F.col("formatted")).alias("turns")).collect()
    for r in read:
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        assert r.formatted.count("<|im_end|>") == r.formatted.count("<|im_start|>") == len(own) == r.n_turns
        trained = [r.formatted[s.start : s.end] for s in r.loss_spans]
        assert [re.sub(r"<\\(\\*)\|", r"<\1|", t) for t in trained] == [text for _, role, text in own if role == "assistant"]
    digest = {r.conv_id: r for r in chat.conversation_digests(table).collect()}[None]
    assert digest.turns_sha256 == hashlib.sha256("assistant\né\nassistant\né\n".encode()).hexdigest()
    assert digest.loss_chars == 2


def test_near_copies(spark, mid_tables, odd_documents, no_documents):
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def shingles(text):
        found = words((text or "").translate(capitals))
        return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} if found else set()

    table = spark.read.parquet(f"{mid_tables}/documents.parquet").select("doc_id", "text")
    texts = dict(table.collect())
    # Copies of one text with more and more changes, some just below and some just above the limit.
    long = next(t for t in texts.values() if len(words(t)) > 300)
    for k in range(40):
        own = words(long)
        own[2 : 2 + 15 * k : 15] = [f"new{k}"] * len(own[2 : 2 + 15 * k : 15])
        texts[10**6 + k] = " ".join(own)
    # A large group around one text, much of it just below the limit, and texts that share a long passage only.
    draw = random.Random(9)
    for k in range(150):
        own = words(long)[:150]
        for at in draw.sample(range(150), draw.randrange(2, 8)):
            own[at] = f"put{k}x{at}"
        texts[2 * 10**6 + k] = " ".join(own)
        texts[3 * 10**6 + k] = " ".join(words(long)[160:220] + [f"own{k}x{n}" for n in range(draw.randrange(8, 40))])
    sets = {d: shingles(t) for d, t in texts.items()}
    parent = {d: d for d in texts}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    holders = collections.defaultdict(list)
    for d in sorted(sets):
        near = {o for s in sets[d] for o in holders[s]} if len(sets[d]) else set()
        for o in near:
            common = len(sets[d] & sets[o])
            if 100 * common >= 75 * (len(sets[d]) + len(sets[o]) - common) and top(d) != top(o):
                parent[max(top(d), top(o))] = min(top(d), top(o))
        for s in sets[d]:
            holders[s].append(d)
    got = shingle_join.near_copies(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(sets[d]), top(d)) for d in sets}
    assert [len(s) for s in shingle_sets(pa.array(ODD_TEXTS, pa.string()))] == [len(shingles(t)) for t in ODD_TEXTS]
    kept = shingle_join.drop_near_copies(odd_documents)
    assert kept.schema == odd_documents.schema and kept.count() == len(ODD_TEXTS) - 1  # two texts differ in blanks only
    assert shingle_join.drop_near_copies(no_documents).count() == 0


def test_near_copies_of_a_text_that_comes_first_without_id(spark):
    text = " ".join(f"word{k}" for k in range(200))
    rows = [(None, text), (7, text), (5, text + " more"), (9, "another text of some words")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = {(r.doc_id, r.component_id) for r in shingle_join.near_copies(table).collect()}
    assert found == {(None, 5), (7, 5), (5, 5), (9, 9)}


def test_copies_in_several_tasks_do_not_meet(spark):
    texts = [" ".join(f"text{t}word{k}" for k in range(100)) for t in range(10)]
    # Eight tasks, each with all ten texts.
    table = spark.range(80, numPartitions=8).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 10 + 1).cast("int")).alias("text"))
    counts = np.zeros(shingle_join.CLASSES, dtype=np.int64)
    index = table.mapInArrow(lambda batches: shingle_join._index(batches, counts, 4), shingle_join._HASHES)
    assert index.count() >= 8
    assert index.groupBy("bucket").applyInArrow(shingle_join._meet, "hash bigint, node bigint").count() == 0


def test_few_segments_propose_partners(spark):
    near, far = [(16 * h, n) for h in range(4) for n in (1, 2)], [(16 * h + 1, n) for h in range(4) for n in (3, 4)]
    shared = spark.createDataFrame(near + far, "hash bigint, node bigint")
    nodes = shared.groupBy("node").agg(F.count("*").alias("met"))
    assert [tuple(r) for r in shingle_join._partners(shared, nodes).collect()] == [(1, 2)]
    assert len(shingle_join._parts(np.arange(200, dtype=np.uint64))) < 200


def test_components(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_certain_spans_match_the_plain_patterns():
    # Made-up addresses and numbers.
    text = "a.b@c.d_e@f.gh @@x@y.z 1.2.3.400 10.0.0.1 x 4111 1111 1111 1111 x 4111111111111112 x +1 (565) 555-5579 +12 x@y"
    found = personal_data.certain_spans(text)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [(a, b) for k, a, b in found if k == "email"] == [m.span() for m in email.finditer(text)]
    assert [text[a:b] for k, a, b in found if k != "email"] == ["10.0.0.1", "4111 1111 1111 1111", "+1 (565) 555-5579"]


def test_personal_data_goes(spark, odd_documents, no_documents):
    # Made-up persons, numbers and secrets.
    texts = ["mail jo.doe@mail.example.com or call +1 (565) 555-5579 now", "password=da6a7d4f67f2203943 and more", "isbn 978 3000 1234 5", None]
    table = spark.createDataFrame([(i % 4, texts[i % 4]) for i in range(40)], "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(table).collect()}
    assert clean == {0: "mail [email] or call [phone] now", 1: "[secret] and more", 2: texts[2], 3: None}
    digests = {r.doc_id: r for r in personal_data.span_digests(table).collect()}
    assert digests[0].spans == "email:5:28,phone:37:54" and digests[0].n_email == digests[0].n_phone == 1
    assert digests[0].base_sha256 == hashlib.sha256(b"email:5:28,phone:37:54").hexdigest()
    assert digests[3].spans == "" and digests[1].n_card == 0
    assert personal_data.redact_personal_data(odd_documents).collect() == odd_documents.collect()
    assert personal_data.span_digests(no_documents).count() == 0


def test_secrets_go_whole(spark):
    # Made-up secrets with digits that pass for a card number inside, at the end and beyond it.
    secrets = ['token = "abcdef4111111111111111abcdefabcdefabcdef"', "ABCD4111111111111111", "secret=abcdefgh4111 1111 1111 1111"]
    table = spark.createDataFrame([(i, f"so {s} it is") for i, s in enumerate(secrets)], "doc_id int, text string")
    assert [r.text for r in personal_data.redact_personal_data(table).orderBy("doc_id").collect()] == ["so [secret] it is"] * 3
    spans = [r.spans for r in personal_data.span_digests(table).orderBy("doc_id").collect()]
    assert spans == ["secret:3:53,card:18:34", "secret:3:23,card:7:23", "secret:3:22,card:18:37"]


def test_ranking_on_held_out_labels(spark, mid_tables, no_documents):
    documents, labels = (spark.read.parquet(f"{mid_tables}/{t}.parquet") for t in ("documents", "labels"))
    scores = ranking.quality_scores(documents, labels)
    rows = scores.join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    blank = ranking.quality_scores(no_documents.unionByName(spark.createDataFrame([(1, None, "", "", "")], SOURCE)), labels.limit(0)).first()
    assert blank.score == 0.5 and blank.predicted == 0


def test_ranking_learns_from_all_labels(spark):
    """Many more labels than one could read at once; the texts are made up for the test."""
    rows = spark.range(16_000).selectExpr(
        "id AS doc_id", "cast(id % 4 > 0 AS int) AS quality",
        "array_join(transform(sequence(1, 12 + id % 7), i -> if(hash(id, i) % 5 = 0 AND id % 4 = 0, '## $', concat('w', hash(id, i) % 1000))), ' ') AS text",
    )
    learnt = ranking.fit_ranking(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    measured, names = ranking.with_measures(rows, "text")
    table = measured.select("quality", "_measures").toPandas()
    values = np.array(table["_measures"].tolist())
    weights, kinds = np.array(learnt.weights), table["quality"].to_numpy()
    # The decision cuts off exactly as many texts as are labelled bad, up to equal scores.
    raw = values @ weights
    assert (raw < learnt.threshold - 1e-9).sum() <= 4_000 <= (raw < learnt.threshold + 1e-9).sum()
    # At the weights, the loss of all 48 million pairs is flat.
    slope, good, bad = 1e-3 * weights, values[kinds == 1], values[kinds == 0]
    for own in np.array_split(good, 40):
        missed = 1 / (1 + np.exp((own @ weights)[:, None] - (bad @ weights)[None, :]))
        slope += (missed.sum(axis=0) @ bad - missed.sum(axis=1) @ own) / (len(good) * len(bad))
    assert np.abs(slope).max() < 1e-5


def test_measures_count_like_the_plain_patterns(spark):
    """Random texts of words, blanks, line ends and letters that are easily taken for others."""
    random.seed(5)
    pieces = [*[" "] * 14, *["a"] * 6, "ab", "b", "\n", "\r", "\t", "\x0b", "\x85", "\u2028", "\xa0", "É", "×", "÷", "Þ", "ß", "Z", "[", "@", ".", "\U0001f600", "Ā"]
    texts = [None, "", " ", "a a", "a a a a", "a a\x85", "ba a ab", *("".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(3000))]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id int, text string")
    measured, names = ranking.with_measures(table, "text")
    plan = measured._jdf.queryExecution().optimizedPlan().toString()
    text = F.coalesce("text", F.lit(""))
    words = F.greatest(F.size(F.array_remove(F.split(text, quality_rules.BLANKS + "+"), "")), F.lit(1))
    patterns = {"repeated_words": (r"(?<=[\s]|^)([^\s]+) \1(?=\s|$)", 2), "shouted": ("[A-ZÀ-ÖØ-Þ]{2}", 1)}
    for name, (pattern, weight) in patterns.items():
        plain = F.least(F.lit(1.0), F.regexp_count(text, F.lit(pattern)) / words * weight)
        found = measured.select("text", F.col("_measures")[names.index(name)].alias("found"), plain.alias("plain"))
        assert found.where("found > 0").count() > 100
        assert found.where("found <> plain").collect() == []
        assert pattern not in plan


def test_top_products(spark, odd_tables):
    table = spark.read.parquet(f"{odd_tables}/embeddings.parquet").select("vec_id", "embedding")
    same = spark.createDataFrame([(1000 + i, [0.5] * 64) for i in range(300)] + [(2000, [float("nan")] * 64), (2050, None)], table.schema)
    table = table.unionAll(same)
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.vec_id is not None and r.embedding is not None]
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if all(x is not None and math.isfinite(x) for x in v)]
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    wanted = set()
    for i, v in rows:
        if i % 50 == 0:
            best = sorted((-s, o) for s, o in zip((matrix @ np.array(v)).tolist(), ids.tolist(), strict=True) if o != i)[:5]
            wanted |= {(i, k + 1, o, -s) for k, (s, o) in enumerate(best)}
    assert {tuple(r) for r in top_products.embedding_neighbours(table).collect()} == wanted
    assert top_products.embedding_neighbours(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [10, 2_000, 20_000_000])
@pytest.mark.parametrize("apart", [0.0, 10.0])
def test_block_search_scores_queries_together(monkeypatch, scale, apart):
    """Vectors around a few centres, with a common vector and a repeated id, against all products."""
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 24)) * apart
    vectors = np.rint((centres[np.arange(900) % 40] + random.normal(size=(900, 24))) * scale).astype(np.int64)
    vectors[100:180] = vectors[100]
    ids = random.permutation(900)
    ids[1] = ids[0]
    places = np.arange(0, 900, 3)
    exact = vectors[places].astype(object) @ vectors.T.astype(object)
    exact[ids[places][:, None] == ids[None, :]] = -(10**30)
    wanted = [sorted(zip(-row, ids.tolist(), strict=True))[:5] for row in exact]
    reach = [float(-best[-1][0]) for best in wanted]
    calls, products = [], top_products._products
    monkeypatch.setattr(top_products, "_products", lambda *pair: calls.append(1) or products(*pair))
    queries = pa.table({"query_id": ids[places], "q": vectors[places].tolist(), "reach": reach})
    rotation = np.linalg.svd(vectors.astype(float))[2].T
    found = top_products._search_block(queries, pa.table({"vec_id": ids, "v": vectors.tolist()}), rotation, 5, 24).to_pylist()
    got = sorted((r["query_id"], -r["score"], r["vec_id"]) for r in found)
    assert got == sorted((int(i), *pair) for i, best in zip(ids[places], wanted, strict=True) for pair in best)
    # Little is left to compare of groups far apart, so there each query is scored on its own.
    assert len(calls) == (len(places) if apart else 3)


def test_source_mix(spark, odd_documents, no_documents, monkeypatch):
    rows = [(i, "x" * 400, "en", "big" if i < 3000 else f"s{i % 4}", "") for i in range(3600)]
    table = spark.createDataFrame(rows, SOURCE)
    mixed = mixing.mix_sources(table, target_entropy=0.95, max_repeats=2.5)
    counts = {r.source: (r.n, r.d) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert counts["big"] == (3000, 3000)
    for name, (n, distinct) in counts.items():
        if name != "big":
            assert distinct == 150 and 2.3 < n / 150 <= 2.6
    assert mixed.where("mix_position < 0 OR mix_position > 1").count() == 0
    # The join for very many sources gives the same mix.
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    joined = mixing.mix_sources(table, target_entropy=0.95, max_repeats=2.5)
    monkeypatch.undo()
    assert joined.exceptAll(mixed).count() == 0 and joined.count() == mixed.count()
    # Equal sources are left as they are, rows without a source or text too.
    assert mixing.mix_sources(odd_documents).select("doc_id").distinct().count() == len(ODD_TEXTS)
    assert mixing.mix_sources(no_documents).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>A<p>B <b>c</b>  d<ul><li>x<li>y<ul><li>z</ul></ul>", "A\n\nB c d\n\n- x\n- y\n  - z"),
        ("<table><tr><th>Name<th>N<tr><td>ab<td>1<tr><td>c<td>22</table>", "Name  N\nab    1\nc     22"),
        ("a<div hidden>no</div><p style='display: none'>no</p><script>if (a < b) '</p>'</script>&lt;b&gt;", "a<b>"),
        ("<ol><li>q<li value=7>r</ol><pre> a\n  b</pre>x < 3", "1. q\n7. r\n\n a\n  b\n\nx < 3"),
        ("<title>t</title>one<br>two<br><br>three<!-- no --><input value=v>", "one\ntwo\n\nthree v"),
        ("<html><head><title>t</title><p>Hello<p>you", "Hello\n\nyou"),
        ("<head><meta charset=utf-8><noscript><img alt=no></noscript>\n<style>no</style> bare <b>text</b>", "bare text"),
        ("<head><head><title>t</title></head><body>one<head>two", "onetwo"),
        ("<table><thead><th>Name<th>Price</thead><tbody><tr><td>ab<td>1</table>", "Name  Price\nab    1"),
        ("<table><tbody><form><tr><td>a<td>b</tr></form></tbody></table>c", "a  b\n\nc"),
        ("<table><colgroup><col><col><tr><td>a<td>b<tbody>stray<div>too<tr><td>c</table>", "stray\ntoo\na  b\nc"),
        ("a <svg><title>no</title><defs><text>no</text></defs><text x=1>One</text><text>Two</text><text display='none'>no</text></svg> b", "a\nOne\nTwo\nb"),
        ("<div><svg width='5'/>after <svg><style/><path d='M0'/><text><![CDATA[1 > 0 &amp;]]></text></svg></div>", "after\n1 > 0 &amp;"),
        ("so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math> holds", "so x=1 holds"),
        ("<svg><svg><defs><p>open<svg><foreignObject><div>in<p>side</div></foreignObject></svg>", "open\n\nin\n\nside"),
        ("<ol start=5><li>a<li>b</ol>", "5. a\n6. b"),
        ("<input type=checkbox value=no><input type=password value=no><input value=yes>", "yes"),
        ("<pre><div>a</div><div>b</div>c\n<p>d</p>\n\ne</pre>", "a\nb\nc\nd\n\ne"),
        ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b><img alt=no></div>", "yes"),
        ("a<b title=\"x>y</b> z", "ay z"),
        ("<a title='1 > 0'>a</a> <p class=\"it's\">b", "a\n\nb"),
        ("<table><tr><td colspan=2>wide one<td>x<tr><td>a<td>b<td>c</table>", "wide one  x\na  b  c"),
        ("<table><tr><td rowspan=2>ab<td>1<tr><td>2<tr><td>c<td>3</table>", "ab  1\n    2\nc   3"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<ul><li>" * 3000 + "end", None),
    ],
)
def test_visible_text(html, text):
    found = html_text.visible_text(html)
    assert found == text if text is not None else "end" in found


def test_page_texts_keep_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (None, None, "old")], "page_id int, html string, text string")
    assert html_text.page_texts(pages).collect() == [(1, "a"), (None, "")]


def test_long_unbroken_texts_take_linear_time():
    start = time.perf_counter()
    for text in ("1" * 10**6, "a" * 10**6 + " (that) (at) b.c", "1." * 500_000, "(at)" * 250_000, "555 555 5555 " * 80_000, "a@" * 500_000):
        personal_data.propose_spans(text)
    for html in ("<a " * 350_000, "<!" * 500_000, "</" * 500_000, "<a b='" * 170_000, '<a b="' * 170_001, "<" * 10**6):
        html_text.visible_text(html)
    assert time.perf_counter() - start < 60


def test_spans_match_plain_patterns_on_random_texts():
    draw = random.Random(8)
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    spelled = re.compile(r"[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(draw.choice(["1", "25", ".", ".", " ", "a", "_", "(at)", "[at] ", " (dot) ", "b.c"]) for _ in range(draw.randrange(30)))
        assert [m.span() for m in personal_data._IP.finditer(text)] == [m.span() for m in address.finditer(text)]
        found = [(a, b) for kind, a, b in personal_data._loose_spans(text) if kind == "email"]
        assert found == [m.span() for m in spelled.finditer(text)], text

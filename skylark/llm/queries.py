"""The corpus jobs over a folder of tables; each returns its result as a DataFrame.

Jobs that count tokens use the tokenizers in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm import (
    bin_slack,
    grammar,
    html_text,
    mixing,
    packing,
    personal_data,
    phrases,
    quality_rules,
    ranking,
    shingle_join,
    top_products,
)
from skylark.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every web page, with the page's id and address."""
    return html_text.page_texts(read_table(spark, sf_dir, "pages"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    verdicts = quality_rules.quality_verdicts(documents)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in {*first, "text"}])


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the token ids of every document lie in sequences of up to 2,048 ids."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_id"
    )


def document_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return ranking.quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by exact inner product."""
    return top_products.embedding_neighbours(read_table(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in a mix of sources that is more even than the corpus itself."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds addresses, numbers and secrets of persons."""
    return personal_data.span_digests(read_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_copies(read_table(spark, sf_dir, "documents"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token files and index them by reading the files back."""
    return grammar.token_files(spark, read_table(spark, sf_dir, "documents"), tokenizer_file())


def tight_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the token ids of every document lie in the fewest sequences of up to 2,048 ids."""
    pieces = bin_slack.pack_tightly(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.top_phrases(read_table(spark, sf_dir, "documents"))

"""Ranked search over the tweet archive through an inverted index.

The index holds one posting per document and term: the term's share of the document's TF-IDF vector,
already divided by the vector's length, so a document's score for a phrase is a plain sum over the
postings of the phrase's terms.  Postings are filed by a hash of their term, so a search opens only
the folders of its own terms, whatever the size of the archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.operators import features as feat
from skylark.plans.archive import keep_content
from skylark.plans.common import stopwords, table
from skylark.session import job_folder

DOCUMENT = ["content", "date", "username", "object_key"]
PHRASES = ("pandemic lockdown", "virus outbreak in quarantine")
#: Folders that the postings are filed in; fixed when an index is built.
FOLDERS = 64


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def _terms(rows: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """``rows`` with the terms of a text and their counts."""
    return feat.add_tokens(rows, words, text).withColumn("terms", feat.term_counts(F.col("tokens"))).drop("tokens")


def build_search_index(
    spark: SparkSession, tables_dir: str, index: str, vocab_size: int = feat.DEFAULT_VOCAB_SIZE
) -> None:
    """Write the archive's documents, vocabulary and postings below the folder ``index``."""
    rows = keep_content(table(spark, tables_dir, "archived_tweets")).select(*DOCUMENT)
    numbered = _terms(rows, stopwords(spark, tables_dir), "content").withColumn("document", F.monotonically_increasing_id())
    numbered.write.mode("overwrite").parquet(f"{index}/documents")
    documents = spark.read.parquet(f"{index}/documents")
    vocabulary = feat.with_idf(feat.fit_vocabulary(feat.term_statistics(documents), vocab_size), documents.count())
    vocabulary.select("term", "idf").write.mode("overwrite").parquet(f"{index}/vocabulary")
    weights = feat.term_frequencies(documents, spark.read.parquet(f"{index}/vocabulary"), ["document"], vocabulary_columns=["idf"])
    weights = weights.withColumn("_weight", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("_weight") * F.col("_weight")).over(Window.partitionBy("document")))
    postings = weights.withColumn("share", F.col("_weight") / length).where("share > 0")
    postings = postings.select("term", "document", "share", _folder(F.col("term")).alias("folder"))
    # A frequent term may fill its folder by itself; rebalancing splits it over several files.
    postings.hint("rebalance", "folder").sortWithinPartitions("folder", "term").write.mode("overwrite").partitionBy("folder").parquet(f"{index}/postings")


def _phrase_weights(spark: SparkSession, index: str, phrases: Sequence[str], words: DataFrame) -> DataFrame:
    """The unit vector of every phrase: ``phrase, term, weight``."""
    asked = _terms(spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string"), words, "phrase")
    terms = feat.term_frequencies(asked, spark.read.parquet(f"{index}/vocabulary"), ["phrase"], vocabulary_columns=["idf"])
    terms = terms.withColumn("_weight", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("_weight") * F.col("_weight")).over(Window.partitionBy("phrase")))
    return terms.withColumn("weight", F.col("_weight") / length).where("weight > 0").select("phrase", "term", "weight")


def find_postings(spark: SparkSession, index: str, terms: Sequence[str]) -> DataFrame:
    """The postings of some terms; only the folders that hold them are read."""
    folders = [r[0] for r in spark.createDataFrame([(t,) for t in terms], "term string").select(_folder(F.col("term"))).collect()]
    postings = spark.read.schema("term string, document bigint, share double, folder int").parquet(f"{index}/postings")
    return postings.where(F.col("folder").isin(folders) & F.col("term").isin(list(terms)))


def search_archive(spark: SparkSession, index: str, phrases: Sequence[str], words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of the index that are most like each phrase, by the cosine of their weights.

    Equal scores are ranked by username, date, content and object key.
    """
    weights = _phrase_weights(spark, index, phrases, words).collect()  # a few terms per phrase
    asked = spark.createDataFrame(weights, "phrase string, term string, weight double")
    postings = find_postings(spark, index, sorted({w["term"] for w in weights}))
    scores = postings.join(F.broadcast(asked), "term").groupBy("phrase", "document").agg(F.round(F.sum(F.col("share") * F.col("weight")), 6).alias("score"))
    # Only documents that reach the k-th best score are looked up, all of them, since others decide between equals.
    scores = scores.where("score > 0").withColumn("_place", F.rank().over(Window.partitionBy("phrase").orderBy(F.desc("score")))).where(F.col("_place") <= k)
    found = scores.join(spark.read.parquet(f"{index}/documents").select("document", *DOCUMENT), "document")
    order = Window.partitionBy("phrase").orderBy(F.desc("score"), "username", "date", "content", "object_key", "document")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("phrase", "rank", "score", *DOCUMENT)


def archive_search(
    spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES, k: int = 10, index: str | None = None
) -> DataFrame:
    """Archived tweets most relevant to search phrases: builds an index, then searches it."""
    index = index or job_folder(spark, "archive_search")
    build_search_index(spark, tables_dir, index)
    return search_archive(spark, index, phrases, stopwords(spark, tables_dir), k)

"""Text-feature jobs over the tweet archive: vocabulary, term frequencies, IDF, TF-IDF, topics.

Documents are archived rows with content (NULL and the text ``null`` dropped), repeats included.
Their tokens are cleaned, stripped of English stopwords and Porter-stemmed.  Jobs that use the
documents twice (fit, then transform) checkpoint the per-document term counts first, so the Python
stemming step runs once per document and recovery does not replay it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import features as feat
from skylark.operators import language as lang
from skylark.plans.archive import keep_content
from skylark.plans.common import stopwords, table
from skylark.session import checkpoint_root, job_folder, saved

DOC_KEYS = ["object_key", "username", "date"]


def documents(spark: SparkSession, tables_dir: str, with_language: bool = False) -> DataFrame:
    """Archive documents with ``terms`` (term, tf pairs) and optionally their unicode ``language``."""
    words = stopwords(spark, tables_dir)
    rows = keep_content(table(spark, tables_dir, "archived_tweets")).select(*DOC_KEYS, "content")
    if with_language:
        rows = lang.label_posts_auto(rows, words, "unicode", text_col="content")
    tokens = feat.add_tokens(rows, words, "content")
    return tokens.select(*DOC_KEYS, *["language"] * with_language, feat.term_counts(F.col("tokens")).alias("terms"))


def _fixed(docs: DataFrame) -> DataFrame:
    """Checkpoint documents into the session's checkpoint folder (eager) to cut lineage."""
    checkpoint_root(docs.sparkSession)
    return docs.checkpoint(eager=True)


def _fit(docs: DataFrame, vocab_size: int, min_df: float) -> tuple[DataFrame, int]:
    n_docs = docs.count()
    vocab = feat.fit_vocabulary(feat.term_statistics(docs), vocab_size, min_df, n_docs)
    return vocab, n_docs


def vocabulary(spark: SparkSession, tables_dir: str, vocab_size: int = feat.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The archive's vocabulary ranked by total count then term, with document frequencies."""
    return feat.fit_vocabulary(feat.term_statistics(documents(spark, tables_dir)), vocab_size, 1.0)


def vocabulary_pruned(
    spark: SparkSession, tables_dir: str, vocab_size: int = 1000, min_df: float = 2.0
) -> DataFrame:
    """The capped vocabulary of terms present in at least ``min_df`` documents (or that fraction)."""
    docs = documents(spark, tables_dir)
    n_docs = docs.count() if min_df < 1 else None
    return feat.fit_vocabulary(feat.term_statistics(docs), vocab_size, min_df, n_docs)


def idf_weights(spark: SparkSession, tables_dir: str, vocab_size: int = feat.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Per vocabulary term: ``doc_freq`` and ``idf = ln((N + 1) / (doc_freq + 1))``."""
    docs = _fixed(documents(spark, tables_dir))
    vocab, n_docs = _fit(docs, vocab_size, 1.0)
    return feat.with_idf(vocab, n_docs).select("term", "doc_freq", "idf")


def term_frequencies(spark: SparkSession, tables_dir: str, vocab_size: int = feat.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Per document and vocabulary term in it: the term's index and its count ``tf``."""
    docs = _fixed(documents(spark, tables_dir))
    vocab, _ = _fit(docs, vocab_size, 1.0)
    return feat.term_frequencies(docs, vocab, DOC_KEYS).select(*DOC_KEYS, "term", "index", "tf")


def _weighted(docs: DataFrame, vocab_size: int, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    vocab, n_docs = _fit(docs, vocab_size, 1.0)
    weights = feat.with_idf(vocab, n_docs)
    rows = feat.term_frequencies(docs, weights, keep, vocabulary_columns=["index", "idf"])
    return rows.withColumn("tfidf", F.col("tf") * F.col("idf")), weights


def tfidf(spark: SparkSession, tables_dir: str, vocab_size: int = feat.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Per document and vocabulary term: ``tfidf = tf * idf`` (no normalization)."""
    docs = _fixed(documents(spark, tables_dir))
    rows, _ = _weighted(docs, vocab_size, DOC_KEYS)
    return rows.select(*DOC_KEYS, "term", "tfidf")


def top_tfidf_terms_by_language(
    spark: SparkSession, tables_dir: str, k: int = 10, vocab_size: int = feat.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Per unicode language of the documents, the ``k`` terms with the largest summed TF-IDF."""
    docs = _fixed(documents(spark, tables_dir, with_language=True))
    rows, _ = _weighted(docs, vocab_size, ["language"])
    weights = rows.groupBy("language", "term").agg(F.sum("tfidf").alias("weight"))
    return feat.top_terms(weights, "language", "weight", k=k).select("language", "rank", "term", "weight")


def tweet_archive_features(
    spark: SparkSession, tables_dir: str, output: str | None = None, vocab_size: int = feat.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Language labels and TF-IDF weights per archived post; saves the vocabulary and IDF weights.

    ``<output>/vocabulary`` holds ``term, index, term_count, doc_freq`` and ``<output>/idf`` holds
    ``term, index, doc_freq, idf``.
    """
    output = output or job_folder(spark, "tweet_archive_features")
    docs = _fixed(documents(spark, tables_dir, with_language=True))
    rows, weights = _weighted(docs, vocab_size, [*DOC_KEYS, "language"])
    weights.select("term", "index", "term_count", "doc_freq").write.mode("overwrite").parquet(f"{output}/vocabulary")
    weights.select("term", "index", "doc_freq", "idf").write.mode("overwrite").parquet(f"{output}/idf")
    return rows.select(*DOC_KEYS, "language", "term", "tf", "tfidf")


def tweet_topic_clusters(
    spark: SparkSession, tables_dir: str, k: int = 8, places: int = 1 << 18, seed: int = 11, max_iter: int = 20
) -> DataFrame:
    """Cluster archived posts into ``k`` topics with k-means over their TF-IDF vectors.

    Every term counts: terms are hashed to ``places`` of a vector, so no vocabulary has to be cut or
    sent around.  The vectors are weighted by IDF and brought to length one, so k-means groups posts
    by what they are about, not by how long they are.  Returns one row per document:
    ``object_key, username, date, topic``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    rows = keep_content(table(spark, tables_dir, "archived_tweets"))
    docs = saved(feat.add_tokens(rows, stopwords(spark, tables_dir), "content").select(*DOC_KEYS, "tokens"), "tokens")
    if docs.isEmpty():
        return docs.select(*DOC_KEYS, F.lit(None).cast("int").alias("topic"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=places),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="topic"),
        ]
    )
    model = pipeline.fit(docs)
    return model.transform(docs).select(*DOC_KEYS, F.col("topic").cast("int").alias("topic"))

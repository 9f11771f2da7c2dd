"""Text features: tokenized documents, vocabulary, term frequencies, IDF and TF-IDF.

Everything is in long form (one row per document and term) so the work spreads over the cluster:

* per document, ``term_counts`` turns the token array into ``(term, tf)`` pairs by sorting the
  array once, with no shuffle and no document id;
* the vocabulary is a ``groupBy(term)`` over those pairs (partial aggregation before the shuffle),
  ranked by total count then term and cut to ``vocab_size`` -- a cap that is part of the feature;
* weights join back through a broadcast of the vocabulary, whose size is bounded by ``vocab_size``.

The formulas follow MLlib's ``CountVectorizer`` and ``IDF``: raw counts, ``minDF`` as a count or a
fraction of documents, and ``idf = ln((N + 1) / (doc_freq + 1))`` with no normalization.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions.porter import stem_token_arrays
from skylark.functions.tokens import clean_tokens, remove_words
from skylark.operators.language import MAX_LEXICON_WORDS, LexiconTooLarge, load_lexicon
from skylark.operators.tweets import sequence_ids
from skylark.operators.words import explode_present
from skylark.session import saved

# MLlib's default vocabulary size.
DEFAULT_VOCAB_SIZE = 1 << 18


def _empty_terms() -> Column:
    return F.array().cast("array<struct<term:string,tf:bigint>>")


def tokenize_text(text: Column, stopwords: Iterable[str], stem: bool = True) -> Column:
    """Cleaned, stopword-free and (optionally) Porter-stemmed tokens; NULL text gives NULL."""
    tokens = remove_words(clean_tokens(text), stopwords)
    return stem_token_arrays(tokens) if stem else tokens


def without_words(rows: DataFrame, tokens: str, words: DataFrame) -> DataFrame:
    """``rows`` whose array ``tokens`` has lost all of ``words(word)``, a table of any size.

    The distinct tokens of each distinct array are joined with the words; only the found ones come
    back to the rows.  Order and repeats of the other tokens stay.
    """
    keyed = rows.withColumn("_key", F.sha2(F.to_json(tokens), 256))
    texts = keyed.where(F.col("_key").isNotNull()).select("_key", F.array_distinct(tokens).alias("_own")).dropDuplicates(["_key"])
    found = explode_present(texts, F.col("_own"), "word", ["_key"]).join(words.select("word").distinct(), "word")
    found = found.groupBy("_key").agg(F.collect_set("word").alias("_found"))
    kept = F.when(F.col("_found").isNull(), F.col(tokens)).otherwise(F.filter(tokens, lambda t: ~F.array_contains("_found", t)))
    return keyed.join(found, "_key", "left").withColumn(tokens, kept).drop("_key", "_found")


def add_tokens(
    rows: DataFrame, stopwords: DataFrame, text: str, name: str = "tokens", stem: bool = True, max_words: int = MAX_LEXICON_WORDS
) -> DataFrame:
    """Add the tokens of ``tokenize_text`` without the English words of ``stopwords(language, word)``.

    Up to ``max_words`` the words travel with the plan and no row moves; longer lists are joined.
    """
    english = stopwords.where("language = 'english'")
    try:
        words = load_lexicon(english, max_words)["english"]
    except LexiconTooLarge:
        kept = without_words(rows.withColumn(name, clean_tokens(F.col(text))), name, english)
        return kept.withColumn(name, stem_token_arrays(F.col(name))) if stem else kept
    return rows.withColumn(name, tokenize_text(F.col(text), words, stem))


def term_counts(tokens: Column) -> Column:
    """``array<struct<term, tf>>``: each distinct token with its number of occurrences, by term."""

    def per_sorted(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(
            F.sequence(F.lit(0), n - F.lit(1)),
            lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - F.lit(1))),
        )

        def per_starts(st: Column) -> Column:
            return F.transform(
                st,
                lambda start, k: F.struct(
                    F.get(s, start).alias("term"),
                    (F.coalesce(F.get(st, k + F.lit(1)), n) - start).cast("bigint").alias("tf"),
                ),
            )

        return F.when(n > 0, F.transform(F.array(starts), per_starts).getItem(0)).otherwise(_empty_terms())

    return F.transform(F.array(F.array_sort(tokens)), per_sorted).getItem(0)


def term_statistics(documents: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Per term: ``term_count`` (total occurrences) and ``doc_freq`` (documents containing it)."""
    return (
        explode_present(documents, F.col(terms_col), "_t")
        .groupBy(F.col("_t.term").alias("term"))
        .agg(F.sum("_t.tf").alias("term_count"), F.count(F.lit(1)).alias("doc_freq"))
    )


def min_df_threshold(min_df: float, n_documents: int | None) -> float:
    """A ``min_df`` of 1 or more is a document count; below 1 it is a fraction of the documents."""
    if min_df >= 1:
        return float(min_df)
    if n_documents is None:
        raise ValueError("a fractional min_df needs the number of documents")
    return float(min_df) * n_documents


def fit_vocabulary(
    statistics: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: float = 1.0, n_documents: int | None = None
) -> DataFrame:
    """Terms with enough documents, ranked by ``term_count`` desc then ``term``, first ``vocab_size``.

    Columns ``term, index, term_count, doc_freq``; ``index`` is the 0-based rank.  The terms are
    numbered where they lie, so no task gets all of them, and the result is saved.
    """
    threshold = min_df_threshold(min_df, n_documents)
    frequent = statistics.where(F.col("doc_freq") >= F.lit(threshold)).withColumn("_rarity", -F.col("term_count"))
    ranked = sequence_ids(frequent, ["_rarity", "term"]).where(F.col("id") <= int(vocab_size))
    return saved(ranked.select("term", (F.col("id") - 1).cast("int").alias("index"), "term_count", "doc_freq"), "vocabulary")


def with_idf(vocabulary: DataFrame, n_documents: int) -> DataFrame:
    """Adds ``idf = ln((N + 1) / (doc_freq + 1))``."""
    idf = F.log((F.lit(float(n_documents)) + 1.0) / (F.col("doc_freq") + 1.0))
    return vocabulary.withColumn("idf", idf)


def term_frequencies(
    documents: DataFrame,
    vocabulary: DataFrame,
    keep: list[str],
    terms_col: str = "terms",
    vocabulary_columns: list[str] | None = None,
) -> DataFrame:
    """One row per document and vocabulary term in it: ``[keep], term, <vocabulary columns>, tf``."""
    vocabulary_columns = vocabulary_columns or ["index"]
    exploded = explode_present(documents, F.col(terms_col), "_t", keep).select(
        *keep, F.col("_t.term").alias("term"), F.col("_t.tf").alias("tf")
    )
    # A saved vocabulary has a known size: Spark sends it to every task while it is small enough.
    return exploded.join(vocabulary.select("term", *vocabulary_columns), "term").select(*keep, "term", *vocabulary_columns, "tf")


def top_terms(weights: DataFrame, by: str, value: str, k: int = 10, term_col: str = "term") -> DataFrame:
    """The ``k`` largest ``value`` per ``by`` group, ties by term; ``rank`` from 1.

    The row-number filter lets Spark cut each group to ``k`` rows before the shuffle.
    """
    window = Window.partitionBy(by).orderBy(F.col(value).desc(), F.col(term_col).asc())
    return (
        weights.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select(by, F.col("rank").cast("int").alias("rank"), term_col, value)
    )

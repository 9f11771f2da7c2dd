"""Batch jobs over the post feed (``statuses``) and the stopword lexicon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.functions.splitting import split_on_spaces, split_on_whitespace
from skylark.functions.times import utc_day, utc_hour_start
from skylark.functions.tokens import ascii_tokens as ascii_token_array
from skylark.functions.tokens import clean_tokens as clean_token_array
from skylark.functions.tokens import wordpunct_tokens as wordpunct_token_array
from skylark.functions.payloads import encode_tweet_payloads
from skylark.operators import language as lang
from skylark.operators.features import add_tokens, top_terms
from skylark.operators.tweets import (
    dedupe_by_key,
    keyword_matches,
    newest_first,
    sequence_ids as number_rows,
    status_to_tweet as flatten_statuses,
    track_keywords as keep_keyword_posts,
)
from skylark.operators.tweets import posts_per_user as per_user
from skylark.operators.words import count_words, explode_present, explode_words
from skylark.plans.common import (
    ASCII_TOKENS_SQL,
    LEXICON_SQL,
    SPACE_SPLIT,
    WHITESPACE_SPLIT,
    WORDPUNCT_TOKENS_SQL,
    java_split_sql,
    stopwords,
    labelled_sql,
    scores_sql,
    table,
    utc_day_sql,
)
from skylark.session import job_folder, saved
from skylark.sources.connectors import with_connector

# Keywords tracked by default, as the tests of keyword jobs use them.
DEFAULT_KEYWORDS = ("covid", "quarantine", "virus")


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "statuses")


# ---------------------------------------------------------------- splitting and tokens


def words_by_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's words between single spaces, with their position."""
    return explode_words(_statuses(spark, tables_dir), split_on_spaces(F.col("text")), ["status_id"])


def words_by_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's words between runs of whitespace, with their position."""
    return explode_words(_statuses(spark, tables_dir), split_on_whitespace(F.col("text")), ["status_id"])


def ascii_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the ascii language profile: ``status_id, pos, token``."""
    return explode_words(_statuses(spark, tables_dir), ascii_token_array(F.col("text")), ["status_id"], "token")


def wordpunct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and punctuation runs, lower-cased: ``status_id, pos, token``."""
    return explode_words(
        _statuses(spark, tables_dir), wordpunct_token_array(F.col("text")), ["status_id"], "token"
    )


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens for features, with tags and non-letters removed: ``status_id, pos, token``."""
    return explode_words(_statuses(spark, tables_dir), clean_token_array(F.col("text")), ["status_id"], "token")


def _tokenized(spark: SparkSession, tables_dir: str, stem: bool = True) -> DataFrame:
    posts = _statuses(spark, tables_dir).select("status_id", "text")
    return add_tokens(posts, stopwords(spark, tables_dir), "text", stem=stem)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tokens without English stopwords, positions renumbered."""
    return explode_words(_tokenized(spark, tables_dir, stem=False), F.col("tokens"), ["status_id"], "token")


def stem_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of the stopword-free tokens: ``status_id, pos, stem``."""
    return explode_words(_tokenized(spark, tables_dir), F.col("tokens"), ["status_id"], "stem")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's cleaned, stopword-free, stemmed tokens as ``tokenized_content``."""
    return _tokenized(spark, tables_dir).select("status_id", F.col("tokens").alias("tokenized_content"))


# ---------------------------------------------------------------- languages


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and profile, the distinct stopword hits per language."""
    return lang.language_scores_auto(_statuses(spark, tables_dir), stopwords(spark, tables_dir), keep=["status_id"])


def _labels(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    posts = _statuses(spark, tables_dir).select("status_id", "text")
    return lang.label_posts_auto(posts, stopwords(spark, tables_dir), profile).select("status_id", "language")


def detect_language_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each post under the unicode profile."""
    return _labels(spark, tables_dir, "unicode")


def detect_language_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each post under the ascii profile."""
    return _labels(spark, tables_dir, "ascii")


def detector_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts (one per status_id) whose two labels are both present and differ.

    Rows are labelled before copies are removed: copies share their text, so only the id and the
    two labels are shuffled, and the filter above the de-duplication evaluates no label again.
    """
    table = stopwords(spark, tables_dir)
    posts = _statuses(spark, tables_dir).select("status_id", "text")
    labelled = lang.label_posts_auto(posts, table, "unicode", name="unicode_label")
    labelled = lang.label_posts_auto(labelled, table, "ascii", name="ascii_label")
    unique = dedupe_by_key(labelled.select("status_id", "unicode_label", "ascii_label"), ["status_id"])
    return unique.where(F.col("unicode_label") != F.col("ascii_label"))


def filter_language(
    spark: SparkSession, tables_dir: str, language: str = "english", profile: str = "ascii"
) -> DataFrame:
    """Posts labelled ``language`` under ``profile``: ``status_id, text``."""
    posts = _statuses(spark, tables_dir).select("status_id", "text")
    return _keep_language(spark, tables_dir, posts, language, profile)


def _keep_language(spark: SparkSession, tables_dir: str, posts: DataFrame, language: str, profile: str) -> DataFrame:
    """Rows of ``posts`` whose ``text`` has the label ``language`` under ``profile``."""
    table = stopwords(spark, tables_dir)
    try:
        lex = lang.load_lexicon(table)
    except lang.LexiconTooLarge:
        labelled = lang.label_posts_joined(posts, table, profile, name="_label")
        return labelled.where(F.col("_label") == F.lit(language)).drop("_label")
    return lang.filter_language(posts, lex, language, profile)


def route_languages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write each labelled post into the folder of its ascii label; returns the routed rows."""
    output = output or job_folder(spark, "route_languages")
    posts = _statuses(spark, tables_dir).select("status_id", "text")
    routed = (
        lang.label_posts_auto(posts, stopwords(spark, tables_dir), "ascii")
        .select("status_id", "language", "text")
        .where(F.col("text").isNotNull())  # just these have a label
    )
    # Rebalance groups rows by language folder while adaptive execution splits a large language
    # over many tasks (a plain repartition by language would put each language in one task).
    routed.hint("rebalance", "language").write.mode("overwrite").partitionBy("language").parquet(output)
    return spark.read.schema(routed.schema).parquet(output).select("status_id", "language", "text")


def language_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, profile and label: distinct posts and their share of the day's labelled posts.

    Rows are labelled before copies are removed (copies share their text), so the de-duplication
    shuffles the id, day and labels rather than the text.
    """
    table = stopwords(spark, tables_dir)
    posts = _statuses(spark, tables_dir).select("status_id", "created_at", "text")
    labelled = lang.label_posts_auto(posts, table, "unicode", name="unicode_label")
    labelled = lang.label_posts_auto(labelled, table, "ascii", name="ascii_label")
    labelled = dedupe_by_key(
        labelled.select("status_id", "created_at", "unicode_label", "ascii_label"), ["status_id"]
    )
    labels = F.array(
        F.struct(F.lit("unicode").alias("profile"), F.col("unicode_label").alias("language")),
        F.struct(F.lit("ascii").alias("profile"), F.col("ascii_label").alias("language")),
    )
    counts = (
        labelled.select(utc_day(F.col("created_at")).alias("day"), F.explode_outer(labels).alias("_l"))
        .select("day", "_l.profile", "_l.language")
        .where(F.col("language").isNotNull())
        .groupBy("day", "profile", "language")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    day_total = F.sum("posts").over(Window.partitionBy("day", "profile"))
    return counts.withColumn("share", F.col("posts") / day_total)


def top_words_by_language(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per ascii label, the ``k`` most frequent tokens that are not stopwords of that language.

    Each post's own-language stopwords are removed by an anti-join on (language, token) with the
    stopword table, which Spark broadcasts while the table is small.
    """
    table = stopwords(spark, tables_dir)
    posts = _statuses(spark, tables_dir).where(F.col("text").isNotNull()).select("text")
    try:
        lex = lang.load_lexicon(table)
    except lang.LexiconTooLarge:
        labelled = lang.label_posts_joined(posts, table, "ascii").select(
            "language", ascii_token_array(F.col("text"), exact=False).alias("tokens")
        )
    else:
        # Tokenize once: the label reads the same token column that is counted.
        tokenized = posts.select(ascii_token_array(F.col("text"), exact=False).alias("tokens"))
        labelled = tokenized.select(lang.label_from_tokens(F.col("tokens"), lex, "ascii").alias("language"), "tokens")
    tokens = explode_present(labelled, F.col("tokens"), "token", ["language"])
    own = table.select("language", F.col("word").alias("token"))
    kept = tokens.where(F.col("token") != "").join(own, ["language", "token"], "left_anti")
    counts = kept.groupBy("language", "token").agg(F.count(F.lit(1)).alias("count"))
    return top_terms(counts, "language", "count", k=k, term_col="token").select("language", "rank", "token", "count")


# ---------------------------------------------------------------- word counts


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated word over all posts (case-sensitive)."""
    return count_words(_statuses(spark, tables_dir), split_on_whitespace(F.col("text")), name="count")


def english_posts(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Rows labelled english by the ascii profile (repeats kept)."""
    posts = _statuses(spark, tables_dir).select(*columns)
    return _keep_language(spark, tables_dir, posts, "english", "ascii")


def english_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words occur in English posts, and how often (split at single spaces)."""
    english = english_posts(spark, tables_dir)
    return count_words(english, split_on_spaces(F.col("text")), name="total")


def english_word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of creation, the words of English posts and their totals."""
    english = english_posts(spark, tables_dir, ("created_at", "text")).select(
        utc_day(F.col("created_at")).alias("day"), "text"
    )
    return count_words(english, split_on_spaces(F.col("text")), name="total", by=["day"])


def approx_distinct_words_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of the distinct non-empty words written."""
    days = _statuses(spark, tables_dir).select(utc_day(F.col("created_at")).alias("day"), "text")
    words = explode_present(days, split_on_whitespace(F.col("text")), "word", ["day"]).where(F.col("word") != "")
    return words.groupBy("day").agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


# ---------------------------------------------------------------- posts and keywords


def keyword_mentions_by_hour(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Per UTC hour and keyword, the distinct posts mentioning it."""
    statuses = _statuses(spark, tables_dir)
    hours = statuses.select("status_id", utc_hour_start(F.col("created_at")).alias("hour"), "text")
    mentions = explode_present(hours, keyword_matches(F.col("text"), keywords), "keyword", ["status_id", "hour"])
    return mentions.groupBy("hour", "keyword").agg(F.countDistinct("status_id").alias("posts"))


def keyword_language_mix_by_hour(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Per UTC hour, tracked keyword and ascii-profile language: the distinct posts mentioning it.

    Shows which language communities carry each keyword.  Posts are distinct status_id values; a
    post mentioning two keywords counts for each.
    """
    statuses = _statuses(spark, tables_dir).select("status_id", "created_at", "text")
    labelled = lang.label_posts_auto(statuses, stopwords(spark, tables_dir), "ascii")
    hours = labelled.select("status_id", utc_hour_start(F.col("created_at")).alias("hour"), "language", "text")
    mentions = explode_present(
        hours, keyword_matches(F.col("text"), keywords), "keyword", ["status_id", "hour", "language"]
    )
    return mentions.groupBy("hour", "keyword", "language").agg(F.countDistinct("status_id").alias("posts"))


def track_keywords(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = ("covid", "quarantine")
) -> DataFrame:
    """Posts containing a tracked keyword as a whole token, with the keywords found."""
    return keep_keyword_posts(_statuses(spark, tables_dir), keywords)


def posts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and active span per screen name."""
    return per_user(_statuses(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest posts in a repeatable order."""
    return newest_first(_statuses(spark, tables_dir).select("status_id", "created_at", "text"), n)


def dedupe_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per status_id; redelivered copies removed."""
    return dedupe_by_key(_statuses(spark, tables_dir), ["status_id"])


def sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row numbered 1..n by creation time, then status_id."""
    rows = _statuses(spark, tables_dir).select("status_id", "created_at")
    return number_rows(rows, ["created_at", "status_id"]).select("id", "status_id", "created_at")


def status_to_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat tweet rows from nested statuses."""
    return flatten_statuses(_statuses(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of creation: distinct posts and approximate 50/95/99% arrival delays (seconds)."""
    posts = dedupe_by_key(
        _statuses(spark, tables_dir).select("status_id", "created_at", "received_at"), ["status_id"]
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        posts.groupBy(utc_day(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
        .select("day", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


# ---------------------------------------------------------------- publishing


def keyword_tweets(
    statuses: DataFrame, keywords: Sequence[str], schema_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Matching statuses as numbered, framed tweet payloads, and the rows rejected for missing fields.

    Returns ``(tweets, rejects)``; ``tweets`` has ``id, name, screename, location, tweet_content,
    tweet_time, value``.
    """
    matched = keep_keyword_posts(statuses, keywords, keep=["status_id", "created_at", "user"])
    flat = saved(flatten_statuses(matched, keep=["status_id", "created_at"]), "keyword-tweets")
    required = F.col("name").isNotNull() & F.col("screename").isNotNull()
    rejects = flat.where(~required).withColumn(
        "reason", F.when(F.col("name").isNull(), F.lit("missing_name")).otherwise(F.lit("missing_screename"))
    )
    numbered = number_rows(flat.where(required), ["created_at", "status_id"])
    millis = F.unix_millis(F.col("tweet_time"))
    value = encode_tweet_payloads(
        F.lit(int(schema_id)), F.col("name"), F.col("screename"), F.col("location"), F.col("id"),
        F.col("tweet_content"), millis,
    )
    tweets = numbered.select(
        "id", "name", "screename", "location", "tweet_content", "tweet_time", value.alias("value")
    )
    return tweets, rejects


def topic_records(tweets: DataFrame) -> DataFrame:
    """The tweets as keyless records for a topic."""
    return tweets.select(F.lit(None).cast("binary").alias("key"), "value")


def publish_to_topic(tweets: DataFrame, bootstrap_servers: str, topic: str = "kafka-tweets") -> None:
    """Write the records of ``tweets`` to the topic (needs the Spark Kafka package)."""
    writer = (
        topic_records(tweets)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("kafka.compression.type", "snappy")
    )
    with_connector("kafka", writer.save)


def keyword_tweet_publish(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = ("covid", "quarantine"),
    schema_id: int = 1,
    bootstrap_servers: str | None = None,
    topic: str = "kafka-tweets",
    folder: str | None = None,
) -> DataFrame:
    """Track keywords, flatten, number and frame the tweets, and publish them.

    Records go to the topic of a broker if one is given, else to ``<folder>/<topic>`` as Parquet, where
    a loader can pick them up.  Rows without name or screen name go to ``<folder>/rejects``.
    """
    folder = folder or job_folder(spark, "keyword_tweet_publish")
    tweets, rejects = keyword_tweets(_statuses(spark, tables_dir), keywords, schema_id)
    rejects.write.mode("overwrite").parquet(f"{folder}/rejects")
    tweets = saved(tweets, "framed-tweets")
    if bootstrap_servers:
        publish_to_topic(tweets, bootstrap_servers, topic)
    else:
        topic_records(tweets).write.mode("overwrite").parquet(f"{folder}/{topic}")
    return tweets


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the same tables (registered as views under their table names).

_SPACE_WORDS = java_split_sql("text", SPACE_SPLIT)
_WHITESPACE_WORDS = java_split_sql("text", WHITESPACE_SPLIT)
_CLEAN_TOKENS = r"regexp_extract_all(lower(regexp_replace(text, '<[^\n]+?>|[^a-zA-Z]', ' ', 'g')), '[a-z]+')"


def _positions(list_sql: str, name: str, source: str = "statuses") -> str:
    return (
        f"SELECT status_id, CAST(unnest(range(len(l))) AS INTEGER) AS pos, unnest(l) AS {name} "
        f"FROM (SELECT status_id, {list_sql} AS l FROM {source} WHERE text IS NOT NULL)"
    )


WORDS_BY_SPACE_SQL = _positions(_SPACE_WORDS, "word")
WORDS_BY_WHITESPACE_SQL = _positions(_WHITESPACE_WORDS, "word")
ASCII_TOKENS_BY_POST_SQL = _positions(ASCII_TOKENS_SQL, "token")
WORDPUNCT_TOKENS_BY_POST_SQL = _positions(WORDPUNCT_TOKENS_SQL, "token")
CLEAN_TOKENS_BY_POST_SQL = _positions(_CLEAN_TOKENS, "token")
REMOVE_STOPWORDS_SQL = (
    f"WITH {LEXICON_SQL},\n"
    f"kept AS (SELECT status_id, list_filter({_CLEAN_TOKENS}, lambda t: NOT list_contains(en_words, t)) AS l "
    f"FROM statuses, lists WHERE text IS NOT NULL)\n"
    f"SELECT status_id, CAST(unnest(range(len(l))) AS INTEGER) AS pos, unnest(l) AS token FROM kept"
)

WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS count FROM (SELECT unnest({_WHITESPACE_WORDS}) AS word FROM statuses) GROUP BY word"
)

ENGLISH_WORD_COUNT_SQL = labelled_sql("text", "ascii") + (
    f"SELECT word, count(*) AS total FROM (SELECT unnest({_SPACE_WORDS}) AS word FROM labelled "
    f"WHERE language = 'english') GROUP BY word"
)

ENGLISH_WORD_COUNT_BY_DAY_SQL = labelled_sql("created_at, text", "ascii") + (
    f"SELECT day, word, count(*) AS total FROM (SELECT {utc_day_sql('created_at')} AS day, "
    f"unnest({_SPACE_WORDS}) AS word FROM labelled WHERE language = 'english') GROUP BY day, word"
)

LANGUAGE_SCORES_SQL = (
    f"WITH {LEXICON_SQL},\n"
    f"toks AS (SELECT status_id, {ASCII_TOKENS_SQL} AS a, {WORDPUNCT_TOKENS_SQL} AS u "
    f"FROM statuses WHERE text IS NOT NULL)\n"
    f"SELECT status_id, 'unicode' AS profile, CAST(en AS INTEGER) AS english, CAST(es AS INTEGER) AS spanish, "
    f"CAST(it AS INTEGER) AS italian, CAST(fr AS INTEGER) AS french "
    f"FROM (SELECT status_id, {scores_sql('u')} FROM toks, lists)\n"
    f"UNION ALL\n"
    f"SELECT status_id, 'ascii', CAST(en AS INTEGER), CAST(es AS INTEGER), CAST(it AS INTEGER), CAST(fr AS INTEGER) "
    f"FROM (SELECT status_id, {scores_sql('a')} FROM toks, lists)"
)


def _label_sql(profile: str) -> str:
    return labelled_sql("status_id", profile) + (
        "SELECT s.status_id, l.language FROM statuses s LEFT JOIN "
        "(SELECT DISTINCT status_id, language FROM labelled) l ON s.status_id = l.status_id"
    )


DETECT_LANGUAGE_ASCII_SQL = _label_sql("ascii")
DETECT_LANGUAGE_UNICODE_SQL = _label_sql("unicode")

DETECTOR_DISAGREEMENT_SQL = (
    f"WITH u AS ({labelled_sql('status_id', 'unicode')} SELECT DISTINCT status_id, language FROM labelled),\n"
    f"a AS ({labelled_sql('status_id', 'ascii')} SELECT DISTINCT status_id, language FROM labelled)\n"
    f"SELECT u.status_id, u.language AS unicode_label, a.language AS ascii_label "
    f"FROM u JOIN a ON u.status_id = a.status_id WHERE u.language <> a.language"
)

FILTER_LANGUAGE_SQL = labelled_sql("status_id, text", "ascii") + (
    "SELECT status_id, text FROM labelled WHERE language = 'english'"
)

ROUTE_LANGUAGES_SQL = labelled_sql("status_id, text", "ascii") + "SELECT status_id, language, text FROM labelled"

LANGUAGE_SHARE_BY_DAY_SQL = (
    f"WITH u AS ({labelled_sql('status_id, created_at', 'unicode')} "
    f"SELECT DISTINCT status_id, created_at, 'unicode' AS profile, language FROM labelled),\n"
    f"a AS ({labelled_sql('status_id, created_at', 'ascii')} "
    f"SELECT DISTINCT status_id, created_at, 'ascii' AS profile, language FROM labelled),\n"
    f"c AS (SELECT {utc_day_sql('created_at')} AS day, profile, language, count(DISTINCT status_id) AS posts "
    f"FROM (SELECT * FROM u UNION ALL SELECT * FROM a) GROUP BY ALL)\n"
    f"SELECT day, profile, language, posts, posts / sum(posts) OVER (PARTITION BY day, profile) AS share FROM c"
)

TOP_WORDS_BY_LANGUAGE_SQL = labelled_sql("text", "ascii") + (
    ", own AS (SELECT language, list(word) AS words FROM lexicon GROUP BY language),\n"
    f"toks AS (SELECT l.language, unnest({ASCII_TOKENS_SQL}) AS token FROM labelled l),\n"
    "counts AS (SELECT t.language, t.token, count(*) AS count FROM toks t LEFT JOIN own o ON o.language = t.language "
    "WHERE t.token <> '' AND NOT list_contains(coalesce(o.words, []::VARCHAR[]), t.token) GROUP BY ALL)\n"
    "SELECT language, CAST(rank AS INTEGER) AS rank, token, count FROM (SELECT *, row_number() OVER "
    "(PARTITION BY language ORDER BY count DESC, token ASC) AS rank FROM counts) WHERE rank <= 10"
)

KEYWORD_MENTIONS_BY_HOUR_SQL = (
    f"SELECT to_timestamp(floor(epoch_us(created_at) / 3600000000) * 3600) AS hour, keyword, "
    f"count(DISTINCT status_id) AS posts FROM (SELECT status_id, created_at, "
    f"unnest(list_intersect({WORDPUNCT_TOKENS_SQL}, ['covid', 'quarantine', 'virus'])) AS keyword "
    f"FROM statuses WHERE text IS NOT NULL) GROUP BY ALL"
)

KEYWORD_LANGUAGE_MIX_BY_HOUR_SQL = labelled_sql("status_id, created_at, text", "ascii") + (
    f"SELECT to_timestamp(floor(epoch_us(created_at) / 3600000000) * 3600) AS hour, keyword, language, "
    f"count(DISTINCT status_id) AS posts FROM (SELECT status_id, created_at, language, "
    f"unnest(list_intersect({WORDPUNCT_TOKENS_SQL}, ['covid', 'quarantine', 'virus'])) AS keyword "
    f"FROM labelled) GROUP BY ALL"
)

TRACK_KEYWORDS_SQL = (
    f"SELECT status_id, text, matched FROM (SELECT status_id, text, "
    f"list_sort(list_intersect({WORDPUNCT_TOKENS_SQL}, ['covid', 'quarantine'])) AS matched "
    f"FROM statuses WHERE text IS NOT NULL) WHERE len(matched) > 0"
)

POSTS_PER_USER_SQL = (
    "SELECT \"user\".screen_name AS screen_name, count(DISTINCT status_id) AS posts, "
    "min(created_at) AS first_post, max(created_at) AS last_post FROM statuses GROUP BY 1"
)

PREVIEW_SQL = "SELECT status_id, created_at, text FROM statuses ORDER BY created_at DESC, status_id DESC LIMIT 20"

DEDUPE_STATUSES_SQL = "SELECT DISTINCT ON (status_id) status_id, created_at, text, \"user\", received_at FROM statuses"

SEQUENCE_IDS_SQL = (
    "SELECT row_number() OVER (ORDER BY created_at, status_id) AS id, status_id, created_at FROM statuses"
)

STATUS_TO_TWEET_SQL = (
    "SELECT status_id, \"user\".name AS name, \"user\".screen_name AS screename, "
    "coalesce(\"user\".location, 'none') AS location, text AS tweet_content, "
    "date_trunc('millisecond', created_at) AS tweet_time FROM statuses"
)

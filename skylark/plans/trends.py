"""What people talk about: words that rise from day to day, and words that accompany keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.functions.times import utc_day
from skylark.functions.tokens import wordpunct_tokens
from skylark.operators.tweets import dedupe_by_key
from skylark.plans.common import LEXICON_SQL, WORDPUNCT_TOKENS_SQL, stopwords, table, utc_day_sql
from skylark.plans.posts import DEFAULT_KEYWORDS
from skylark.session import job_folder

# A link: from its scheme to the next white space.
LINK = r"(?i)https?://\S*"


def post_words(statuses: DataFrame) -> DataFrame:
    """One row per post with text: ``status_id, created_at`` and its distinct ``words``.

    Links are cut out; a word holds at least one letter.  Stopwords are still there: dropping them
    after counting joins one row per word instead of one per occurrence.
    """
    posts = statuses.where(F.col("text").isNotNull()).select("status_id", "created_at", "text")
    tokens = wordpunct_tokens(F.regexp_replace("text", LINK, ""))
    words = F.array_distinct(F.filter(tokens, lambda t: t.rlike(r"\p{L}")))
    return dedupe_by_key(posts, ["status_id"]).select("status_id", "created_at", words.alias("words"))


def _stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all languages' stopword lists, in lower case."""
    return stopwords(spark, tables_dir).select(F.lower("word").alias("word")).distinct()


def trending_words_by_day(spark: SparkSession, tables_dir: str, k: int = 10, days: int = 7) -> DataFrame:
    """Per UTC day the ``k`` words whose share of posts rose most over the ``days`` days before.

    ``share`` and ``baseline`` are shares of all posts of the day and of the days before.  Rises are
    compared as exact fractions, equal ones by word; days without posts before them give no rows.
    """
    # An entry without a word counts the posts of its day.
    entries = post_words(table(spark, tables_dir, "statuses")).select(
        utc_day(F.col("created_at")).alias("day"), F.explode_outer(F.concat("words", F.array(F.lit(None)))).alias("word")
    )
    counts = entries.groupBy("day", "word").agg(F.count(F.lit(1)).alias("posts"))
    path = job_folder(spark, "daily_words")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)

    totals = counts.where("word IS NULL").select("day", F.col("posts").alias("_all"))
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    before = totals.select(following.alias("day"), "_all").groupBy("day").agg(F.sum("_all").alias("_all_before"))
    words = counts.where("word IS NOT NULL").join(_stop_list(spark, tables_dir), "word", "left_anti")
    # One row per day in each word's window, however many posts there are.
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    earlier = F.sum("posts").over(Window.partitionBy("word").orderBy(number).rangeBetween(-days, -1))
    rated = words.withColumn("_before", F.coalesce(earlier, F.lit(0))).join(totals.join(before, "day"), "day")
    # Within a day all rises have the same denominator, so their numerators rank them exactly.
    wide = [F.col(c).cast("decimal(19,0)") for c in ("posts", "_all_before", "_before", "_all")]
    rated = rated.withColumn("_rise", wide[0] * wide[1] - wide[2] * wide[3]).where("_rise > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("_rise"), "word"))
    share, baseline = F.col("posts") / F.col("_all"), F.col("_before") / F.col("_all_before")
    return rated.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", "rank", "word", "posts", share.alias("share"), baseline.alias("baseline"), (share - baseline).alias("rise")
    )


def keyword_companions(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Words that share posts with each keyword, and how much more often than chance (``lift``).

    ``together`` counts the posts with both, ``posts`` those with the word.  Words are counted once,
    with a counter for each keyword, so no pair of words is ever formed.
    """
    keywords = sorted({k.lower() for k in keywords})
    posts = post_words(table(spark, tables_dir, "statuses"))
    # An entry without a word counts all posts, and the posts of each keyword.
    entries = posts.select(
        F.array_intersect("words", F.array(*map(F.lit, keywords)).cast("array<string>")).alias("_found"),
        F.explode_outer(F.concat("words", F.array(F.lit(None)))).alias("word"),
    )
    both = [F.count(F.when(F.array_contains("_found", k), 1)).alias(f"_k{i}") for i, k in enumerate(keywords)]
    counts = entries.groupBy("word").agg(F.count(F.lit(1)).alias("posts"), *both)
    path = job_folder(spark, "keyword_words")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)

    every = counts.where("word IS NULL").first()
    pairs = [
        F.struct(F.lit(k).alias("keyword"), F.col(f"_k{i}").alias("together"), F.lit(every[f"_k{i}"] if every else 0).cast("bigint").alias("n"))
        for i, k in enumerate(keywords)
    ]
    if not pairs:
        pairs = [F.lit(None).cast("struct<keyword:string,together:bigint,n:bigint>")]
    words = counts.where("word IS NOT NULL").join(_stop_list(spark, tables_dir), "word", "left_anti")
    rows = words.select("word", "posts", F.explode(F.array(*pairs)).alias("_p")).select("_p.*", "word", "posts")
    rows = rows.where("together > 0 AND keyword <> word")
    rows = rows.join(_stop_list(spark, tables_dir).withColumnRenamed("word", "keyword"), "keyword", "left_anti")
    total = F.lit(float(every["posts"] if every else 0))
    lift = F.col("together") * total / (F.col("n").cast("double") * F.col("posts"))
    return rows.select("keyword", "word", "together", "posts", lift.alias("lift"))


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the same tables (registered as views under their table names).

_POST_WORDS_SQL = f"""{LEXICON_SQL},
posts AS (
    SELECT status_id, any_value(created_at) AS created_at, any_value(regexp_replace(text, 'https?://\\S*', '', 'gi')) AS text
    FROM statuses WHERE text IS NOT NULL GROUP BY status_id
),
post_words AS (
    SELECT DISTINCT status_id, {utc_day_sql('created_at')} AS day, word
    FROM (SELECT status_id, created_at, unnest({WORDPUNCT_TOKENS_SQL}) AS word FROM posts)
    WHERE regexp_matches(word, '\\pL') AND word NOT IN (SELECT lower(word) FROM lexicon)
)"""

TRENDING_WORDS_BY_DAY_SQL = f"""
WITH {_POST_WORDS_SQL},
totals AS (SELECT {utc_day_sql('created_at')} AS day, count(*) AS n FROM posts GROUP BY 1),
counts AS (SELECT day, word, count(*) AS posts FROM post_words GROUP BY ALL),
earlier AS (
    SELECT d.day, sum(t.n) AS m FROM totals d JOIN totals t ON t.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY d.day
),
rated AS (
    SELECT c.day, c.word, c.posts, t.n, e.m, coalesce(
        (SELECT sum(b.posts) FROM counts b WHERE b.word = c.word AND b.day BETWEEN c.day - 7 AND c.day - 1), 0) AS b
    FROM counts c JOIN totals t ON t.day = c.day JOIN earlier e ON e.day = c.day
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts * m - b * n DESC, word) AS rank
    FROM rated WHERE posts * m > b * n
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, posts, posts / n AS share, CAST(b AS DOUBLE) / m AS baseline,
       posts / n - CAST(b AS DOUBLE) / m AS rise
FROM ranked WHERE rank <= 10"""

KEYWORD_COMPANIONS_SQL = f"""
WITH {_POST_WORDS_SQL},
counts AS (SELECT word, count(*) AS posts FROM post_words GROUP BY word),
pairs AS (
    SELECT k.word AS keyword, w.word, count(*) AS together
    FROM post_words k JOIN post_words w USING (status_id)
    WHERE k.word IN ('covid', 'quarantine', 'virus') AND k.word <> w.word GROUP BY ALL
)
SELECT p.keyword, p.word, p.together, c.posts, p.together * (SELECT count(*) FROM posts) / (k.posts * c.posts) AS lift
FROM pairs p JOIN counts c ON c.word = p.word JOIN counts k ON k.word = p.keyword"""

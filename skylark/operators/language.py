"""Language identification by stopword overlap.

A post's score for a language is the number of *distinct* tokens of the post that are words of that
language's stopword list.  The label is the best-scoring language; ties go to the first language of
the profile's order, and there is no "unknown" label.  Two profiles exist:

* ``unicode``: word and punctuation runs (``wordpunct_tokens``); ties favour english, spanish,
  italian, french, so a post without hits is english.
* ``ascii``: ASCII letters only (``ascii_tokens``); ties favour spanish, english, italian, french,
  so a post without hits is spanish.

NULL text gives a NULL label.  The lexicon is a small dimension (stopword lists); it is collected
once, checked against a size bound, and travels with the plan as literal arrays, so labelling is a
narrow, shuffle-free projection.  The distinct tokens are bound once per row (inside ``transform``)
so a filter on the label does not copy the tokenizer into the plan several times, and each
language's hits are hash-set lookups.  A lexicon beyond the bound is handled by a join of each
distinct text's tokens with the stopword table (``label_posts_auto``, ``language_scores_auto``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions.tokens import ascii_tokens, wordpunct_tokens

LANGUAGES = ("english", "spanish", "italian", "french")
PROFILES = ("unicode", "ascii")
TIE_ORDER = {
    "unicode": ("english", "spanish", "italian", "french"),
    "ascii": ("spanish", "english", "italian", "french"),
}
# Tokenizers for scoring; empty tokens never match a stopword, so the ascii split need not drop them.
TOKENIZERS: dict[str, Callable[[Column], Column]] = {
    "unicode": wordpunct_tokens,
    "ascii": lambda text: ascii_tokens(text, exact=False),
}

# Upper bound on lexicon words carried as literals in a plan.
MAX_LEXICON_WORDS = 20_000

Lexicon = Mapping[str, list[str]]


class LexiconTooLarge(ValueError):
    """The stopword table exceeds the bound for literal lexicons."""


def load_lexicon(stopwords: DataFrame, max_words: int = MAX_LEXICON_WORDS) -> dict[str, list[str]]:
    """Collect the ``(language, word)`` table into sorted word lists, refusing oversize tables."""
    rows = stopwords.select("language", "word").limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise LexiconTooLarge(f"stopword table has more than {max_words} rows")
    lexicon: dict[str, set[str]] = {lang: set() for lang in LANGUAGES}
    for row in rows:
        lexicon.setdefault(row["language"], set()).add(row["word"])
    return {lang: sorted(words) for lang, words in lexicon.items()}


def _hits(distinct_tokens: Column, words: list[str]) -> Column:
    if not words:
        return F.lit(0)
    # ``isin`` over a literal list becomes a hash-set lookup built once per plan.
    return F.size(F.filter(distinct_tokens, lambda t: t.isin(words)))


def score_columns(distinct_tokens: Column, lexicon: Lexicon) -> dict[str, Column]:
    """Per language, the number of the (already distinct) tokens found in its word list.

    ``distinct_tokens`` should be a bound value (a column or lambda variable); it is read once per
    language.
    """
    return {lang: _hits(distinct_tokens, list(lexicon.get(lang, []))) for lang in LANGUAGES}


def best_language(scores: Mapping[str, Column], order: tuple[str, ...]) -> Column:
    """The language with the highest score; ties go to the earliest language of ``order``."""
    ranked = [
        F.struct(scores[lang].alias("score"), F.lit(-i).alias("priority"), F.lit(lang).alias("language"))
        for i, lang in enumerate(order)
    ]
    return F.greatest(*ranked).getField("language")


def label_from_tokens(tokens: Column, lexicon: Lexicon, profile: str = "ascii") -> Column:
    """Label column for an array of the profile's tokens (for example a column already computed)."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    order = TIE_ORDER[profile]
    bound = F.transform(
        F.array(F.array_distinct(tokens)), lambda t: best_language(score_columns(t, lexicon), order)
    )
    return bound.getItem(0)


def language_label(text: Column, lexicon: Lexicon, profile: str = "ascii") -> Column:
    """Label column for ``text`` under ``profile``; NULL text gives NULL."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    return F.when(text.isNotNull(), label_from_tokens(TOKENIZERS[profile](text), lexicon, profile))


def language_scores(
    posts: DataFrame, lexicon: Lexicon, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Per post with non-NULL text and per profile: ``profile`` and one score column per language."""
    keep = keep or []
    text = F.col(text_col)
    def scorer(profile: str) -> Callable[[Column], Column]:
        def scored(tokens: Column) -> Column:
            scores = score_columns(tokens, lexicon)
            return F.struct(F.lit(profile).alias("profile"), *[scores[l].alias(l) for l in LANGUAGES])

        return scored

    # Bind each profile's distinct tokens once per row; the four scores read the bound value.
    per_profile = [
        F.transform(F.array(F.array_distinct(TOKENIZERS[p](text))), scorer(p)).getItem(0) for p in PROFILES
    ]
    return (
        posts.where(text.isNotNull())
        .select(*keep, F.explode_outer(F.array(*per_profile)).alias("_s"))
        .select(*keep, "_s.profile", *[F.col(f"_s.{l}").cast("int").alias(l) for l in LANGUAGES])
    )


def label_posts(
    posts: DataFrame, lexicon: Lexicon, profile: str = "ascii", text_col: str = "text", name: str = "language"
) -> DataFrame:
    """Add the ``profile`` label of ``text_col`` as column ``name``."""
    return posts.withColumn(name, language_label(F.col(text_col), lexicon, profile))


def filter_language(
    posts: DataFrame, lexicon: Lexicon, language: str = "english", profile: str = "ascii", text_col: str = "text"
) -> DataFrame:
    """Posts whose label under ``profile`` equals ``language`` (NULL text is never kept)."""
    return posts.where(language_label(F.col(text_col), lexicon, profile) == F.lit(language))


# ---------------------------------------------------------------- lexicons beyond the literal bound


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def joined_scores(posts: DataFrame, stopwords: DataFrame, profile: str, text_col: str = "text") -> DataFrame:
    """Scores per distinct text, by joining its distinct tokens with the ``(language, word)`` table.

    Texts are keyed by a SHA-256 digest, so repeated texts are scored once and only the digest is
    shuffled with the tokens.  Returns ``_digest`` and one score column per language.
    """
    texts = (
        posts.where(F.col(text_col).isNotNull())
        .select(_digest(F.col(text_col)).alias("_digest"), F.col(text_col).alias("_text"))
        .dropDuplicates(["_digest"])
    )
    tokens = texts.select(
        "_digest", F.explode_outer(F.array_distinct(TOKENIZERS[profile](F.col("_text")))).alias("_token")
    ).where(F.col("_token").isNotNull())
    words = stopwords.select(F.col("language").alias("_language"), F.col("word").alias("_token")).distinct()
    hits = tokens.join(words, "_token").groupBy("_digest", "_language").agg(F.count(F.lit(1)).alias("_n"))
    scores = hits.groupBy("_digest").agg(
        *[F.sum(F.when(F.col("_language") == lang, F.col("_n")).otherwise(0)).cast("int").alias(lang) for lang in LANGUAGES]
    )
    return texts.select("_digest").join(scores, "_digest", "left").select(
        "_digest", *[F.coalesce(F.col(lang), F.lit(0)).alias(lang) for lang in LANGUAGES]
    )


def label_posts_joined(
    posts: DataFrame, stopwords: DataFrame, profile: str = "ascii", text_col: str = "text", name: str = "language"
) -> DataFrame:
    """``label_posts`` for a lexicon of any size: scores come from a join, not from literals."""
    scores = joined_scores(posts, stopwords, profile, text_col)
    keyed = posts.withColumn("_digest", F.when(F.col(text_col).isNotNull(), _digest(F.col(text_col))))
    labelled = keyed.join(scores, "_digest", "left")
    label = best_language({lang: F.col(lang) for lang in LANGUAGES}, TIE_ORDER[profile])
    return labelled.withColumn(name, F.when(F.col(text_col).isNotNull(), label)).drop("_digest", *LANGUAGES)


def language_scores_joined(
    posts: DataFrame, stopwords: DataFrame, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``language_scores`` for a lexicon of any size."""
    keep = keep or []
    rows = posts.where(F.col(text_col).isNotNull()).select(*keep, text_col)
    keyed = rows.withColumn("_digest", _digest(F.col(text_col)))
    out = []
    for profile in PROFILES:
        scores = joined_scores(rows, stopwords, profile, text_col)
        out.append(
            keyed.join(scores, "_digest").select(*keep, F.lit(profile).alias("profile"), *LANGUAGES)
        )
    return out[0].unionByName(out[1])


def labeller(
    stopwords: DataFrame, profile: str = "ascii", text_col: str = "text", name: str = "language", max_words: int = MAX_LEXICON_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """A function that labels posts, such as the micro-batches of a stream.

    The stopword table is looked at once: within ``max_words`` it travels as literals, else each
    call joins the posts' tokens with it.
    """
    try:
        lexicon = load_lexicon(stopwords, max_words)
    except LexiconTooLarge:
        return lambda posts: label_posts_joined(posts, stopwords, profile, text_col, name)
    return lambda posts: label_posts(posts, lexicon, profile, text_col, name)


def label_posts_auto(
    posts: DataFrame,
    stopwords: DataFrame,
    profile: str = "ascii",
    text_col: str = "text",
    name: str = "language",
    max_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Label posts, with the lexicon as literals when it is within ``max_words``, else by a join."""
    return labeller(stopwords, profile, text_col, name, max_words)(posts)


def language_scores_auto(
    posts: DataFrame, stopwords: DataFrame, text_col: str = "text", keep: list[str] | None = None,
    max_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Per-profile scores, with literal lexicons within ``max_words``, else by a join."""
    try:
        lexicon = load_lexicon(stopwords, max_words)
    except LexiconTooLarge:
        return language_scores_joined(posts, stopwords, text_col, keep)
    return language_scores(posts, lexicon, text_col, keep)

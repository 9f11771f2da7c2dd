"""Document quality scores learned from preferences (Bradley-Terry).

Every labelled good text is preferred to every labelled bad one.  The score is linear in measures
of the text, and its weights minimise the mean logistic loss of the score differences of all these
pairs.  The loss of a pair depends on two scores only, so texts with nearly the same score are
added up first: one aggregation over all labelled texts then stands for all their pairs.
The decision threshold is a quantile of the scores: the share of bad texts among all labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm.components import stored
from skylark.llm.quality_rules import BLANKS, STOP_WORDS

# Steps into which the range of scores is divided.  Pairs are compared by the mean scores of their
# steps, which changes the chance of a pair by less than 0.001 for scores that span 200.
STEPS = 2_000
# A set of single letters is one table lookup per character; ranges are compared one after the other.
CAPITALS = "[ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ]"
# A word, a space and the same word.  Words are taken whole (``++``), never tried again by their beginnings.
REPEATED_WORD = r"(?<!\S)(\S++) \1(?=\s|$)"
# The score that stands for the threshold.
DECISION = 0.7


def _measures(text: Column) -> dict[str, Column]:
    """Measures of ``_text`` and ``_words``, each between 0 and about 1."""
    words = F.greatest(F.size("_words"), F.lit(1))
    chars = F.greatest(F.char_length(text), F.lit(1))
    return {
        "empty": (F.size("_words") == 0).cast("double"),
        "distinct_words": F.size(F.array_distinct("_words")) / F.pow(words, F.lit(0.9)),
        "word_length": F.least(F.lit(2.0), chars / words / 10),
        "stop_words": F.size(F.array_intersect("_words", F.array(*map(F.lit, STOP_WORDS)))) / F.pow(words, F.lit(0.5)),
        "symbols": F.least(F.lit(1.0), F.regexp_count(text, F.lit(r"[#*$%&|<>=_~^\\{}\[\]]")) / words),
        "doubled_marks": F.least(F.lit(1.0), F.regexp_count(text, F.lit(r"[^\w\s]{2}")) / words),
        "shouted": F.least(F.lit(1.0), F.regexp_count(text, F.lit(CAPITALS + "{2}")) / words),
        "repeated_words": F.least(F.lit(1.0), F.regexp_count(text, F.lit(REPEATED_WORD)) / words * 2),
        "sentences": F.least(F.lit(1.0), F.regexp_count(text, F.lit(r"[.!?]\s")) / words * 5),
        "digits": F.least(F.lit(1.0), F.regexp_count(text, F.lit(r"[0-9]+")) / words),
    }


def with_measures(documents: DataFrame, text: str) -> tuple[DataFrame, list[str]]:
    """``documents`` with an array column ``_measures``, kept if it is there, and the measures' names."""
    measures = _measures(F.col("_text"))
    if "_measures" in documents.columns:
        return documents, list(measures)
    frame = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    frame = frame.withColumn("_words", F.array_remove(F.split("_text", BLANKS + "+"), ""))
    return frame.withColumn("_measures", F.array(*measures.values())).drop("_text", "_words"), list(measures)


def _raw_score(weights: list[float], measures: str = "_measures") -> Column:
    return sum((F.col(measures)[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))


@dataclass
class Ranking:
    """Weights of the measures, and how raw scores turn into scores from 0 to 1."""

    weights: list[float]
    threshold: float
    scale: float

    def score(self, measures: str = "_measures") -> Column:
        at_threshold = float(np.log(DECISION / (1 - DECISION)))
        return 1 / (1 + F.exp(-((_raw_score(self.weights, measures) - self.threshold) * self.scale + at_threshold)))


def _newton_step(good: tuple, bad: tuple, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The change of the weights that Newton's method asks for.

    Each side has, per step of the scores, the number of texts, the sums of their measures and the
    sums of the measures' products.
    """
    (n_good, sum_good, products_good), (n_bad, sum_bad, products_bad) = good, bad
    pairs = n_good.sum() * n_bad.sum()
    gaps = (sum_good @ weights / n_good)[:, None] - (sum_bad @ weights / n_bad)[None, :]
    chance = 1 / (1 + np.exp(-np.clip(gaps, -30, 30)))
    missed, bent = 1 - chance, chance * (1 - chance)
    slope = ((n_good @ missed) @ sum_bad - (missed @ n_bad) @ sum_good) / pairs + penalty * weights
    mixed = sum_good.T @ bent @ sum_bad
    bend = np.tensordot(bent @ n_bad, products_good, 1) + np.tensordot(n_good @ bent, products_bad, 1) - mixed - mixed.T
    return -np.linalg.solve(bend / pairs + penalty * np.eye(len(weights)), slope)


def fit_pairs(rows: DataFrame, size: int, rounds: int = 25, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss over all pairs of a good and a bad row.

    ``rows(quality, _measures)`` holds both kinds; ``size`` is the number of measures.
    """
    columns = [F.col("_measures")[k] for k in range(size)]
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    ends = np.array(rows.agg(*map(F.min, columns), *map(F.max, columns)).first(), dtype=float).reshape(2, size)
    sums = [F.count("*"), *map(F.sum, columns), *[F.sum(columns[i] * columns[j]) for i, j in upper]]
    sums = [column.cast("double").alias(f"_{k}") for k, column in enumerate(sums)]
    weights = np.zeros(size)
    for _ in range(rounds):
        low, high = np.sort(ends * weights, axis=0).sum(axis=1)
        step = F.floor((_raw_score(weights) - float(low)) / max(float(high - low) / STEPS, 1e-9))
        found = rows.groupBy("quality", step.alias("_step")).agg(*sums).orderBy("quality", "_step").toPandas()
        sides = []
        for quality in (1, 0):
            own = found[found["quality"] == quality].drop(columns=["quality", "_step"]).to_numpy(dtype=float)
            products = np.zeros((len(own), size, size))
            for k, (i, j) in enumerate(upper):
                products[:, i, j] = products[:, j, i] = own[:, 1 + size + k]
            sides.append((own[:, 0], own[:, 1 : 1 + size], products))
        move = _newton_step(*sides, weights, penalty)
        weights += move
        if np.abs(move).max() < 1e-3:
            break
    # Sums of the same rows differ in their last digits from run to run.
    return np.round(weights, 8)


def _middle(rows: DataFrame, rank: int) -> float:
    """The middle between the ``rank``-th lowest ``_raw`` and the next one.

    Counts the rows by steps of their value, then those of the step that holds both, and so on.
    """
    low, high = rows.agg(F.min("_raw"), F.max("_raw")).first()
    while (width := (high - low) / STEPS) > 0:
        step = F.floor((F.col("_raw") - low) / width).alias("_step")
        found = rows.where(F.col("_raw").between(low, high)).groupBy(step).agg(
            F.count("*").alias("n"), F.min("_raw").alias("least"), F.max("_raw").alias("most")
        ).orderBy("_step").toPandas()
        upto = found["n"].cumsum().to_numpy()
        at = int(np.searchsorted(upto, rank))
        if upto[at] == rank:
            return float(found["most"][at] + found["least"][at + 1]) / 2
        rank -= int(upto[at] - found["n"][at])
        low, high = float(found["least"][at]), float(found["most"][at])
    return float(low)


def fit_ranking(documents: DataFrame, labels: DataFrame, text: str = "text") -> Ranking:
    """Learn a ranking from ``labels(doc_id, quality)``: 1 for good, 0 for bad, null for unknown.

    All labelled texts are used.  Ids labelled twice count as bad if one label says so.  Without
    labels of both kinds all weights are 0 and every text scores 0.5.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    measured, names = with_measures(documents, text)
    rows = stored(measured.select("doc_id", "_measures").join(known, "doc_id").select("quality", "_measures"), "labelled-measures")
    counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return Ranking([0.0] * len(names), float(np.log(DECISION / (1 - DECISION))), 1.0)
    weights = fit_pairs(rows, len(names)).tolist()
    scores = rows.select(_raw_score(weights).alias("_raw"))
    spread = round(scores.agg(F.stddev_pop("_raw")).first()[0], 8)
    return Ranking(weights, _middle(scores, counts[0]), 3.0 / max(spread, 1e-9))


def rank_documents(documents: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Add ``score`` (higher is better) and ``predicted`` (1 from the threshold on) to ``documents``.

    Null and empty texts are scored too; equal texts get equal scores.
    """
    columns = [c for c in documents.columns if c not in ("score", "predicted")]
    rows, _ = with_measures(documents, text)
    rows = rows.withColumn("score", ranking.score())
    return rows.select(*columns, "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all ids that is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a ranking that never saw the labels of held-out ids."""
    # The texts are measured once, for training and for the scores.
    measured, _ = with_measures(documents.select("doc_id", "text"), "text")
    measured = stored(measured.select("doc_id", "_measures"), "text-measures")
    ranked = rank_documents(measured, fit_ranking(measured, labels.where(~held_out(F.col("doc_id")))))
    return ranked.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

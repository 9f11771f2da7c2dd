"""Mixing sources by temperature, with every document kept and repeats limited.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (the natural mix).  The exponent is bisected until the weights reach the target entropy or
the smallest source would be repeated too often.  The largest source then passes once and the
others as many times as their weights ask for: whole passes, and for the fraction left over a part
of a pass, taken block by block in a random order until its token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import job_folder

# Part passes are cut at block ends, so a source's budget is met to one block of its text.
BLOCKS = 1_024
EXPONENTS_PER_SCAN = 15
SCANS = 5
# A plan of the sources up to this size is sent to every task; the documents then need no shuffle.
BROADCAST_BYTES = 16 << 20
# Beyond it, the documents of a source meet its plan in this many groups.
GROUPS = 64


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at four bytes each, without running a tokenizer; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def find_exponent(sources: DataFrame, target_entropy: float, max_repeats: float) -> float:
    """Bisect the exponent over ``sources(tokens)``, several halvings in each scan of the table.

    ``target_entropy`` is a share of the entropy of equal weights.  Returns the largest exponent
    that reaches it, or the smallest that repeats no source more than ``max_repeats`` times.
    """
    known = sources.where("tokens > 0")
    total, most, least, count = known.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if count < 2 or most == least:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for scan in range(SCANS):
        step = (high - low) / (EXPONENTS_PER_SCAN + 1)
        tried = [low + step * k for k in range(1, EXPONENTS_PER_SCAN + 1)] + ([1.0] if scan == 0 else [])
        sums = [F.struct(F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share))) for a in tried]
        found = known.agg(*[s.alias(f"a{k}") for k, s in enumerate(sums)]).first()
        for exponent, (weights, logs) in zip(tried, found, strict=True):
            entropy = math.log(weights) - exponent * logs / weights
            even = entropy >= target_entropy * math.log(count)
            if even or (most / least) ** (1 - exponent) >= max_repeats:
                low = max(low, exponent)
            else:
                high = min(high, exponent)
        if low >= 1.0:
            return 1.0
    return high


def mix_sources(
    documents: DataFrame, target_entropy: float = 0.9, max_repeats: float = 2.0, seed: int = 0, source: str = "source", text: str = "text"
) -> DataFrame:
    """The documents with ``mix_pass`` (from 1) and ``mix_position`` (0 to 1) added.

    Every document passes at least once.  Sorted by ``mix_position``, any stretch of the result
    holds the sources at about their weights.  Documents without a source are a source of their
    own; sources without text pass once.  Repeated rows count each.
    """
    own = documents.columns
    numbered = [f"_{k}" for k in range(len(own))]  # keeps them apart from the columns added here
    documents, named = documents.toDF(*numbered), dict(zip(own, numbered, strict=True))
    source, text = named[source], named[text]
    spark = documents.sparkSession
    dealt = documents.withColumn("_block", F.pmod(F.xxhash64(named.get("doc_id", text), text, F.lit(seed)), F.lit(BLOCKS)))
    # The random order of the blocks in a part pass.
    dealt = dealt.withColumn("_rank", F.xxhash64("_block", F.lit(seed + 1)))
    path = job_folder(spark, "source-blocks")
    counted = dealt.groupBy(F.col(source).alias("_source"), "_rank").agg(F.sum(estimated_tokens(F.col(text))).alias("tokens"))
    counted.write.parquet(path)
    blocks = spark.read.schema(counted.schema).parquet(path)

    sources = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    most, size = sources.agg(F.max("tokens"), F.sum(F.coalesce(F.octet_length("_source"), F.lit(0)) + 64)).first()
    most = most or 0
    repeats = F.when(F.col("tokens") > 0, F.pow(F.lit(float(most)) / F.col("tokens"), F.lit(1.0 - exponent))).otherwise(1.0)
    plan = sources.withColumn("_repeats", F.round(repeats, 9)).withColumn("_whole", F.floor("_repeats").cast("int"))

    # A part pass takes blocks in rank order while their middle lies inside the budget, which is
    # the same as taking all ranks up to a cut.
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_rank")) - F.col("tokens") / 2
    budgets = plan.select(F.col("_source").alias("_s"), ((F.col("_repeats") - F.col("_whole")) * F.col("tokens")).alias("_budget"))
    inside = blocks.withColumn("_middle", before).join(budgets, F.col("_source").eqNullSafe(F.col("_s")))
    cuts = inside.where("_middle < _budget").groupBy("_s").agg(F.max("_rank").alias("_cut"))
    plan = plan.join(cuts, F.col("_source").eqNullSafe(F.col("_s")), "left").select("_source", "_repeats", "_whole", "_cut")

    passes = F.col("_whole") + F.when(F.col("_rank") <= F.col("_cut"), 1).otherwise(0)
    known = dealt[source].eqNullSafe(plan["_source"])
    if (size or 0) <= BROADCAST_BYTES:
        planned = dealt.join(F.broadcast(plan), known)
    else:
        plan = plan.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
        planned = dealt.join(plan, known & (dealt["_block"] % GROUPS == plan["_group"]))
    mixed = planned.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), passes)))
    # Later passes see the blocks in another order; a part pass fills only its part of the time.
    place = F.when(F.col("mix_pass") > F.col("_whole"), F.col("_rank")).otherwise(F.xxhash64("_block", "mix_pass", F.lit(seed + 2)))
    spread = F.pmod(place, F.lit(1 << 30)) / float(1 << 30)
    length = F.least(F.lit(1.0), F.col("_repeats") - F.col("mix_pass") + 1)
    mixed = mixed.withColumn("mix_position", (F.col("mix_pass") - 1 + spread * length) / F.col("_repeats"))
    kept = [F.col(new).alias(name) for name, new in named.items() if name not in ("mix_pass", "mix_position")]
    return mixed.select(*kept, "mix_pass", "mix_position")


def in_mix_order(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``mix_sources`` sorted by ``mix_position``, so that each stretch is a mix of the sources.

    The documents of a block share a position; they are spread over the width of a block, among
    those of the other sources.
    """
    row = F.xxhash64(*[c for c in ("doc_id", "text") if c in mixed.columns], "mix_pass", F.lit(seed + 3))
    return mixed.orderBy(F.col("mix_position") + F.pmod(row, F.lit(1 << 30)) / float(BLOCKS << 30))

"""Sampling documents so that their tokens meet target shares of several attributes at once.

Iterative proportional fitting: tokens are summed per cell (a combination of source, language and
topic), then the cells are scaled to the targets of one attribute after the other until all
hold. A cell's final weight over its tokens is the probability of keeping each of its documents. The weights
sum to a stated share of all tokens and none exceeds its cell's tokens: cells too small for their targets are
kept whole, and the others make up for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

ROUNDS_PER_PLAN = 4
KEPT = 0.85  # share of all tokens to sample

# What a document is about, by the first group of phrases of which its text holds one.
TOPICS = (
    ("tables", (" | ",)),
    ("legal", ("License", "license", "All rights reserved", "Copyright")),
    ("contacts", ("@",)),
)


def topic_of(text: Column) -> Column:
    """The first of ``TOPICS`` with a phrase in ``text``, else ``prose``; ``prose`` for null."""
    topic = F.lit("prose")
    for name, phrases in reversed(TOPICS):
        topic = F.when(reduce(lambda a, b: a | b, [text.contains(p) for p in phrases]), name).otherwise(topic)
    return topic


def tempered_shares(cells: DataFrame, attribute: str, exponent: float) -> DataFrame:
    """Target shares ``(value, share)``: those of the tokens, raised to ``exponent`` and scaled to 1.

    1 keeps the natural mix and 0 gives every value the same share.
    """
    sums = cells.groupBy(F.col(attribute).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("s"))
    total = F.sum("s").over(Window.partitionBy(F.lit(0)))  # one row for each value of the attribute
    return sums.select("value", (F.col("s") / total).alias("share"))


def _filling(rows: DataFrame, among: str | Column, amount: str, most: str, wanted: Column) -> DataFrame:
    """``rows`` with ``_scale``: times that, and cut to ``most``, their amounts sum to ``wanted`` in each group.

    The rows cut are those that reach ``most`` first. For any other choice of them the scale that gives
    ``wanted`` is smaller, so the largest one is right.
    """
    group = Window.partitionBy(among)
    rows = rows.withColumn("_ratio", F.when(F.col(most) > 0, F.col(amount) / F.col(most)))
    upto = group.orderBy("_ratio").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scaled, cut = F.sum(amount).over(upto), F.sum(most).over(group) - F.sum(most).over(upto)
    rows = rows.withColumn("_scale", F.when(scaled > 0, (wanted - cut) / scaled))
    return rows.withColumn("_scale", F.coalesce(F.max("_scale").over(group), F.lit(0.0))).drop("_ratio")


def raked_cells(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 12, kept: float | None = None) -> DataFrame:
    """``cells`` with ``weight``: tokens scaled until each attribute's shares meet its targets.

    A value without a target gets weight 0. Targets that no weights can meet together end at the
    last attribute's targets. With ``kept``, the weights sum to that share of the tokens that have targets, and none
    exceeds its cell's tokens; a value with too few tokens for its target has them all, and the other
    values share the rest by their targets.
    """
    for name, target in targets.items():
        wanted = target.select(F.col("value").alias("_v"), F.col("share").alias(f"_{name}"))
        cells = cells.join(wanted, F.col(name).eqNullSafe(F.col("_v")), "left").drop("_v").fillna(0.0, [f"_{name}"])
    has_targets = reduce(lambda a, b: a & b, [F.col(f"_{name}") > 0 for name in targets])
    tokens = F.col("tokens").cast("double")
    cells = materialize(cells.withColumns({"weight": tokens, "_most": F.when(has_targets, tokens).otherwise(0.0)}))
    total, reachable = (float(x or 0) for x in cells.agg(F.sum("tokens"), F.sum("_most")).first())
    if kept is None:
        cells = cells.withColumns({f"_{name}": F.col(f"_{name}") * total for name in targets})
    else:
        cells = cells.withColumn("weight", F.col("_most"))
        for name in targets:
            values = cells.groupBy(F.col(name).alias("_v"), F.col(f"_{name}").alias("_share")).agg(F.sum("_most").alias("_all"))
            values = _filling(values, F.lit(0), "_share", "_all", F.lit(kept * reachable))  # one row for each value
            values = materialize(values.select("_v", F.least("_all", F.col("_share") * F.col("_scale")).alias("_sum")))
            cells = cells.drop(f"_{name}").join(values, F.col(name).eqNullSafe(F.col("_v")), "left").drop("_v").withColumnRenamed("_sum", f"_{name}")
        cells = materialize(cells)
    for done in range(0, rounds, ROUNDS_PER_PLAN):
        for _ in range(min(ROUNDS_PER_PLAN, rounds - done)):
            for name in targets:
                if kept is None:
                    now = F.sum("weight").over(Window.partitionBy(name))
                    cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"_{name}") / now).otherwise(0.0))
                else:
                    cells = _filling(cells, name, "weight", "_most", F.col(f"_{name}"))
                    cells = cells.withColumn("weight", F.col("weight") * F.col("_scale")).drop("_scale")
        cells = materialize(cells)
    if kept is not None:
        cells = cells.withColumn("weight", F.least("weight", "_most"))
    return cells.drop("_most", *[f"_{name}" for name in targets])


def mixed_sample(docs: DataFrame, topic: Column | None = None, exponents: dict[str, float] | None = None,
                 targets: dict[str, DataFrame] | None = None, seed: int = 1, kept: float = KEPT) -> DataFrame:
    """Every row of ``docs`` with ``topic``, ``probability`` and ``sampled``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; columns of it that bear a result's name are
    replaced. Targets are given per attribute as ``(value, share)``, else they are the natural
    shares tempered by ``exponents``. About ``kept`` of the tokens are sampled; the smaller it is, the closer
    targets far from the natural shares are met. Tokens are the pieces between spaces; a null or empty text
    has none, and is kept if its cell has no tokens at all. Null is a value of its own in each
    attribute. The choice depends only on ``doc_id`` and ``seed``, so repeated rows share it, as do all rows without an id, and a
    task that runs again decides alike.
    """
    exponents = exponents or {"source": 0.8, "lang": 0.9, "topic": 1.0}
    names = ("source", "lang", "topic")
    tagged = docs.withColumn("topic", topic_of(F.col("text")) if topic is None else topic)
    tokens = F.when(F.length("text") > 0, F.size(F.split("text", " "))).otherwise(0)
    cells = materialize(tagged.groupBy(*names).agg(F.sum(tokens).alias("tokens")))
    targets = targets or {name: tempered_shares(cells, name, power) for name, power in exponents.items()}
    factor = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens"))
    mark = "_"
    while any(name.startswith(mark) for name in docs.columns):
        mark += "_"  # names of the joined columns that clash with none of the documents'
    raked = materialize(raked_cells(cells, targets, kept=kept).select(*[F.col(n).alias(mark + n) for n in names], factor.alias(f"{mark}factor")))
    cell = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(mark + n)) for n in names])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    return (tagged.join(raked, cell, "left")
            .withColumn("probability", F.coalesce(f"{mark}factor", F.lit(1.0)))
            .withColumn("sampled", draw < F.col("probability"))
            .drop(f"{mark}factor", *[mark + n for n in names]))


def mixed_sample_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its topic, sampling probability and whether it was drawn."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mixed_sample(docs).select("doc_id", "source", "lang", "topic", "probability", "sampled")

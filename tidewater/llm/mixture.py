"""Mix sources to target weights by hierarchical budgeting.

A tree of domains, languages and sources gets a token budget from the top.
Every node shares its budget among its children by their weights.  A child that
can't use its share (its texts, read ``max_epochs`` times, are too few) leaves
the rest to its siblings.  Only what all siblings together can't use is left to
the relatives of their parent, because a parent never gets more than its
children can use.

A leaf reads its texts in epochs, each in a seeded order of its own: whole epochs
first, then the beginning of the next one, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize, read_table

LEVELS = ("domain", "lang", "source")
#: Relative weights of siblings; a name without one weighs 1.
WEIGHTS = {"domain": {"long": 3.0, "short": 1.0}, "lang": {"en": 4.0, "de": 2.0}}
#: Texts in one part of a leaf's order, of which only one part is read in sequence.
PART_TEXTS = 10_000


def _path(docs: DataFrame) -> list[Column]:
    """Domain (long or short texts), language and source of a row; unknown ones are a name of their own."""
    long = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)) >= 2000
    return [
        F.when(long, "long").otherwise("short").alias("domain"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
    ]


def _identity(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    known = weights.get(level, {})
    chosen = F.lit(1.0)
    for name, weight in known.items():
        chosen = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(chosen)
    return chosen


def share_budget(children: DataFrame, parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal each parent's ``budget`` to its children by ``weight``, none above its ``most``.

    ``children`` has the parent's ``keys``, ``most`` and ``weight``; ``parents``
    has ``keys`` and ``budget``.  Each round raises the tokens per unit of weight
    by what full children left over, until no further child fills up.
    """
    level = parents.select(*keys, "budget", F.lit(0.0).alias("rate"), F.lit(-1).cast("bigint").alias("full"))
    while True:
        is_full = F.col("most") <= F.col("rate") * F.col("weight")
        summed = children.join(level, list(keys)).groupBy(*keys, "budget", F.col("full").alias("before")).agg(
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("used"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.sum(is_full.cast("bigint")).alias("full"),
        )
        rate = F.when(F.col("open") > 0, (F.col("budget") - F.col("used")) / F.col("open")).otherwise(F.lit(float("inf")))
        level = materialize(summed.select(*keys, "budget", rate.alias("rate"), "full", "before"), "mixture-level")
        if level.where("full != before").isEmpty():
            break
        level = level.drop("before")
    given = F.least(F.col("most"), F.col("rate") * F.col("weight"))
    return children.join(level.select(*keys, "rate"), list(keys)).withColumn("budget", given).drop("rate")


def _budgets(leaves: DataFrame, weights, budget_share: float, max_epochs: int) -> DataFrame:
    """``leaves`` with their token ``budget``."""
    whole = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("all"))
    budgets = whole.select(F.lit(0).alias("root"), (F.col("all") * F.least(F.lit(budget_share), F.lit(float(max_epochs)))).alias("budget"))
    keys = ["root"]
    for k, level in enumerate(LEVELS):
        nodes = leaves.withColumn("root", F.lit(0)).groupBy("root", *LEVELS[: k + 1]).agg(
            (F.sum("tokens") * F.lit(float(max_epochs))).alias("most")
        ).withColumn("weight", _weight(level, weights))
        budgets = share_budget(nodes, budgets, keys).select(*keys, level, "budget")
        keys.append(level)
    return leaves.join(budgets.drop("root"), list(LEVELS))


def mixture_plan(docs: DataFrame, weights, budget_share: float, max_epochs: int, seed: int) -> DataFrame:
    """For each leaf: its ``tokens``, ``budget``, whole ``epochs``, and the last place ``upto`` taken from the next."""
    tokens = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = materialize(docs.select(*_path(docs), _identity(seed).alias("identity"), tokens.cast("bigint").alias("tokens")), "mixture-texts")
    leaves = materialize(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("texts")), "mixture-leaves")
    budgets = _budgets(leaves, weights, budget_share, max_epochs)
    # Rounding errors of the shares must not cut an epoch that fits.
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(max_epochs).cast("int")
    plan = materialize(
        budgets.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "mixture-plan"
    )
    # The order of the epoch that is cut is dealt into parts of about PART_TEXTS texts.  Sums of
    # the parts find the one with the cut, and only its texts are summed one after the other.
    placed = rows.join(plan.select(*LEVELS, "epochs", "texts", "rest"), list(LEVELS)).withColumn("place", F.xxhash64("identity", "epochs"))
    part = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("texts") / PART_TEXTS))
    placed = placed.withColumn("part", part)
    upto = Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = placed.groupBy(*LEVELS, "rest", "part").agg(F.sum("tokens").alias("own"))
    sums = sums.withColumn("before", F.sum("own").over(upto) - F.col("own"))
    cut = sums.where("before <= rest and before + own > rest").select(*LEVELS, "part", "before")
    inside = Window.partitionBy(*LEVELS).orderBy("place")
    last = placed.join(cut, [*LEVELS, "part"]).withColumn("sum", F.col("before") + F.sum("tokens").over(inside))
    ends = last.groupBy(*LEVELS).agg(
        F.max(F.when(F.col("sum") <= F.col("rest"), F.col("place"))).alias("inside"), F.min("place").alias("first")
    )
    # Without a text inside the part, the cut lies just before its first one.
    ends = ends.select(*LEVELS, F.coalesce("inside", F.col("first") - 1).alias("upto"))
    return materialize(plan.join(ends, list(LEVELS), "left"), "mixture-plan")


def mix_documents(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = 0.8,
    max_epochs: int = 1,
    seed: int = 11,
    with_epoch: bool = False,
) -> DataFrame:
    """Rows of ``docs`` (``doc_id, text, lang, source`` and any others) mixed to the target weights.

    The result has about ``budget_share`` times the tokens of ``docs``, where a
    token is a run of characters other than white space.  A row comes once for
    each epoch that takes it; ``with_epoch`` adds the epoch's number, from 1, as
    last column ``mixture_epoch``.  Null languages and sources are names of their
    own, texts without tokens cost nothing, and equal rows are taken together.
    """
    plan = mixture_plan(docs, weights, budget_share, max_epochs, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_path(docs), _identity(seed).alias("identity"))
    joined = rows.join(plan.select(*LEVELS, "epochs", "upto"), list(LEVELS))
    partly = F.coalesce(F.xxhash64("identity", "epochs") <= F.col("upto"), F.lit(False)).cast("int")
    taken = joined.withColumn("n", F.col("epochs") + partly).where("n > 0")
    if max_epochs == 1 and not with_epoch:
        return taken.select("row.*")
    epoch = F.explode(F.sequence(F.lit(1), F.col("n"))).alias("mixture_epoch")
    mixed = taken.select("row", epoch)
    return mixed.select("row.*", "mixture_epoch") if with_epoch else mixed.select("row.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which texts of ``documents`` a mixture of up to four epochs takes, and in which epochs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(docs, max_epochs=4, with_epoch=True).drop("text")

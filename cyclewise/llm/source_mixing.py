"""Mixing of text sources to target weights through a tree of budgets.

The tree's levels are columns, such as domain, language and source. A token
budget runs down the tree by weight. A branch that cannot use its share, even
when every text is repeated ``max_epochs`` times, leaves the rest to its
siblings; only what all of them cannot use goes back to the level above.

Each leaf then takes its texts in a seeded order, epoch by epoch, until its
budget is used. The order is a hash, so a leaf's last epoch is a threshold on
that hash. It is found from sums per range of hashes, and applied to each row
where it is: texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.storage import written
from cyclewise.llm.token_counts import count_tokens

MAX_EPOCHS = 3
SEED = 11
_RANGES = 12  # bits of the hash


def _shares(parents: DataFrame, children: DataFrame, levels: list[str]) -> DataFrame:
    """Split each parent's budget among its children by weight, none above its capacity.

    Children are taken from the one that fills up first. Each is full if its
    capacity is below its share of what the fuller ones have left.
    """
    up = levels[:-1]
    joined = children.join(parents.select(*up, F.col("budget").alias("given")), up) if up else children.withColumn("given", F.lit(parents))
    order = Window.partitionBy(*up).orderBy(F.col("capacity") / F.col("weight"), levels[-1]) if up else Window.orderBy(
        F.col("capacity") / F.col("weight"), levels[-1])
    all_of = Window.partitionBy(*up) if up else Window.partitionBy(F.lit(0))
    rate = (F.col("given") - F.col("_filled")) / F.col("_open")
    full = F.col("capacity") <= F.col("weight") * rate
    return (
        joined.withColumn("_filled", F.sum("capacity").over(order) - F.col("capacity"))
        .withColumn("_open", F.sum("weight").over(all_of) - F.sum("weight").over(order) + F.col("weight"))
        .withColumn("_full", full)
        .withColumn("_left", F.col("given") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(all_of), F.lit(0.0)))
        .withColumn("_open", F.sum(F.when(~F.col("_full"), F.col("weight"))).over(all_of))
        .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("weight") * F.col("_left") / F.col("_open")))
        .drop("given", "_filled", "_open", "_full", "_left")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: float,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget of each leaf. ``leaves`` holds the level columns and ``tokens``.

    ``weights`` names branches by their path, such as ``web/en``; others weigh 1. A weight of 0 leaves a branch out.
    """
    weight_of = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    given: DataFrame | float = float(budget)
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *levels[:depth])
        children = leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        weight = F.coalesce(weight_of[path], F.lit(1.0)) if weights else F.lit(1.0)
        # A branch of weight 0 has no capacity, so it is full at once and its siblings share the budget.
        children = children.withColumn("weight", weight.cast("double")).withColumns({
            "capacity": F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0),
            "weight": F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)})
        given = _shares(given, children, levels[:depth])
    return given.select(*levels, "budget").join(leaves, levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, float], budget_share: float = 1.0,
                max_epochs: int = MAX_EPOCHS, text: str = "text", key: str = "doc_id", seed: int = SEED,
                tokenizer_file: str | None = None) -> DataFrame:
    """Select texts so that branches of the tree reach their target weights.

    The budget is ``budget_share`` of all tokens in ``docs``. Returns one row
    per use of a text with its ``epoch`` (from 0) and ``n_tokens``, counted as
    :func:`~cyclewise.llm.token_counts.count_tokens` does with ``tokenizer_file``.
    A leaf stops before the text that would exceed its budget. Null in a level
    column is a branch of its own, named by an empty string. Texts without
    tokens, null among them, cost nothing and are used once. Rows repeated with
    their key are used together, and so are texts whose hashes tie. Very long
    texts are counted whole. An empty table gives an empty result. Existing
    columns named ``epoch`` or ``n_tokens`` are replaced; all others stay.
    """
    docs = docs.drop(*({"epoch", "n_tokens"} - {text, key, *levels}))
    names = [f"_level{k}" for k in range(len(levels))]
    docs = docs.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels)})
    counted = count_tokens(docs.select(F.col(text).alias("_text"), F.struct("*").alias("_doc")), tokenizer_file, "_text")
    # Written with their counts, so that every text is tokenized once.
    docs = written(counted.select("_doc.*", F.xxhash64(f"_doc.{key}", "_text").alias("_row"), "n_tokens"), "counted-texts")
    sizes = docs.select(*names, "_row", "n_tokens").where("n_tokens > 0")
    leaves = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plans = written(
        leaf_budgets(leaves, names, weights, budget, max_epochs)
        .withColumn("_epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("_rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("_epochs") * F.col("tokens")))
        .select(*names, "_epochs", "_rest"), "source-budgets")

    order = F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("_row"))
    ordered = sizes.join(plans, names).withColumn("_order", order).withColumn("_range", F.shiftright("_order", 64 - _RANGES))
    ranges = ordered.groupBy(*names, "_range").agg(F.sum("n_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    running = Window.partitionBy(*names).orderBy("_range")
    ranges = ranges.withColumn("_upto", F.sum("_sum").over(running)).where("_upto > _rest").groupBy(*names).agg(
        F.min(F.struct("_range", (F.col("_upto") - F.col("_sum")).alias("_before"))).alias("_cut"))
    ranges = ranges.select(*names, "_cut.*")
    inside = Window.partitionBy(*names).orderBy("_order")
    cuts = (
        ordered.join(ranges, [*names, "_range"])
        .withColumn("_upto", F.col("_before") + F.sum("n_tokens").over(inside))
        .where("_upto > _rest").groupBy(*names).agg(F.min("_order").alias("_end"))
    )
    plans = written(plans.join(cuts, names, "left"), "source-cuts")
    uses = F.when(F.col("n_tokens") == 0, 1).otherwise(
        F.coalesce(F.col("_epochs"), F.lit(0)) + F.coalesce(order < F.col("_end"), F.lit(False)).cast("int"))
    return (
        docs.join(plans, names, "left").withColumn("_uses", uses).where("_uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
        .drop(*names, "_row", "_epochs", "_rest", "_end", "_uses")
    )

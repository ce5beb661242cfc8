"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a sampling hash from its id. A source is repeated for as many full epochs as fit in its target,
plus a partial epoch of the documents whose hash is below a threshold. The threshold is found from histograms of size
by hash bucket: each pass refines only the bucket in which the previous pass crossed the target. Documents are never
sorted and their text is never shuffled. All budgets share the same hashes, so a smaller mix is always a subset of a
larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.columns import word_count
from firmlake.llm.ordering import with_position
from firmlake.operators.skew import lookup
from firmlake.workspace import materialize, materialize_with_count

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def _sampling_hash(id_col: str, seed: Column | int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(id_col, F.lit(seed)), 64 - _SAMPLING_HASH_BITS
    )


def compute_document_sizes(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size``. Size defaults to the word count (0 for null text)."""
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    return materialize(documents.select("doc_id", "source", size.alias("size")))


def cyclic_weights(doc_sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, with sources in code point order, nulls last."""
    sources = materialize(
        doc_sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("position") % len(cycle)).cast("int"),
    )
    return with_position(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per ``source`` and ``budget``.

    Each row has the ``source_size``, the ``target`` size, the number of full ``epochs`` and the hash ``threshold``
    for the final partial epoch.

    A budget is a fraction of the total corpus size, allocated to sources by ``weight``. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Each source's sampled
    size is within half a document of its target. The plan records its ``seed`` because the thresholds are only valid
    for that seed.

    A null source is treated like any other. Sources without a positive weight are not sampled, and duplicate weight
    entries are summed. Rows with the same id, including null, share a hash and are kept or dropped together as one
    document. Empty input returns an empty plan.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup(source_sizes, weights, ["source"], "left").fillna({"weight": 0.0})
    )
    size = F.col("source_size")
    cap = F.col("source_size") * max_epochs
    budget_rates = (
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.lit(_compute_target_per_weight(sources, budget, cap)).alias("level"),
        )
        for budget in set(budgets)
    )
    target = F.least(F.col("weight") * F.col("level"), cap.cast("double"))
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    source_budgets = sources.select("*", F.inline(F.array(*budget_rates)))
    targets = source_budgets.select(
        "source", "budget", size, target.alias("target"), epochs.alias("epochs")
    )
    remainders = targets.select(
        "source", "budget", (F.col("target") - F.col("epochs") * size).alias("wanted")
    )
    hashed = doc_sizes.select(
        "source", "size", _sampling_hash("doc_id", seed).alias("draw")
    )
    plan = lookup(
        targets,
        _compute_sampling_thresholds(hashed, remainders.filter(F.col("wanted") > 0)),
        ["source", "budget"],
        "left",
    )
    return materialize(
        plan.withColumns({"threshold": F.zeroifnull("threshold"), "seed": F.lit(seed)})
    )


def _compute_target_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Compute the target size per unit of weight, iteratively redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _compute_sampling_thresholds(hashed: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash ``threshold`` whose sampled size is closest to ``wanted``."""
    size, remaining = F.col("size"), F.col("wanted")
    running_window = (
        Window.partitionBy("source", "budget")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    can_split = F.col("lowest") < F.col("highest")
    pending = remainders.withColumn("parent", F.lit(0).cast("long"))
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        hashed = hashed.withColumn("bucket", F.shiftright("draw", shift))
        histogram = hashed.groupBy(
            "source", "bucket", F.shiftright("bucket", _BUCKET_BITS).alias("parent")
        ).agg(
            F.sum(size).alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        buckets = lookup(histogram, pending, ["source", "parent"])
        buckets = buckets.withColumn(
            "wanted", remaining - (F.sum(size).over(running_window) - size)
        )
        boundaries, num_pending = materialize_with_count(
            buckets.filter((remaining > 0) & (remaining <= size)), where=can_split
        )
        threshold = F.col("lowest") + (2 * remaining >= size).cast("long")
        resolved.append(
            boundaries.filter(~can_split).select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        if not num_pending:
            break
        hashed = materialize(
            lookup(
                hashed, boundaries.filter(can_split), ["source", "bucket"], "left_semi"
            )
        )
        pending = boundaries.filter(can_split).select(
            "source", "budget", "wanted", F.col("bucket").alias("parent")
        )
    return reduce(DataFrame.unionByName, resolved)


def with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """For each document and budget, return the ``row`` struct, its source's plan and its number of ``copies``.

    Rows whose source is not in the plan are dropped.
    """
    joined = lookup(
        documents.select(F.struct("*").alias("row"), "source"), plan, ["source"]
    )
    in_partial_epoch = _sampling_hash("row.doc_id", F.col("seed")) < F.col("threshold")
    return joined.withColumn("copies", F.col("epochs") + in_partial_epoch.cast("long"))


def sample_mix(documents: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Sample the mix for one of the plan's budgets, repeating each row by its copy count.

    All input columns are preserved, regardless of their names.
    """
    copy_counts = with_copy_counts(documents, plan.filter(F.col("budget") == budget))
    return copy_counts.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )

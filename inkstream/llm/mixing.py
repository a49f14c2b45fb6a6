"""Mix sources to target weights using capped water-filling. Uses only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from inkstream.functions.arrays import typed_literal
from inkstream.llm.frames import lookup, store, unique_column_name
from inkstream.llm.text import count_words, indices, null_to_empty
from inkstream.operators.ordering import Ordering

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 30
_DIGIT_BITS = 10


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    weights_by_source = {source: float(weight) for source, weight in weights.items()}

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = try_element_at(
            typed_literal(weights_by_source, "map<string, double>"), "source"
        )
        return sources.withColumn("weight", coalesce(weight, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"unnamed": isnull("source"), "name": null_to_empty("source")}
        )
        ranked = Ordering(keyed, None, ["unnamed", "name"]).number(keyed, "rank")
        weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many times to sample each document for a mix of ``budget`` times the corpus size.

    Adds ``size`` (word count by default), ``source_size``, the source's ``target``, ``copies`` and ``taken``
    (copies times size). Each document gets one copy per full epoch of its source. The fractional epoch is filled from
    the start of a seeded shuffle, so each source is within about half a document of its target, and the result does
    not depend on partitioning.

    Null and empty texts have size 0, and sources of size 0 get no copies. Null is treated as a separate source.
    Duplicate rows all count; rows sharing a ``doc_id``, including null, are sampled together. Empty input returns an
    empty DataFrame.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    size = count_words("text") if size is None else greatest(size.cast("long"), lit(0))
    sample_hash = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << _DRAW_BITS))

    doc_sizes = store(
        docs.select("source", sample_hash.alias("draw"), size.alias("size"))
    )
    sources = store(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    quotas = _compute_quotas(
        doc_sizes, allocate_targets(store(weighting(sources)), budget, max_epochs)
    )

    quota_col = unique_column_name(docs, "_quota")
    quota = col(quota_col)
    copies = quota["epochs"] + (sample_hash < quota["cutoff"]).cast("int")
    plan = lookup(docs, col("source"), quotas, quota_col, sample_hash).withColumns(
        {
            "size": size,
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": copies,
        }
    )
    return plan.withColumn("taken", col("copies") * col("size")).drop(quota_col)


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a zero-based ``epoch`` column."""
    return plan.withColumn("epoch", explode(indices(col("copies"))))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` size for each source based on its ``source_size`` and ``weight``.

    Each iteration caps the sources that have reached ``max_epochs`` and distributes the remaining budget among the
    others by weight, until no more sources are capped. Null or non-positive weights get a target of 0. If the budget
    cannot be met, all other sources end up at their cap.
    """
    weight = greatest("weight", lit(0.0))
    max_size = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_size <= weight * level
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(max_size, weight * level))
        level = (budget * total_size - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _compute_quotas(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and the hash ``cutoff`` below which a document gets an extra copy.

    The cutoff is a size-weighted quantile of the source's sampling hashes (``draw``). Radix selection finds it using
    only sums, which avoids sorting a source or moving it to a single partition.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remainder = F.round(col("target") - epochs * col("source_size")).cast("long")
    search_state = targets.select(
        "source", struct(lit(0).cast("long").alias("prefix"), remainder.alias("wanted"))
    )
    for shift in range(_DRAW_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        search_state = store(_refine_cutoff_prefix(doc_sizes, search_state, shift))

    boundary = col("search")
    cutoff = boundary["prefix"] + (2 * boundary["wanted"] > boundary["size"]).cast(
        "long"
    )
    joined = targets.join(
        search_state.toDF("searched", "search"),
        col("source").eqNullSafe(col("searched")),
    )
    quota = struct(
        "source_size", "target", epochs.alias("epochs"), cutoff.alias("cutoff")
    )
    return store(joined.select("source", quota.alias("quota")))


def _refine_cutoff_prefix(
    doc_sizes: DataFrame, search_state: DataFrame, shift: int
) -> DataFrame:
    """Extend each source's hash ``prefix`` with the first digit whose cumulative size reaches ``wanted``."""
    joined = lookup(doc_sizes, col("source"), search_state, "search", col("draw"))
    buckets = (
        joined.filter(shiftright("draw", shift + _DIGIT_BITS) == col("search.prefix"))
        .groupBy(
            "source",
            col("search.wanted").alias("wanted"),
            shiftright("draw", shift).alias("prefix"),
        )
        .agg(F.sum("size").alias("size"))
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("size")
    candidates = buckets.withColumn("wanted", col("wanted") - preceding_size).filter(
        col("wanted") <= col("size")
    )
    return candidates.groupBy("source").agg(
        F.min(struct("prefix", "wanted", "size")).alias("search")
    )

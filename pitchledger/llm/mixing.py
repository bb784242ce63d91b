"""Mix sources to target weights by hash-threshold sampling, using only Spark built-in functions.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from documents whose hash
is below a threshold. The threshold is found by building a histogram of word counts by source and hash bucket, then
refining only the bucket that contains it. Documents are then filtered without a sort or a shuffle. All budgets use the
same hashes, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pitchledger.llm.frames import unique_column_name
from pitchledger.operators.grouping import attach_summary
from pitchledger.sources.scratch import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12
_QUOTA_COLUMNS = ("source", "budget", "documents", "source_size", "target", "epochs")


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Look up weights by source name, defaulting to ``others``. The ``None`` key matches a null source."""
    cases = (
        when(col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(others))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, returning one row per document and ``budget``.

    ``weight`` is an expression over ``source`` and ``source_size``; null or negative values count as 0. A budget is a
    fraction of the total word count, allocated to sources by weight. Each source is capped at ``max_epochs`` times its
    size, and the excess is redistributed to the others by weight. Null is treated as a regular source.

    Adds ``budget``, ``size`` (word count), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (word count
    across copies). Documents are never split, so a source misses its target by at most half a document. Rows with the
    same id and text count as one document for this bound. Documents with no words are never sampled.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget, none below 0, and at least one epoch")
    size = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    sizes_df = materialize(
        documents.select("source", size.alias("size"), doc_hash.alias("draw")),
        "mix-sizes",
    )
    quotas_df = _with_thresholds(
        _compute_quotas(sizes_df, weight, budgets, max_epochs),
        sizes_df.filter("size > 0"),
    )

    quota_col = unique_column_name(documents, "quota")
    row_count_col = unique_column_name(documents, "source_rows")
    quota = col(quota_col)
    summary_df = quotas_df.select(
        "source", col("documents").alias(row_count_col), struct("*").alias(quota_col)
    )
    copies = when(
        col("size") > 0, quota["epochs"] + (doc_hash < quota["threshold"]).cast("long")
    ).otherwise(0)
    return (
        attach_summary(
            documents.withColumn("size", size), summary_df, ["source"], row_count_col
        )
        .withColumns(
            {field: quota[field] for field in ("budget", "source_size", "target")}
        )
        .withColumns({"copies": copies, "taken": copies * col("size")})
        .drop(quota_col, row_count_col)
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by exploding ``plan_mix`` into one row per copy, numbered from 1 in ``epoch``."""
    plan_df = plan_mix(documents, weight, [budget], max_epochs, seed)
    return plan_df.withColumn(
        "epoch", explode(expr("if(copies > 0, sequence(1, copies), NULL)"))
    )


def _compute_quotas(
    sizes_df: DataFrame, weight: Column, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining word count, ``wanted``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier
    ones are capped gives a candidate number of words per unit weight for the rest, and the maximum candidate is the
    correct one. The windows contain only one row per source.
    """
    by_budget = Window.partitionBy("budget")
    by_cap = by_budget.orderBy(try_divide("cap", "weight"), "source")
    capped_words = F.sum("cap").over(by_cap) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(by_budget) - F.sum("weight").over(by_cap) + col("weight")
    )
    words_per_weight = try_divide(
        col("budget") * F.sum("source_size").over(by_budget) - capped_words,
        uncapped_weight,
    )
    return (
        sizes_df.groupBy("source")
        .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", expr(f"if(weight > 0, {max_epochs:d} * source_size, 0)"))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn("level", words_per_weight)
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(by_budget))
        )
        .withColumn(
            "epochs", expr("bigint(round(target)) div greatest(source_size, 1)")
        )
        .select(
            *_QUOTA_COLUMNS,
            expr("bigint(round(target)) - epochs * source_size AS wanted"),
        )
    )


def _with_thresholds(quotas_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that brings each source's sampled word count closest to ``wanted``."""
    quotas_df = materialize(quotas_df, "mix-quotas")
    resolved_dfs = [
        quotas_df.filter("wanted = 0").select(*_QUOTA_COLUMNS, expr("0L AS threshold"))
    ]
    unresolved_df = quotas_df.filter("wanted > 0").withColumn("bucket", expr("0L"))
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        if unresolved_df.isEmpty():
            break
        boundaries_df = materialize(
            attach_summary(sizes_df, unresolved_df, ["source"], "documents")
            .filter(shiftright("draw", shift + _BUCKET_BITS) == col("bucket"))
            .groupBy(
                *_QUOTA_COLUMNS, "wanted", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "wanted",
                col("wanted") - F.sum("words").over(bucket_window) + col("words"),
            )
            .filter("wanted >= 0 AND wanted < words"),
            "mix-boundaries",
        )
        nearest_threshold = expr(
            "if(2 * wanted >= words, lowest + 1, lowest) AS threshold"
        )
        resolved_dfs.append(
            boundaries_df.filter("lowest = highest").select(
                *_QUOTA_COLUMNS, nearest_threshold
            )
        )
        unresolved_df = boundaries_df.filter("lowest < highest").select(
            *_QUOTA_COLUMNS, "wanted", "bucket"
        )
    return reduce(DataFrame.union, resolved_dfs)

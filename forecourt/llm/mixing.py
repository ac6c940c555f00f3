"""Mix sources to target weights by upsampling and downsampling documents. Uses only built-in Spark functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.words import word_count
from forecourt.operators.frames import column
from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

# Takes a DataFrame with one row per source and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_RANDOM_RANGE = 1 << 53
# monotonically_increasing_id stores the row number in this many lower bits and the partition ID in the upper bits.
_ROW_BITS = 33


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = sources.orderBy(F.asc_nulls_last("source")).withColumn(
            "number", F.monotonically_increasing_id()
        )
        numbered = materialize(numbered, "sources").withColumn(
            "part", F.shiftright("number", _ROW_BITS)
        )
        # One row per sort partition, regardless of the number of sources.
        partition_stats = numbered.groupBy("part").agg(
            F.count("*").alias("rows"), F.min("number").alias("first")
        )
        preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
        offsets = partition_stats.select(
            "part", (preceding_rows - F.col("first")).alias("shift")
        )
        weight_index = ((F.col("number") + F.col("shift")) % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
        return numbered.join(F.broadcast(offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
) -> DataFrame:
    """Allocate a token budget across the sources of ``docs (text, source)`` in proportion to their weights.

    The budget is ``total_share`` times the total size of ``docs``. Each source's target is capped at ``max_rate``
    times its size, and the excess is redistributed by weight until no target exceeds its cap. If every source is
    capped, the mix is smaller than requested. Documents with a null source are treated as one source. A source with
    zero size or without a positive weight gets a target of 0. Duplicate rows are counted separately.

    Args:
        size: token count of each document. Defaults to the word count. Null is treated as 0.

    Returns:
        ``(source, source_size, weight, target, rate)``, where ``rate`` is the sampling rate, ``target / source_size``.
    """
    source_sizes = docs.groupBy("source").agg(F.sum(_size(size)).alias("source_size"))
    sources = materialize(
        weight_fn(materialize(source_sizes, "source-sizes")), "source-weights"
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_rate)

    # The loop terminates because raising tokens_per_weight can only increase the number of capped sources.
    tokens_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= tokens_per_weight * weight
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count
    targets = sources.select(
        "source",
        "source_size",
        "weight",
        F.least(cap, tokens_per_weight * weight).alias("target"),
    )
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def compute_copy_counts(
    docs: DataFrame, plan: DataFrame, seed: int = 0, size: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row of ``docs (doc_id, text, source)`` to include in the mix.

    The source's rate is rounded stochastically: each row gets the integer part, plus one more copy with probability
    equal to the fractional part. Sampling hashes ``seed`` with the id, or the text if the id is null, so it is
    deterministic across reruns and duplicate rows. Rows whose source is missing from ``plan`` get 0 copies.

    Returns:
        One row per input row: ``document`` (a struct of its columns), ``size``, the plan columns, and ``copies``.
    """
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    rows = docs.select(
        F.struct(*map(column, docs.columns)).alias("document"),
        _size(size).alias("size"),
        "source",
        (
            F.pmod(F.xxhash64(F.lit(seed), sampling_key), F.lit(_RANDOM_RANGE))
            / _RANDOM_RANGE
        ).alias("draw"),
    )
    copies = F.expr("coalesce(floor(rate) + int(draw < rate - floor(rate)), 0)")
    return (
        skew_aware_join(rows, plan, "source", match_nulls=True)
        .withColumn("copies", copies)
        .drop("draw")
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`compute_copy_counts`, preserving all columns."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        compute_copy_counts(docs, plan, seed, size=F.lit(0))
        .select("document", repeats)
        .select("document.*")
    )


def _size(size: Column | None) -> Column:
    return (
        word_count("text")
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )

"""Fuzzy string matching by edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import find_hot_keys, salted_join, skew_aware_join

MAX_BLOCK_SIZE = 256


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    capacity: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return all probe-target pairs in the same block with a Levenshtein distance of at most ``max_edits``.

    Both inputs hold distinct ``(block, text)`` rows and the result is ``(block, text, match, edits)``. Blocks with
    up to ``capacity`` targets are compared exhaustively. In larger blocks, a probe is compared only with targets
    that share a deletion variant, a string obtained by deleting up to ``max_edits`` characters. Every matching pair
    shares a variant, so there are no false negatives (Bocek, Hunt and Stiller, 2007). Long texts have very many
    variants, so variants are generated only if the other side has a text of similar length.
    """
    lengths = probes.selectExpr("block", "length(text) AS probe", "int(NULL) AS target")
    blocks = lengths.union(targets.selectExpr("block", "NULL", "length(text)")).groupBy(
        "block"
    )
    length_sets = [
        F.collect_set(side).alias(f"{side}s") for side in ("probe", "target")
    ]
    large_blocks = blocks.agg(F.count("target").alias("size"), *length_sets).filter(
        F.col("size") > capacity
    )
    target_variants = _hash_deletion_variants(
        targets, large_blocks.selectExpr("block", "probes AS _lengths"), max_edits
    )
    probe_variants = _hash_deletion_variants(
        probes, large_blocks.selectExpr("block", "targets AS _lengths"), max_edits
    )
    # Force a sort-merge join: Spark estimates the variants at their input size and would broadcast hundreds of times that.
    target_variants = target_variants.withColumnRenamed("text", "match").hint("merge")
    join_keys = ["block", "_remainder"]
    candidates = salted_join(
        probe_variants,
        target_variants,
        join_keys,
        find_hot_keys(probe_variants, join_keys),
    )
    distances = candidates.select(
        "block",
        "text",
        "match",
        F.levenshtein("text", "match", max_edits).alias("edits"),
    )
    return distances.filter("edits >= 0").distinct()


def _hash_deletion_variants(
    texts: DataFrame, large_blocks: DataFrame, max_deletions: int
) -> DataFrame:
    """Hash every deletion variant of each text. Texts outside ``large_blocks`` all share a single hash."""
    length_filter = f"_lengths IS NULL OR exists(_lengths, other -> abs(other - length(text)) <= {max_deletions})"
    df = skew_aware_join(texts, large_blocks, "block").filter(length_filter)
    df = df.withColumn("rest", F.expr("if(_lengths IS NULL, '', text)")).withColumn(
        "last_choice", F.length("rest")
    )
    # Delete from right to left so that each set of positions is generated once. Position 0 deletes nothing.
    for _ in range(max_deletions):
        df = df.selectExpr("*", "explode(sequence(0, last_choice)) AS at").selectExpr(
            "block",
            "text",
            "left(rest, at - 1) || substr(rest, at + 1) AS rest",
            "greatest(at - 1, 0) AS last_choice",
        )
    return df.select("block", "text", F.xxhash64("rest").alias("_remainder"))

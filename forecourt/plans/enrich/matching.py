"""Match reported station names to registered stations when an exact join fails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators.frames import filter_not_null
from forecourt.operators.fuzzy import edit_distance_join
from forecourt.operators.ranking import earliest_per_key
from forecourt.operators.skew import skew_aware_join
from forecourt.sources.feed import read_feed
from forecourt.sources.stations import read_register
from forecourt.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Normalized join keys for each match tier, from highest to lowest confidence.
_MATCH_TIERS = {
    "both": ["name_key", "address_key"],
    "name": ["name_key"],
    "address": ["address_key"],
}


def match_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported name and address to one station, ignoring case and spacing.

    A match on both takes precedence, followed by name only, then address only. Ties resolve to the lowest code.
    """
    normalized_keys = {"name_key": fold("station_name"), "address_key": fold("address")}
    stations = (
        read_register(spark, data_dir)
        .withColumnRenamed("name", "station_name")
        .withColumns(normalized_keys)
    )
    reported = filter_not_null(
        read_feed(spark, data_dir), "station_name", "address"
    ).select("station_name", "address")
    pairs = normalized_pairs = materialize(
        reported.distinct().withColumns(normalized_keys), "pairs"
    )
    for tier, join_keys in _MATCH_TIERS.items():
        match = F.struct(
            F.lit(tier).alias("by"),
            F.count("*").alias("candidates"),
            F.min("code").alias("code"),
        )
        matches = stations.groupBy(*join_keys).agg(match.alias(f"by_{tier}"))
        pairs = skew_aware_join(pairs, matches, join_keys, key_source=normalized_pairs)
    return pairs.withColumn(
        "match", F.coalesce(*(f"by_{tier}" for tier in _MATCH_TIERS))
    ).selectExpr(
        "station_name",
        "address",
        "coalesce(match.by, 'none') AS matched_by",
        "coalesce(match.candidates, 0) AS candidate_count",
        "match.code AS station_code",
    )


def match_misspelled_names(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match each unregistered name and postcode to the station with the closest name in that postcode.

    Names are compared in lowercase, up to an edit distance of ``max_edits``. Ties resolve to the lowest code.
    """
    stations = filter_not_null(read_register(spark, data_dir), "name")
    reports = filter_not_null(read_feed(spark, data_dir), "station_name", "postcode")
    reported = materialize(
        reports.selectExpr("station_name", "postcode AS block").distinct(), "names"
    )
    unmatched = skew_aware_join(
        reported,
        stations.selectExpr("name AS station_name"),
        "station_name",
        "left_anti",
    )
    unmatched = materialize(
        unmatched.withColumn("text", F.lower("station_name")), "unknown-names"
    )

    max_spaces = (
        unmatched.select(F.max(F.regexp_count("block", F.lit(" ")))).first()[0] or 0
    )
    candidates = materialize(
        _index_by_address_suffix(stations, max_spaces + 1), "candidates"
    )
    fuzzy_matches = edit_distance_join(
        unmatched.select("block", "text").distinct(),
        candidates.select("block", "text"),
        max_edits,
    )
    station_matches = skew_aware_join(
        fuzzy_matches,
        candidates.withColumnRenamed("text", "match"),
        ["block", "match"],
        "inner",
    )
    return unmatched.join(
        earliest_per_key(station_matches, ["block", "text"], ["edits", "code"]),
        ["block", "text"],
        "left",
    ).selectExpr(
        "station_name",
        "block AS postcode",
        "code AS station_code",
        "name AS matched_name",
        "edits AS edit_distance",
    )


def _index_by_address_suffix(stations: DataFrame, max_words: int) -> DataFrame:
    """Return the station with the lowest code for each address suffix (``block``) and lowercase name (``text``).

    Postcodes are free text and may contain spaces, so a suffix can have up to ``max_words`` words.
    """
    suffixes = F.expr(
        f"transform(sequence(1, {max_words}), words -> substring_index(address, ' ', -words))"
    )
    proper_suffix = F.explode(F.array_remove(suffixes, F.col("address")))
    stations_by_suffix = stations.select(
        proper_suffix.alias("block"), F.lower("name").alias("text"), "code", "name"
    )
    return earliest_per_key(stations_by_suffix, ["block", "text"], ["code"])

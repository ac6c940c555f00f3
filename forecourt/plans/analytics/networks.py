"""Graph analytics on stations: entity resolution and price leadership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import ntz_to_utc_timestamp
from forecourt.operators.following import FollowGraph
from forecourt.operators.frames import filter_not_null
from forecourt.operators.graph import connected_components, page_rank
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.plans.analytics.series import with_previous_price
from forecourt.sources.feed import read_feed, filter_valid_reports
from forecourt.workspace import materialize

# A hike is a rise of more than 10 cents. Prices move in 0.1-cent steps; the extra 0.05 absorbs floating-point error.
PRICE_HIKE_THRESHOLD_CENTS = 10.05
FOLLOW_WINDOW_HOURS = 48
RANK_ITERATIONS = 20


def station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve (name, address) pairs to physical sites, across rebrands and spelling variations.

    Pairs belong to the same site if they are transitively connected by shared names or addresses. Each identity is
    labelled by its lexicographically smallest station name.
    """
    pair_cols = ["station_name", "address"]

    def count_reports(reports_df: DataFrame) -> DataFrame:
        return reports_df.groupBy(*pair_cols).agg(
            F.count_distinct("report_id").alias("reports")
        )

    feed_df = filter_not_null(read_feed(spark, data_dir), *pair_cols)
    pairs_df = materialize(
        apply_per_key(feed_df, pair_cols, count_reports, split_by=["report_id"]),
        "pairs",
    )
    # Linking each name to one representative per address gives the same connected components as linking all pairs.
    representatives_df = pairs_df.groupBy("address").agg(
        F.min("station_name").alias("anchor")
    )
    components_df = connected_components(
        skew_aware_join(pairs_df, representatives_df, "address").selectExpr(
            "station_name AS a", "anchor AS b"
        )
    )
    resolved_df = skew_aware_join(
        pairs_df, components_df.toDF("station_name", "site"), "station_name"
    )
    resolved_df = materialize(
        resolved_df.withColumn("site", F.coalesce("site", "station_name")), "sites"
    )
    identities_df = resolved_df.groupBy("site").agg(
        F.min("station_name").alias("identity_name"),
        F.count("*").alias("pair_count"),
        F.sum("reports").alias("report_count"),
    )
    return skew_aware_join(resolved_df, identities_df, "site").drop("reports", "site")


def price_leader_rank(
    spark: SparkSession, data_dir: str, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Rank stations by how strongly other stations follow their price hikes.

    A station follows another when it hikes the same fuel in the same suburb within the next two days. The score is
    PageRank over those edges, so being followed by a price leader carries more weight.
    """
    prices_df = with_previous_price(
        filter_valid_reports(read_feed(spark, data_dir)), "suburb"
    )
    hikes_df = prices_df.filter(
        F.col("price") - F.col("previous_price") > PRICE_HIKE_THRESHOLD_CENTS
    )
    hikes_df = materialize(
        hikes_df.selectExpr(
            "station_name AS node", "fuel_code", "suburb", "updated_at"
        ),
        "hikes",
    )
    events_df = filter_not_null(hikes_df, "suburb").select(
        "node",
        F.struct("fuel_code", "suburb").alias("group"),
        F.unix_micros(ntz_to_utc_timestamp(F.col("updated_at"))).alias("at"),
    )
    graph = FollowGraph(events_df, span=FOLLOW_WINDOW_HOURS * 3600 * 10**6)
    nodes_df = hikes_df.groupBy("node").agg(F.count("*").alias("hike_count"))
    nodes_df = materialize(
        nodes_df.join(graph.out_weights(), "node", "left").fillna(0, ["out_weight"]),
        "stations",
    )
    scores_df = page_rank(
        nodes_df.select("node", "out_weight"), graph.deliver, iterations
    )
    return nodes_df.join(scores_df, "node").selectExpr(
        "node AS station_name", "hike_count", "score"
    )

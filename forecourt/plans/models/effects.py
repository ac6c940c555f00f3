"""An additive price model whose parameters are stored as tables.

A price is modelled as the sum of fuel, weekly trend, brand, postcode, station and local price cycle effects.
There is a parameter per station and per postcode, fuel and week, so the model grows with the data. It is therefore
fitted with aggregations, stored as Parquet and applied with joins, and never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import week_start
from forecourt.operators.frames import filter_not_null
from forecourt.operators.skew import apply_per_key, skew_aware_join
from forecourt.sources.feed import deduplicate_reports
from forecourt.sources.store import TableStore
from forecourt.workspace import materialize

# The grouping keys of each effect, from coarsest to finest.
EFFECTS = {
    "fuel": ["fuel_code"],
    "trend": ["fuel_code", "week"],
    "brand": ["brand"],
    "place": ["postcode"],
    "station": ["station_name"],
    "cycle": ["postcode", "fuel_code", "week"],
}
# Pseudo-count of zero-residual reports added to each group, which shrinks the effects of small groups towards 0.
SHRINKAGE = 1.0


@dataclass(frozen=True)
class PriceEffects:
    """A fitted model with one table per effect, holding its key columns and ``<name>_effect``."""

    tables: dict[str, DataFrame]

    @staticmethod
    def fit(reports: DataFrame, folder: str) -> None:
        """Fit each effect to the residuals of the coarser ones, and save the model in ``folder``.

        ``reports`` must contain only valid reports. Redelivered reports are deduplicated.
        """
        feature_columns = sorted(
            {column for columns in EFFECTS.values() for column in columns}
        )

        def aggregate_cells(df: DataFrame) -> DataFrame:
            grouped = deduplicate_reports(df, *feature_columns, "price").groupBy(
                *feature_columns
            )
            return grouped.agg(
                F.count("*").alias("reports"), F.avg("price").alias("residual")
            )

        reports_with_week = reports.withColumn("week", week_start("updated_at"))
        # Cells are clustered by the finest effect's keys, so each task that aggregates that effect sees few groups.
        cells = residuals = materialize(
            apply_per_key(
                reports_with_week,
                EFFECTS["cycle"],
                aggregate_cells,
                split_by=["report_id"],
            ),
            "cells",
        )
        with TableStore(reports.sparkSession, folder).commit() as commit:
            for name, keys in EFFECTS.items():
                shrinkage = 0 if name == "fuel" else SHRINKAGE
                effect = F.expr(
                    f"sum(reports * residual) / (sum(reports) + {shrinkage}) AS {name}_effect"
                )
                effect_table = commit.replace(
                    name, filter_not_null(residuals, *keys).groupBy(*keys).agg(effect)
                )
                residuals = skew_aware_join(
                    residuals, effect_table, keys, key_source=cells, bounded=True
                )
                residuals = residuals.withColumn(
                    "residual", F.expr(f"residual - coalesce({name}_effect, 0)")
                )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PriceEffects":
        store = TableStore(spark, folder)
        return cls({name: store.read(name) for name in EFFECTS})

    def predict(
        self, reports: DataFrame, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Add ``baseline_price`` (the fuel's mean price) and ``predicted_price``.

        Unseen or null attributes contribute no effect. Both columns are null for a fuel not seen in training.
        ``key_source`` is a DataFrame similar to ``reports`` that is cheaper to scan for hot keys.
        """
        week = week_start("updated_at")
        scored = reports.withColumn("week", week)
        key_source = (
            scored if key_source is None else key_source.withColumn("week", week)
        )
        # Join the largest tables first, so that rows are shuffled before the other effect columns widen them.
        for name, keys in reversed(EFFECTS.items()):
            scored = skew_aware_join(
                scored, self.tables[name], keys, key_source=key_source, bounded=True
            )
        prediction_sql = " + ".join(
            "fuel_effect" if name == "fuel" else f"coalesce({name}_effect, 0)"
            for name in EFFECTS
        )
        return scored.selectExpr(
            *reports.columns,
            "fuel_effect AS baseline_price",
            f"{prediction_sql} AS predicted_price",
        )

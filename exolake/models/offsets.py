"""Learn what each detection method and each facility adds to a model, however many there are.

An offset is the mean of the residuals with that id, shrunk towards zero so that an id has to earn
it. Methods take their share first and facilities explain the rest. Null counts as an id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exolake.models.features import PRIOR_PLANET_COUNT, null_safe_lookup_join
from exolake.storage.scratch import materialize


def with_offsets(planets: DataFrame, residuals: DataFrame) -> DataFrame:
    """Add the maps `method_offsets` and `facility_offsets`, from each `fit` to its offset.

    `residuals` has `method_id`, `facility_id`, the number of a `fit`, and a `residual` of that fit.
    """
    cells = residuals.groupBy("method_id", "facility_id", "fit").agg(
        F.sum("residual").alias("total"), F.count("*").alias("planets")
    )
    method = Window.partitionBy("method_id", "fit")
    by_method = F.sum("total").over(method) / (
        F.sum("planets").over(method) + PRIOR_PLANET_COUNT
    )
    both = "stack(2, 'method', method_id, total, 'facility', facility_id, rest) (kind, id, share)"
    offsets = (
        cells.withColumn("rest", F.col("total") - F.col("planets") * by_method)
        .selectExpr("fit", "planets", both)
        .repartition("kind", "id")
        .groupBy("kind", "id", "fit")
        .agg((F.sum("share") / (F.sum("planets") + PRIOR_PLANET_COUNT)).alias("offset"))
        .groupBy("kind", "id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("fit", "offset"))).alias(
                "offsets"
            )
        )
    )
    # Stored, the table has a known size, so the planets are not shuffled unless it is large.
    offsets = materialize(offsets, "offsets")
    for kind in ("method", "facility"):
        own = offsets.where(F.col("kind") == kind).drop("kind")
        planets = null_safe_lookup_join(
            planets, own.toDF(f"{kind}_id", f"{kind}_offsets")
        )
    return planets


def offset(category: str, fit: Column) -> Column:
    """The offset of a row's 'method' or 'facility' in a fit; 0 for an id that the fit never saw."""
    return F.coalesce(F.try_element_at(f"{category}_offsets", fit), F.lit(0.0))

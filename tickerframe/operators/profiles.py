"""History of company profiles, for comparisons that need the sector of an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fields whose change starts a new version; the market cap moves daily and is left out.
TRACKED_FIELDS = ("company_name", "sector", "industry", "country", "exchange")


def profile_versions(parsed: DataFrame, universe: DataFrame) -> DataFrame:
    """Versions of each universe ticker's profile, from the flattened downloads.

    A version is a longest run of consecutive valid downloads with equal
    fields, NULL equal to NULL. It holds until the ticker's next version
    starts; the current one has no end. Repeated rows count once.
    """
    valid = parsed.where("valid").join(universe.select("ticker"), "ticker", "left_semi")
    downloads = valid.select("ticker", "fetched_at", "fetch_id", F.struct(*TRACKED_FIELDS).alias("profile")).distinct()
    in_order = Window.partitionBy("ticker").orderBy("fetched_at", "fetch_id")
    starts = F.when(F.col("profile").eqNullSafe(F.lag("profile").over(in_order)), 0).otherwise(1)
    numbered = downloads.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_order))
    versions = numbered.groupBy("ticker", "version").agg(
        F.min("fetched_at").alias("valid_from"),
        F.first("profile").alias("profile"),
        F.count(F.lit(1)).alias("downloads"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("version"))
    return versions.select("ticker", "version", "valid_from", valid_to.alias("valid_to"), "profile.*", "downloads")

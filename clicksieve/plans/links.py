"""Click farm detection jobs that link users to each other and to known bots through shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.links import (
    click_addresses,
    compute_hop_distances,
    find_click_rings,
)
from clicksieve.sources.tables import read_archive, read_verdicts


def shared_ip_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clicking user to a ring: a connected component of users linked by shared IP addresses."""
    return find_click_rings(click_addresses(read_archive(spark, data_dir)))


def suspicion_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance to the nearest confirmed bot in the shared-IP graph."""
    bots = read_verdicts(spark, data_dir).filter("is_bot")
    return compute_hop_distances(
        click_addresses(read_archive(spark, data_dir)), bots
    ).withColumnRenamed("nearest", "nearest_bot")

"""Fleet ownership concentration, transfers and owner networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lag

from wattledger.operators.components import connected_components
from wattledger.operators.joins import with_group_totals
from wattledger.plans.inventory.master import load_generators
from wattledger.plans.inventory.reports import generator_timeline_window, load_listings
from wattledger.sources.tables import read_table
from wattledger.workspace import materialize


def measure_concentration(generators: DataFrame) -> DataFrame:
    """Compute the largest owner and Herfindahl-Hirschman index (10000 is a monopoly) per balancing authority."""
    holdings = (
        generators.filter("stage = 'operating' AND capacity_mw > 0")
        .dropna(subset=["balancing_authority_code", "entity_id"])
        .groupBy("balancing_authority_code", "entity_id")
        .agg(F.sum("capacity_mw").alias("owned_mw"))
    )
    return (
        holdings.groupBy("balancing_authority_code")
        .agg(
            F.sum("owned_mw").alias("capacity_mw"),
            count("*").alias("owners"),
            expr("sum(owned_mw * owned_mw) AS squares"),
            expr("min(struct(-round(owned_mw, 3), entity_id, owned_mw)) AS top"),
        )
        .selectExpr(
            "balancing_authority_code",
            "capacity_mw",
            "owners",
            "10000 * squares / (capacity_mw * capacity_mw) AS hhi",
            "top.entity_id AS top_entity_id",
            "top.owned_mw / capacity_mw AS top_share",
        )
    )


def find_owner_networks(snapshots: DataFrame) -> DataFrame:
    """Group owners into connected components, linking those that have owned the same plant at any time.

    Each of a plant's owners is linked to its lowest owner id, which gives the same components as
    pairwise links with one edge per owner. The plant is counted once, under that lowest id.
    """
    holdings = snapshots.select("entity_id", "plant_id").dropna().distinct()
    links = with_group_totals(
        holdings, ["plant_id"], "entity_id", lowest_owner=F.min("entity_id")
    )
    links = materialize(
        links.groupBy("entity_id", "lowest_owner").agg(count("*").alias("plants")),
        "owner-links",
    )

    edges = links.selectExpr("entity_id AS a", "lowest_owner AS b")
    networks = connected_components(edges).toDF("entity_id", "network_id")
    owners = links.groupBy("entity_id").agg(
        F.sum("plants").alias("own_plants"),
        expr("sum(IF(entity_id = lowest_owner, plants, 0)) AS counted_plants"),
    )
    members = owners.join(networks, "entity_id", "left").withColumn(
        "network_id", coalesce("network_id", "entity_id")
    )
    return with_group_totals(
        members,
        ["network_id"],
        "entity_id",
        network_entities=count("*"),
        network_plants=F.sum("counted_plants"),
    ).select(
        "entity_id", "network_id", "network_entities", "network_plants", "own_plants"
    )


def find_ownership_transfers(listings: DataFrame) -> DataFrame:
    """Aggregate ownership transfers by report date, seller and buyer. Listings without an owner are ignored."""
    with_owner = listings.filter("entity_id IS NOT NULL").withColumnRenamed(
        "entity_id", "buyer_id"
    )
    transfers = with_owner.withColumn(
        "seller_id", lag("buyer_id").over(generator_timeline_window())
    ).filter("seller_id != buyer_id")
    return transfers.groupBy("report_date", "seller_id", "buyer_id").agg(
        count("*").alias("generators"),
        count_distinct("plant_id").alias("plants"),
        expr("coalesce(sum(capacity_mw), 0D) AS capacity_mw"),
    )


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the transferred generators and capacity by month, seller and buyer."""
    return find_ownership_transfers(load_listings(spark, data_dir))


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated the ownership of operating capacity is in each balancing authority."""
    return measure_concentration(
        load_generators(spark, data_dir, ["entity_id", "balancing_authority_code"])
    )


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners that are connected through plants they have shared, bought or sold."""
    return find_owner_networks(read_table(spark, data_dir, "generator_snapshots"))

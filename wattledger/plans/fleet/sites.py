"""Nearest-neighbour search, site clustering and fuzzy name matching for plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from wattledger.functions.text import trigrams
from wattledger.operators.components import connected_components
from wattledger.operators.joins import with_group_totals
from wattledger.operators.nearest import nearest_neighbours
from wattledger.operators.proximity import build_proximity_edges
from wattledger.operators.similarity import find_similar_pairs
from wattledger.plans.inventory.master import load_plants, load_plants_by_state
from wattledger.workspace import materialize

NUM_PEERS = 5
PEER_RANGE_KM = 50
SITE_LINK_KM = 1
NAME_SIMILARITY_THRESHOLD = 0.7


def find_peers(
    plants: DataFrame, num_peers: int = NUM_PEERS, radius_km: float = PEER_RANGE_KM
) -> DataFrame:
    """Rank the nearest neighbours of each plant with coordinates. Co-located plants count as neighbours."""
    coordinates = materialize(_select_plant_coordinates(plants), "plant-positions")
    return nearest_neighbours(coordinates, num_peers, radius_km).toDF(
        "plant_id", "peer_rank", "peer_id", "distance_km"
    )


def group_into_sites(plants: DataFrame, radius_km: float = SITE_LINK_KM) -> DataFrame:
    """Cluster plants into connected components with edges of at most ``radius_km``; the lowest id is the site id."""
    plants = materialize(
        plants.select("plant_id", "latitude", "longitude", "operating_mw"), "plants"
    )
    sites = connected_components(
        build_proximity_edges(_select_plant_coordinates(plants), radius_km)
    ).toDF("plant_id", "site_id")
    members = plants.join(sites, "plant_id", "left").withColumn(
        "site_id", coalesce("site_id", "plant_id")
    )
    totals = {"site_plants": count("*"), "site_mw": F.sum("operating_mw")}
    return with_group_totals(members, ["site_id"], "plant_id", **totals).select(
        "plant_id", "site_id", *totals
    )


def match_names(
    plants: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match pairs of plants by the trigram similarity of their names, using the state as the blocking key."""
    name_tokens = plants.select("plant_id", "state", trigrams("plant_name")).toDF(
        "id", "block", "tokens"
    )
    return find_similar_pairs(name_tokens, threshold).toDF(
        "plant_id", "other_plant_id", "state", "similarity"
    )


def nearest_peer_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's five nearest neighbours within 50 km, as peers for comparing output."""
    return find_peers(load_plants(spark, data_dir))


def plant_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent, separately registered plants into physical sites."""
    return group_into_sites(load_plants(spark, data_dir))


def similar_plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarly named plants in the same state, such as phases of one project or duplicate registrations."""
    return match_names(load_plants_by_state(spark, data_dir))


def _select_plant_coordinates(plants: DataFrame) -> DataFrame:
    return plants.filter("latitude IS NOT NULL").selectExpr(
        "plant_id AS id", "latitude", "longitude"
    )

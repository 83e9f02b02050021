"""Generator, plant and energy type tables, updated incrementally from batches of snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wattledger.operators.deliveries import split_by_arrival
from wattledger.operators.lookups import decode_energy_source, standardise_state
from wattledger.plans.inventory.master import summarise_plants
from wattledger.plans.inventory.reports import (
    GENERATOR_KEY,
    get_dated_reports,
    deduplicate_reports,
)
from wattledger.session import run_concurrently
from wattledger.sinks.stored_tables import FULL_SCAN, KeyedTable, ScanScope
from wattledger.sources.tables import read_table, read_tables
from wattledger.workspace import new_working_path

_GENERATORS_SCHEMA = """
    plant_id bigint, generator_id string, record_id bigint, report_date date, stage string, status string,
    capacity_mw double, plant_name string, entity_id bigint, plant_state string, energy_source_code string,
    latitude double, longitude double
"""
_PLANTS_SCHEMA = """
    plant_id bigint, plant_name string, entity_id bigint, state string, last_report date, latitude double,
    longitude double, generators bigint, operating_mw double, energy_types bigint
"""
_ENERGY_TYPES_SCHEMA = "plant_id bigint, energy_source string, generators bigint"
_ENERGY_TYPE_KEY = ["plant_id", "energy_source"]


class GeneratorStore:
    """Stores the latest row for each generator across all snapshot batches applied so far.

    A superseded row can never become the latest again, so a merge needs only the stored rows and the
    new batch. The result is independent of arrival order, duplicates and batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, f"{path}/generators", _GENERATORS_SCHEMA, GENERATOR_KEY
        )

    def apply(self, snapshots: DataFrame, batch_id: int) -> None:
        """Merge a batch of snapshot rows into the stored rows of the affected plants."""
        self.table.require_in_order(batch_id)
        if self.table.has_reached(batch_id):
            return
        incoming_rows = get_dated_reports(snapshots).select(*self.table.schema.names)
        existing_rows = self.table.read_once(
            self.table.scope_of(snapshots.select("plant_id"))
        )
        self.table.merge(
            deduplicate_reports(existing_rows.unionByName(incoming_rows)),
            batch_id,
            replacing=existing_rows,
        )

    def last_delivery(self) -> int:
        """Return the highest batch id in use."""
        return self.table.last_delivery()

    def read(self, scope: ScanScope = FULL_SCAN) -> DataFrame:
        """Read the stored generators, excluding null-id rows, which only track their plant's latest report year."""
        return self.table.read(scope).filter("generator_id IS NOT NULL")


class PlantRegistry:
    """Maintains the ``plants`` and ``energy_types`` tables, recomputing only plants whose generators changed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        energy_codes: DataFrame,
        state_names: DataFrame,
    ):
        self.energy_codes = energy_codes
        self.state_names = state_names
        self.generators = GeneratorStore(spark, path)
        self.energy_types = KeyedTable(
            spark, f"{path}/energy_types", _ENERGY_TYPES_SCHEMA, _ENERGY_TYPE_KEY
        )
        self.plants = KeyedTable(spark, f"{path}/plants", _PLANTS_SCHEMA, ["plant_id"])

    def apply(self, snapshots: DataFrame, batch_id: int) -> None:
        """Merge a batch of snapshot rows into the generators, then incrementally refresh the derived tables."""
        self.generators.apply(snapshots, batch_id)
        run_concurrently(
            snapshots.sparkSession,
            lambda: self._catch_up(
                self.energy_types, self._list_energy_types, batch_id
            ),
            lambda: self._catch_up(self.plants, self._describe_plants, batch_id),
        )

    def last_delivery(self) -> int:
        """Return the highest batch id in use."""
        return self.generators.last_delivery()

    def read(self) -> DataFrame:
        """Read the stored plants."""
        return self.plants.read()

    def _catch_up(
        self,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        changed_generators = self.generators.table.changes(after=table.last_delivery())
        scope = table.scope_of(changed_generators.select("plant_id"))
        table.merge(
            transform(self.generators.read(scope)),
            batch_id,
            replacing=table.read(scope),
        )

    def _list_energy_types(self, generators: DataFrame) -> DataFrame:
        decoded_generators = decode_energy_source(generators, self.energy_codes).filter(
            "energy_source IS NOT NULL"
        )
        return decoded_generators.groupBy(*_ENERGY_TYPE_KEY).agg(
            count("*").alias("generators")
        )

    def _describe_plants(self, generators: DataFrame) -> DataFrame:
        type_counts = (
            self._list_energy_types(generators)
            .groupBy("plant_id")
            .agg(count("*").alias("energy_types"))
        )
        plants = (
            summarise_plants(generators)
            .join(type_counts, "plant_id", "left")
            .fillna({"energy_types": 0})
        )
        return standardise_state(plants, self.state_names)


def plant_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the snapshots into the plant and energy type tables in arrival order, and return the plants."""
    lookups = read_tables(spark, data_dir, "energy_codes", "state_names")
    registry = PlantRegistry(
        spark, store_dir or new_working_path(spark, "registry"), *lookups
    )
    snapshots = read_table(spark, data_dir, "generator_snapshots")
    next_batch_id = registry.last_delivery() + 1
    for batch_id, batch in enumerate(
        split_by_arrival(snapshots, "loaded_at", deliveries), next_batch_id
    ):
        registry.apply(batch, batch_id)
    return registry.read()

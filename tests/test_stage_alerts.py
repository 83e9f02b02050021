"""Tests for stage alerts: scans per batch and handling of invalid, late and duplicate rows."""

import re
from datetime import date

from tests.builders import make_snapshot_row, table, write_tables
from tests.compare import assert_same_rows
from tests.recording import recorded_plans
from wattledger.sources.tables import read_table
from wattledger.streaming.stage_alerts import StageAlerts


def test_batch_report_dates_and_ranks_are_computed_once(spark, tmp_path):
    store = StageAlerts(spark, f"{tmp_path}/store")
    store.apply(
        table(
            spark,
            "generator_snapshots",
            [make_snapshot_row(1, "A", "march 2025", "_planned")],
        ),
        0,
    )
    batch_dir = write_tables(
        tmp_path / "delivery",
        generator_snapshots=[make_snapshot_row(1, "A", "may 2025")],
    )
    with recorded_plans() as plans:
        store.apply(read_table(spark, batch_dir, "generator_snapshots"), 1)
    scans = re.findall(r"FileScan.*/generator_snapshots\.parquet.*", "\n".join(plans))
    assert (len(scans), sum("file#" in scan for scan in scans)) == (2, 1)
    assert_same_rows(
        store.read().select("old_stage", "new_stage"), [("planned", "operating")]
    )


def test_invalid_late_and_duplicate_rows_do_not_change_stored_stages(spark, tmp_path):
    store = StageAlerts(spark, str(tmp_path))
    store.apply(
        table(
            spark,
            "generator_snapshots",
            [
                make_snapshot_row(1, generator_id, "march 2025", "_planned")
                for generator_id in "ABC"
            ],
        ),
        0,
    )
    operating_row = make_snapshot_row(1, "C", "may 2025", nameplate_capacity_mw=None)
    rows = [
        make_snapshot_row(1, "A", "draft 2025"),
        make_snapshot_row(1, "B", "may 2025", plant_name=None),
        make_snapshot_row(1, None, "may 2025"),
        make_snapshot_row(None, "A", "may 2025"),
        operating_row,
        make_snapshot_row(1, "C", "june 2025"),
        make_snapshot_row(1, "C", "april 2025", "_cancel"),
    ]
    for batch_id, batch_rows in ((1, rows * 2), (1, rows), (2, [])):
        store.apply(table(spark, "generator_snapshots", batch_rows), batch_id)
    assert_same_rows(
        store.read(),
        [
            (
                operating_row["record_id"],
                1,
                "C",
                date(2025, 5, 1),
                "planned",
                "operating",
                None,
            )
        ],
    )
    assert_same_rows(
        store.stages.read(),
        [
            (1, "A", date(2025, 3, 1), "planned"),
            (1, "B", date(2025, 3, 1), "planned"),
            (1, "C", date(2025, 6, 1), "operating"),
        ],
    )

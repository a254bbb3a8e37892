"""Tests that streaming results match their SQL definitions regardless of file arrival order or restarts."""

from __future__ import annotations

import itertools
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sellby import streaming
from sellby.clock import SNAPSHOT_CLOCK
from sellby.definitions import render_definition_sql
from sellby.sources.files import ControlFiles
from sellby.sources.schemas import SchemaMismatchError
from sellby.sources.store import StoredTable
from sellby.streaming.feeds import StreamOptions
from tests.messy import generate_messy_tables
from tests.shop import make_shop_rows, make_default_row
from tests.support import make_arrow_table, assert_same_rows, run_sql, values

TABLES = generate_messy_tables(seed=3)
STREAMING_SOURCES = ("order_line", "listing_history", "promotion")
NUM_FILES = 3
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def write_source_file(data_dir: Path, name: str, file_index: int, rows) -> None:
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / f"{file_index}.parquet")


@pytest.mark.parametrize(
    ("stream", "definition", "commits_per_batch"),
    [
        (streaming.stream_daily_sales, "live_daily_sales", 2),
        (streaming.stream_open_bookings, "open_bookings", 3),
        (streaming.stream_demand_windows, "demand_windows", 1),
        (streaming.stream_availability_state, "availability_state", 2),
        (streaming.stream_flash_deal_sellout, "flash_deal_sellouts", 2),
        (streaming.stream_clearance_progress, "clearance_progress", 1),
    ],
)
def test_exactly_once_with_out_of_order_files_and_restarts(
    spark, tmp_path, monkeypatch, stream, definition, commits_per_batch
):
    data_dir = tmp_path / "in"

    def run_stream():
        return stream(
            spark, str(data_dir), str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
        )

    for name, rows in TABLES.items():
        write_source_file(
            data_dir, name, 0, rows[::NUM_FILES] if name in STREAMING_SOURCES else rows
        )
    run_stream()
    for name, file_index in itertools.product(STREAMING_SOURCES, range(1, NUM_FILES)):
        write_source_file(
            data_dir, name, file_index, TABLES[name][file_index::NUM_FILES]
        )

    original_publish = ControlFiles.publish

    def publish_then_fail(control_files, path, text):
        original_publish(control_files, path, text)
        if path.startswith(str(tmp_path)):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ControlFiles, "publish", publish_then_fail)
        for _ in range(commits_per_batch):
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_stream()

    assert_same_rows(
        run_stream(), run_sql(str(data_dir), render_definition_sql(definition))
    )


def test_corrected_snapshot_can_revert_last_on_sale_at(spark, tmp_path):
    def make_snapshot(day, available):
        return make_default_row(
            "listing_history",
            created_at=SNAPSHOT_CLOCK.shifted(day).instant,
            available=available,
        )

    def process_file(file_index, *snapshots):
        write_source_file(tmp_path, "listing_history", file_index, snapshots)
        state = streaming.stream_availability_state(
            spark, str(tmp_path), str(tmp_path / "out")
        ).first()
        return [
            ts and (ts.date() - SNAPSHOT_CLOCK.day()).days
            for ts in (state.last_on_sale_at, state.sold_out_since)
        ]

    assert process_file(0, make_snapshot(1, 1), make_snapshot(2, 0)) == [1, 2]
    assert process_file(1, make_snapshot(3, 0)) == [1, 2]
    assert process_file(2, make_snapshot(4, 1)) == [4, None]
    assert process_file(3, make_snapshot(4, 0)) == [1, 2]


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partitions read from each stored table, keyed by table directory name."""
    original_read = StoredTable.read
    partitions_by_table = defaultdict(set)

    def spy_read(table, partitions=None):
        partitions_by_table[Path(table.path).name].update(partitions or ())
        return original_read(table, partitions)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    return partitions_by_table


def test_small_snapshot_batch_reads_only_affected_buckets(
    spark, tmp_path, partitions_read
):
    def make_snapshot(sku, day, available):
        return make_default_row(
            "listing_history",
            sku=sku,
            created_at=SNAPSHOT_CLOCK.shifted(day).instant,
            available=available,
        )

    def process_file(file_index, *snapshots):
        write_source_file(tmp_path, "listing_history", file_index, snapshots)
        return streaming.stream_availability_state(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    process_file(
        0, *(make_snapshot(sku, day, 1) for sku in range(30) for day in (1, 2))
    )
    duplicate = make_snapshot(1, 2, 1)
    old_correction = make_snapshot(2, 1, 0)
    latest_correction = make_snapshot(3, 2, 0)
    assert values(
        process_file(1, duplicate, old_correction, latest_correction).filter(
            "sold_out"
        ),
        "sku",
    ) == [(3,)]
    assert (
        len(partitions_read["availability"]),
        len(partitions_read["availability_journal"]),
    ) == (3, 1)


def test_new_order_reads_only_affected_clearance_pool_bucket(
    spark, tmp_path, partitions_read
):
    skus = [{"sku": sku} for sku in range(30)]
    for name, rows in make_shop_rows(
        product=skus, stock_batch=skus, stock_balance=skus
    ).items():
        write_source_file(tmp_path, name, 0, rows)
    write_source_file(
        tmp_path,
        "order_line",
        1,
        [make_default_row("order_line", ordered_at=SNAPSHOT_CLOCK.instant)],
    )
    progress = streaming.stream_clearance_progress(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert values(progress.groupBy("sold_units").count()) == [(0, 29), (5, 1)]
    assert [len(partitions) for partitions in partitions_read.values()] == [1, 1]


def test_demand_windows_quarantines_late_rows_exactly_once(spark, tmp_path):
    def process_file(file_index, *row_overrides):
        write_source_file(
            tmp_path,
            "order_line",
            file_index,
            [
                make_default_row("order_line", department=None, **overrides)
                for overrides in row_overrides
            ],
        )
        windows = streaming.stream_demand_windows(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        late_lines = spark.read.parquet(str(tmp_path / "out" / "late_order_lines"))
        return values(windows, "units"), values(late_lines, "line_id")

    assert process_file(0, {}, {"line_id": 2, "loaded_at": SNAPSHOT_CLOCK.instant}) == (
        [(5,)] * 3,
        [(2,)],
    )
    assert process_file(
        1, {"line_id": 3}, {"line_id": 4, "loaded_at": SNAPSHOT_CLOCK.instant}
    ) == ([(10,)] * 3, [(2,), (4,)])


def test_open_bookings_clock_can_advance_but_not_rewind(spark, tmp_path):
    def get_delivery_offsets(offset):
        bookings = streaming.stream_open_bookings(
            spark, str(tmp_path), str(tmp_path / "out"), SNAPSHOT_CLOCK.shifted(offset)
        )
        return [
            (day - SNAPSHOT_CLOCK.day()).days
            for (day,) in values(bookings, "delivery_day")
        ]

    lines = [
        make_default_row(
            "order_line", line_id=offset, delivery_day=SNAPSHOT_CLOCK.day(offset)
        )
        for offset in (-2, -1, 0)
    ]
    write_source_file(tmp_path, "order_line", 0, lines)
    assert (get_delivery_offsets(0), get_delivery_offsets(1)) == ([-1, 0], [0])
    with pytest.raises(ValueError, match="current only from 2022-07-30"):
        get_delivery_offsets(-1)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "order_line.parquet").mkdir()
    assert streaming.stream_daily_sales(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()


def test_rejects_source_with_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("order_line", []).drop_columns("quantity"),
        tmp_path / "order_line.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="quantity is missing"):
        streaming.stream_daily_sales(spark, str(tmp_path))

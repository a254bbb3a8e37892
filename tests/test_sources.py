"""Tests for schema validation, CSV I/O, the warehouse map, the stock export and the database extract."""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from sellby import Tables
from sellby.sources.schemas import (
    BIGINT,
    DOUBLE,
    TIMESTAMP,
    SchemaMismatchError,
    check_schema,
    conform_columns,
    schema_of,
)
from sellby.sources.sinks import write_ordered_csv, write_upload_csv
from sellby.sources.stock_export import get_ingest_outcomes, ingest_stock_export
from sellby.sources.warehouse_map import summarize_mapped_stock, read_warehouse_map
from tests.messy import EDGE_CASE_STRINGS
from tests.shop import make_default_row
from tests.support import assert_same_rows, make_df, make_source_df, values

MAP_HEADER = "warehouse_number,sales_org_id,title,sales_org_id,inventory_id,status\n"
EXPORT_HEADER = (
    "rec_id,ITEM_NUMBER,warehouse_number,location_no,location_type,expire_dtm\n"
)


def write_text_file(directory, text):
    path = directory / "input.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_schema_mismatch_lists_all_errors(spark):
    tables = Tables(
        spark, lambda name: make_df(spark, "sku string, warehouse_id long", [])
    )
    with pytest.raises(
        SchemaMismatchError,
        match="inventory: sku is string, not bigint; available_qty is missing",
    ):
        tables.open("inventory")


def test_database_types_and_extra_columns_are_accepted(spread_spark):
    noon = datetime(2022, 7, 30, 12)
    source_schema = "note string, id int, cost decimal(8,2), at timestamp_ntz"
    source_df = make_df(spread_spark, source_schema, [("x", 1, Decimal("4.30"), noon)])
    expected_schema = schema_of(id=BIGINT, cost=DOUBLE, at=TIMESTAMP)
    validated_df = check_schema(source_df, expected_schema, "costs")
    assert validated_df.schema == expected_schema
    assert values(validated_df) == [(1, 4.3, noon)]


def test_conform_columns_casts_string_ids_and_converts_nan_to_null(spark):
    raw_df = make_df(
        spark, "ITEM string, cost double", [(" 12 ", float("nan")), ("x", 2.0)]
    )
    assert values(
        conform_columns(raw_df, schema_of(sku=BIGINT, cost=DOUBLE), {"ITEM": "sku"})
    ) == [(None, 2), (12, None)]


def test_reads_tables_from_catalog(spark):
    make_source_df(
        spark, "inventory", [make_default_row("inventory")]
    ).createOrReplaceGlobalTempView("inventory")
    assert values(Tables.from_catalog(spark, "global_temp")["inventory"]) == [
        (1, 101, 300)
    ]


@given(st.lists(st.none() | st.text(',"\\\r\n\t #aé') | st.text(), max_size=40))
@example([*EDGE_CASE_STRINGS, None, "x" * 20_000, "\r", '"', " ", "\x00"])
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    df = make_df(
        spark,
        "first string, share double, last string",
        [(text, 1 / 3, text) for text in texts],
    )
    assert_same_rows(
        write_upload_csv(df, str(tmp_path_factory.mktemp("csv")), "out"), df
    )


def test_does_not_overwrite_data_that_is_not_job_output(spark, tmp_path):
    (tmp_path / "prices").mkdir()
    existing_path = write_text_file(tmp_path / "prices", "keep me")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        write_upload_csv(spark.range(1), str(tmp_path), "prices")
    assert os.path.exists(existing_path)


def test_ordered_csv_is_sorted_across_part_files(spread_spark, tmp_path):
    df = make_df(
        spread_spark,
        "warehouse long, position long",
        [(n % 2, n) for n in reversed(range(60))],
    )
    assert_same_rows(
        write_ordered_csv(df, str(tmp_path), "lists", ["warehouse", "position"]), df
    )
    files = sorted((tmp_path / "lists" / "warehouse=1").glob("*.csv"))
    assert len(files) > 1
    assert [
        int(line) for file in files for line in file.read_text().split()[1:]
    ] == list(range(1, 60, 2))


@pytest.mark.parametrize(
    ("mark", "line_end"), [("", "\n"), ("\N{BYTE ORDER MARK}", "\r\n")]
)
def test_warehouse_map_handles_duplicate_column_names(spark, tmp_path, mark, line_end):
    text = (
        MAP_HEADER
        + '130,10," Over, ""flow"" ",31,130,X\n101,,"",1,101,A\n102,1,,1,101,A\nsee note\n'
    )
    warehouse_map = read_warehouse_map(
        spark,
        write_text_file(tmp_path, mark + text.replace("\n", line_end)),
        max_records=3,
    )
    assert values(warehouse_map) == [
        (1, 130, 10, ' Over, "flow" ', 31, 130),
        (2, 101, None, "", 1, 101),
        (3, 102, 1, None, 1, 101),
    ]
    stock = make_source_df(spark, "stock_batch", [make_default_row("stock_batch")] * 2)
    assert values(
        summarize_mapped_stock(warehouse_map, stock), "position", "batch_rows", "skus"
    ) == [(1, 0, 0), (2, 2, 1), (3, 0, 0)]


def test_rejects_malformed_warehouse_map(spark, tmp_path):
    # Both files contain synthetic test data and are intentionally malformed.
    with pytest.raises(SchemaMismatchError, match="header"):
        read_warehouse_map(
            spark, write_text_file(tmp_path, "warehouse_number,title\n1,x\n")
        )
    with pytest.raises(Exception, match="map_org is not a number: one"):
        read_warehouse_map(
            spark, write_text_file(tmp_path, MAP_HEADER + "101,1,x,one,101,A\n")
        ).collect()


def test_invalid_stock_records_are_quarantined_with_raw_values(spark, tmp_path):
    # All records are synthetic test data; records 3 to 6 are intentionally malformed.
    records = '1,7, 101 ,a1 ,3,\n2,7,101,"",,0\n3,X7,101,,3,soon\n4,7,101,A,3,soon\n5,7,1.5,A,3,9\n6,7,101\n'
    ingested = ingest_stock_export(
        spark, write_text_file(tmp_path, EXPORT_HEADER + records), str(tmp_path)
    )
    assert values(get_ingest_outcomes(ingested)) == [
        (1, "loaded", 7, 101, "a1 ", 3, None),
        (2, "loaded", 7, 101, "", None, 0),
        (3, "bad_sku", None, 101, None, 3, None),
        (4, "bad_expiry", 7, 101, "A", 3, None),
        (5, "bad_warehouse", 7, None, "A", 3, 9),
        (6, "malformed", 7, 101, None, None, None),
    ]
    assert ("X7", "soon", "bad_sku") in values(
        ingested.quarantine, "ITEM_NUMBER", "expire_dtm", "reason"
    )
    assert Tables.from_folder(spark, str(tmp_path))["stock_batch"].count() == 2


@pytest.mark.parametrize("line_breaks", [True, False])
def test_large_stock_export_is_split_unless_multiline(spark, tmp_path, line_breaks):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    export_path = write_text_file(
        tmp_path, EXPORT_HEADER + "".join(f'{n},7,101,"A,1",3,0\n' for n in range(400))
    )
    loaded = ingest_stock_export(
        session, export_path, str(tmp_path), line_breaks
    ).loaded
    assert values(loaded, "batch_id", "location_no") == [(n, "A,1") for n in range(400)]
    assert (len(loaded.inputFiles()) == 1) == line_breaks


def test_rejects_stock_export_with_mismatched_header(spark, tmp_path):
    swapped_header = EXPORT_HEADER.replace("rec_id,ITEM_NUMBER", "ITEM_NUMBER,rec_id")
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest_stock_export(
            spark,
            write_text_file(tmp_path, swapped_header + "7,1,101,A,3,0\n"),
            str(tmp_path),
        )


def test_nan_is_converted_to_null_when_schema_matches_exactly(spark):
    costs = make_source_df(
        spark, "cost_history", [make_default_row("cost_history", avg_cost=float("nan"))]
    )
    assert values(Tables(spark, lambda _: costs)["cost_history"], "avg_cost") == [
        (None,)
    ]

"""Import tests using synthetic CSV records, some of which are intentionally malformed."""

from dataclasses import replace

import pytest

from rowferry.operators.rows import conform_to_layout
from rowferry.plans.cdc_load import CdcLoad
from rowferry.plans.drills import PlannedFailure, with_injected_failure
from rowferry.plans.imports import (
    BULK_LOAD,
    bulk_load,
    import_table,
    ingest_change_export,
)
from rowferry.plans.lifecycle import set_up
from rowferry.sales import PRODUCTS
from rowferry.sources.warehouse import Warehouse
from tests.helpers import OPTIONS, collect_by_key

RECORDS = [
    "product_id,product_name,category,price,modified_date",
    '1,"two\nlines, ""quoted"" \\",,1.5,2025-01-01 00:00:00',
    '2, spaced ,"",-1,',
    "02, spaced ,,-1.00,",
    "3,first,,1,",
    "3,second,,1,",
    '4,"a, b",,cheap,',
    "5,too few",
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), [PRODUCTS])


def write_files(tmp_path, records, line_end="\n"):
    table_dir = tmp_path / "files" / PRODUCTS.folder
    table_dir.mkdir(parents=True)
    (table_dir / "part.csv").write_bytes(line_end.join([*records, ""]).encode())
    return str(table_dir.parent)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_bulk_load_preserves_text_and_quarantines_invalid_records(
    warehouse, tmp_path, line_end
):
    csv_dir = write_files(tmp_path, RECORDS, line_end)
    metrics = bulk_load(csv_dir, warehouse, OPTIONS)["Products"].figures

    rows_by_key = collect_by_key(warehouse.source(PRODUCTS).read())
    assert {key: row["product_name"] for key, row in rows_by_key.items()} == {
        1: 'two\nlines, "quoted" \\',
        2: " spaced ",
    }
    assert (rows_by_key[2]["category"], rows_by_key[2]["modified_date"]) == (
        None,
        OPTIONS.now,
    )
    assert metrics == {
        "records_read": 7,
        "records_rejected": 2,
        "rows_quarantined": 4,
        "rows_loaded": 2,
    }
    quarantine_df = warehouse.quarantine(BULK_LOAD, PRODUCTS).read()
    assert set(
        map(
            tuple,
            quarantine_df.select(
                "reason", "column_name", "record_text", "product_name"
            ).collect(),
        )
    ) == {
        ("bad_value", "price", '4,"a, b",,cheap,', None),
        ("field_count", None, "5,too few", None),
        ("key_conflict", None, None, "first"),
        ("key_conflict", None, None, "second"),
    }


def test_bulk_load_reads_single_line_records_with_multi_line_disabled(
    warehouse, tmp_path
):
    csv_dir = write_files(tmp_path, [RECORDS[0], *RECORDS[2:]])
    metrics = bulk_load(csv_dir, warehouse, OPTIONS, multi_line=False)[
        "Products"
    ].figures
    assert (metrics["records_rejected"], metrics["rows_loaded"]) == (2, 1)


@pytest.mark.parametrize("step", ["load", "copy"])
def test_setup_can_be_rerun_after_failure(warehouse, tmp_path, step):
    csv_dir = write_files(tmp_path, RECORDS)
    with pytest.raises(PlannedFailure):
        set_up(
            csv_dir,
            warehouse,
            with_injected_failure(replace(OPTIONS, retries=0), PRODUCTS, step),
        )
    assert not warehouse.control.exists()

    report = set_up(csv_dir, warehouse, OPTIONS).collect()
    assert [row[:5] for row in report] == [("Products", 7, 2, 2, 2)]
    assert warehouse.staging(CdcLoad.pipeline, PRODUCTS).count() == 0
    assert (
        set_up(
            csv_dir, warehouse, with_injected_failure(OPTIONS, PRODUCTS, "load")
        ).collect()
        == report
    )


def test_cdc_load_reads_ingested_change_export(warehouse, tmp_path):
    set_up(write_files(tmp_path, RECORDS), warehouse, OPTIONS)
    row_image = "7,new,,2.00,2025-02-01 00:00:00"
    export_path = tmp_path / "changes.csv"
    export_path.write_text(
        "\n".join(
            [
                "header",
                f"0x1f,1,2,{row_image}",
                f" 1F ,1,2,{row_image}",
                f"0x20,1,9,{row_image}",
                f"0xZ,1,1,{row_image}",
            ]
        )
    )
    log = warehouse.table("logs", "ingested")
    quarantine = warehouse.quarantine("ingest", PRODUCTS)

    assert (
        ingest_change_export(str(export_path), PRODUCTS, log, quarantine)["rows_loaded"]
        == 1
    )
    CdcLoad(log.read(), warehouse, OPTIONS).run()

    assert sorted(collect_by_key(warehouse.target(PRODUCTS).read())) == [1, 2, 7]
    rejected_rows = (
        quarantine.read().select("reason", "column_name", "record_text").collect()
    )
    assert sorted(map(tuple, rejected_rows)) == [
        ("bad_value", "op_code", f"0x20,1,9,{row_image}"),
        ("bad_value", "start_lsn", f"0xZ,1,1,{row_image}"),
    ]


def test_import_quarantines_invalid_row_with_original_values(spark, warehouse):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'fits', 1D), (2, 'too dear', 1e30D) AS t(id, product_name, price)"
    )
    table = warehouse.source(PRODUCTS)
    quarantine = warehouse.quarantine("import", PRODUCTS)
    import_table(df, {"id": "product_id"}, PRODUCTS, table, quarantine, OPTIONS.now)
    [quarantined_row] = quarantine.read().collect()
    assert list(collect_by_key(table.read())) == [1]
    assert (quarantined_row.failed_column, quarantined_row.original.price) == (
        "price",
        1e30,
    )


def test_missing_required_column_without_default_raises(spark):
    with pytest.raises(ValueError, match="price"):
        conform_to_layout(
            spark.sql("SELECT 1 AS product_id, 'a' AS product_name"),
            PRODUCTS,
            OPTIONS.now,
        )

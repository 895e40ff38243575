"""Tests for loading and merging uploads. The member records and malformed lines are synthetic."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe
from tillstone.cli import main
from tillstone.operators.uploads.records import (
    MEMBER_LAYOUT,
    SALES_LAYOUT,
    parse_uploads,
)
from tillstone.operators.uploads.sign_ups import new_member_ids
from tillstone.plans.csv_folders import file_quarantine_table_name, load_csv_folders
from tillstone.plans.member_refresh import refresh_members
from tillstone.plans.uploads import (
    RAW_DATA_FOLDER,
    load_uploads,
    merge_uploads,
    quarantine_table_name,
)
from tillstone.session import overridden
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import MEMBERS, RECEIPT_LINES, SALES, SALES_UPLOAD

MAY = date(2025, 5, 1)
BAD = ("bad_value", *[None] * 6)
MALFORMED = ("malformed", *[None] * 6)


def make_upload_df(spark, lines, day=1):
    rows = [
        (1, line_no, datetime(2026, 3, day), line)
        for line_no, line in enumerate(["header", *lines], 1)
    ]
    return make_dataframe(spark, SALES_UPLOAD, rows)


def parse_upload_lines(spark, lines, layout):
    parsed_df = parse_uploads(make_upload_df(spark, lines), layout).orderBy("line_no")
    return [
        tuple(row)
        for row in parsed_df.select("status", *layout.table.columns).collect()
    ]


def test_sales_lines_are_parsed_strictly(spark):
    cases = {
        "7,2025-05,Bakery,1.25,2,3": ("loaded", 7, MAY, "Bakery", 1.25, 2, 3),
        '"-007","2025-05"," a, ""b"" ","-0.125","",': (
            "loaded",
            -7,
            MAY,
            ' a, "b" ',
            -0.125,
            None,
            None,
        ),
        "9223372036854775807,2025-05,,,-2147483648,": (
            "loaded",
            2**63 - 1,
            MAY,
            None,
            None,
            -(2**31),
            None,
        ),
        "9223372036854775808,2025-05,,,,": BAD,
        "7,2025-05,,,2147483648,": BAD,
        ",2025-05,Bakery,1,2,3": BAD,
        '7,"",Bakery,1,2,3': BAD,
        **{
            f"7,{month},Bakery,1,2,3": BAD
            for month in ("2025-13", "2025-00", "0000-01", "2025-5", "2025-05-01")
        },
        **{
            f"7,2025-05,,{revenue},2,3": BAD
            for revenue in ("1e3", " 1", "+1", "1.", ".5", "NaN", '"1,000"', "$1")
        },
        "7,2025-05,Bakery,1,2,3\n": BAD,
        "7,2025-05,Bakery,1,2": MALFORMED,
        "7,2025-05,Bakery,1,2,3,": MALFORMED,
        '7,2025-05,"Bakery,1,2,3': MALFORMED,
        "," * 30_000: MALFORMED,
        "": MALFORMED,
        None: MALFORMED,
    }
    assert dict(zip(cases, parse_upload_lines(spark, cases, SALES_LAYOUT))) == cases


def test_string_fields_round_trip_arbitrary_text(spark):
    rng = Random(3)
    tokens = [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "\uffff",
        "é",
        "📦",
        "a",
        "null",
    ]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(5)]
        for _ in range(3_000)
    ]
    records.append(['"' * 100_000, "x" * 1_000_000, "", "", ""])

    def encode_csv_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.5
            else text
        )

    lines = [",".join(map(encode_csv_field, record)) + "," * 19 for record in records]
    for record, row in zip(
        records, parse_upload_lines(spark, lines, MEMBER_LAYOUT), strict=True
    ):
        assert row[:6] == ("loaded", *(text or None for text in record))


def test_load_writes_raw_typed_and_quarantined_rows_idempotently(spark, schema):
    upload_df = make_upload_df(
        spark, [*["7,2025-05,Bakery,1.5,2,3"] * 4, "7,May,Bakery,1,2,3", None]
    )
    for _ in range(2):
        report = load_uploads(schema, upload_df, SALES_LAYOUT)
        assert (report.row_count, len(report.sample)) == (4, 3)
        catalog_df = spark.table(f"{schema.name}.{SALES.name}").select(*SALES.columns)
        assert_same_rows(catalog_df, [(7, MAY, "Bakery", 1.5, 2, 3)] * 4)
        assert schema.partition_column(SALES.name) == "month"
        rejected_df = schema.read(quarantine_table_name(SALES_LAYOUT)).select(
            "line_no", "csv_line", "status"
        )
        assert_same_rows(
            rejected_df,
            [(6, "7,May,Bakery,1,2,3", "bad_value"), (7, None, "malformed")],
        )
        assert_same_rows(
            SALES_UPLOAD.read(spark, schema.folder.path(RAW_DATA_FOLDER)), upload_df
        )


@pytest.mark.parametrize(
    "layout", [SALES_LAYOUT, MEMBER_LAYOUT], ids=lambda layout: layout.feed.name
)
def test_merge_is_idempotent_and_leaves_source_unchanged(
    spark, schema, awkward_folder, layout
):
    source_rows = layout.table.read(spark, awkward_folder).collect()
    schema.starting_from(awkward_folder, layout.table)
    upload_df = layout.feed.read(spark, awkward_folder)
    first_merge_rows = merge_uploads(schema, upload_df, layout).drop("origin").collect()
    for _ in range(2):
        assert_same_rows(
            merge_uploads(schema, upload_df, layout).drop("origin"), first_merge_rows
        )
    assert_same_rows(layout.table.read(spark, awkward_folder), source_rows)


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, schema, stop_at
):
    existing_rows = [(7, MAY, None, 1.0, 1, 1)] * 2 + [(8, MAY, None, 2.0, 2, 2)]
    schema.replace(SALES.name, make_dataframe(spark, SALES, existing_rows))
    upload_df = make_upload_df(spark, ["7,2025-05,,5,5,5", "7,2025-05,,9,,9"])
    with stop_at("_table.json"):
        merge_uploads(schema, upload_df, SALES_LAYOUT)
    assert_same_rows(schema.read(SALES.name), existing_rows)
    merged_df = merge_uploads(schema, upload_df, SALES_LAYOUT)
    assert_same_rows(
        merged_df,
        [(7, MAY, None, 9.0, None, 9, "updated"), (*existing_rows[2], "kept")],
    )


def test_repeated_merge_does_not_revert_member_refresh(spark, schema):
    schema.replace(MEMBERS.name, make_dataframe(spark, MEMBERS, [("M-1",)]))
    update_df = make_upload_df(spark, ["M-1,,,,,,,,100,4" + "," * 14])
    purchase_df = make_dataframe(
        spark,
        RECEIPT_LINES,
        [(1, 1, 7, "M-1", *[datetime(2026, 3, 2)] * 2, None, 1, 25.0)],
    )
    for _ in range(2):
        merge_uploads(schema, update_df, MEMBER_LAYOUT)
        refresh_members(schema, purchase_df)
        assert schema.read(MEMBERS.name).columns == MEMBERS.columns
        assert_same_rows(
            schema.read(MEMBERS.name).select("lifetime_spend", "total_visits"),
            [(125.0, 5)],
        )


def test_merge_ignores_stale_updates_and_rewrites_only_affected_partitions(
    spark, schema, monkeypatch
):
    june_row = (7, date(2025, 6, 1), None, 1.0, None, None)
    schema.replace(
        SALES.name,
        make_dataframe(spark, SALES, [(7, MAY, None, 1.0), june_row]),
        SALES.partition_by,
    )
    original_files = set(schema.read(SALES.name).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Schema, "_write_into", None)
        merge_uploads(
            schema, make_upload_df(spark, ["7,2025-05,,200,,"], day=2), SALES_LAYOUT
        )
    merge_uploads(
        schema,
        make_upload_df(spark, ["7,2025-05,,100,,", "8,2025-05,,5,,"], day=1),
        SALES_LAYOUT,
    )

    merged_df = schema.read(SALES.name)
    assert_same_rows(
        merged_df,
        [(7, MAY, None, 200.0, None, None), (8, MAY, None, 5.0, None, None), june_row],
    )
    assert [
        file.split("/")[-2] for file in original_files & set(merged_df.inputFiles())
    ] == ["month=2025-06-01"]


def test_csv_folder_load_maps_columns_by_header(spark, schema, tmp_path):
    header = ",".join(SALES.columns)
    files = {
        "long 50%+.csv": header
        + "\r\n7,2025-05,Bakery,1.5,2,3" * 400
        + "\r7,May,,,,\n\n",
        "sub/other.txt": '\ufeffunits_sold,"month",store_id,category,revenue,transaction_count\n3,2025-06,8,"a,b",,2',
        "wrong.csv": header.replace("revenue", "month") + "\n7,2025-05,Bakery,1.5,2,3",
        "header.csv": header,
        "empty.csv": "",
    }
    (tmp_path / "sub").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    main(["load-csv", "--schema", schema.name, "--sales", str(tmp_path)], spark)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        summary_df = load_csv_folders(schema, {"sales": str(tmp_path)})
    expected_stats = [
        (402, 400, 1, 1, 600.0, MAY),
        (1, 1, 0, 0, None, date(2025, 6, 1)),
        (1, 0, 1, 0, None, None),
    ]
    expected_stats += [(0, 0, 0, 0, None, None)] * 2
    assert_same_rows(
        summary_df,
        [
            ("sales", f"file:{tmp_path}/{name}", *row)
            for name, row in zip(files, expected_stats)
        ],
    )
    expected_loaded = [(7, MAY, "Bakery", 1.5, 2, 3)] * 400 + [
        (8, date(2025, 6, 1), "a,b", None, 2, 3)
    ]
    assert_same_rows(schema.read(SALES.name), expected_loaded)
    expected_rejected = [
        (402, "7,May,,,,", "bad_value"),
        (403, "", "malformed"),
        (2, "7,2025-05,Bakery,1.5,2,3", "malformed"),
    ]
    assert_same_rows(
        schema.read(file_quarantine_table_name("sales")).drop("path"), expected_rejected
    )


@pytest.mark.parametrize(
    ("in_use", "issued"),
    [
        ("guest", "M-0100000"),
        ("M-5", "M-0000006"),
        ("M-9999999", "M-10000000"),
        ("M-" + "9" * 18, "M-1" + "0" * 18),
    ],
)
def test_new_member_ids_increment_from_max_existing_id(spark, in_use, issued):
    upload_df = make_upload_df(spark, ['""' + "," * 23, f'"{in_use}"' + "," * 23])
    assert new_member_ids(upload_df, MEMBERS.empty(spark)).select(
        F.collect_list("customer_id")
    ).first()[0] == [issued]

"""Check that files round-trip without data loss. File names and contents are synthetic."""

import base64
from datetime import date
from random import Random

import pytest

from tests.support import assert_same_rows, make_dataframe
from tillstone.operators.reports.files import encode_image_folder
from tillstone.plans import base_tables
from tillstone.session import ConcurrentJobsError
from tillstone.sources.files import read_csv, write_csv, write_text_files
from tillstone.sources.folders import Folder
from tillstone.sources.tables import MEMBERS, SALES


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(5)
    tokens = [
        '"',
        '""',
        ",",
        " ",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "📦",
        "a",
        "null",
        "\\N",
    ]

    def generate_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(5)))] * 6]
        )

    rows = [[generate_text() for _ in range(5)] for _ in range(4_000)]
    rows += [
        MEMBERS.columns[:5],
        [],
        [
            "x" * 200_000,
            *[""] * 4,
            -(2**63),
            "",
            date(1500, 2, 28),
            0.1 + 0.2,
            0,
            1e-300,
        ],
    ]
    members = make_dataframe(spark, MEMBERS, rows)
    write_csv(members, str(tmp_path / "members"))
    assert_same_rows(read_csv(spark, str(tmp_path / "members"), MEMBERS.ddl), members)


def test_export_overwrites_previous_output_and_preserves_duplicates(
    spark, schema, awkward_folder, tmp_path
):
    schema.starting_from(awkward_folder, SALES, MEMBERS)
    for _ in range(2):
        exported = base_tables.export_base_tables(schema, str(tmp_path))
    assert_same_rows(exported[SALES.name], SALES.read(spark, awkward_folder))


def test_export_raises_on_missing_rows(schema, awkward_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        base_tables, "write_csv", lambda df, path: write_csv(df.distinct(), path)
    )
    with pytest.raises(ConcurrentJobsError) as exc_info:
        base_tables.export_base_tables(
            schema.starting_from(awkward_folder, SALES, MEMBERS), str(tmp_path)
        )
    assert list(exc_info.value.failures) == [SALES.name]
    assert isinstance(
        exc_info.value.failures[SALES.name], base_tables.ExportMismatchError
    )


def test_encodes_image_folder_as_base64(spark, tmp_path):
    images = {"a.png": bytes(range(256)), "sub/café 50%+.png": b"1", "empty.png": b""}
    (tmp_path / "sub").mkdir()
    for name, content in {**images, "notes.txt": b"2", "B.PNG": b"3"}.items():
        (tmp_path / name).write_bytes(content)
    # Modifying a file outside the Hadoop API invalidates its checksum, making it unreadable.
    Folder(spark, str(tmp_path)).write_text("damaged.png", "whole")
    (tmp_path / "damaged.png").write_text("other")

    expected = [
        (name, True, base64.b64encode(data).decode()) for name, data in images.items()
    ]
    assert_same_rows(
        encode_image_folder(spark, str(tmp_path)),
        [
            (f"file:{tmp_path}/{name}", *rest)
            for name, *rest in [*expected, ("damaged.png", False, None)]
        ],
    )


def test_write_text_files_uses_given_file_names(spark, tmp_path):
    df = spark.sql("VALUES ('1.html', 'é'), ('2.html', '') AS t(name, text)")
    assert write_text_files(df, Folder(spark, str(tmp_path / "my pages"))) == 2
    assert {
        file.name: file.read_text() for file in (tmp_path / "my pages").iterdir()
    } == {"1.html": "é", "2.html": ""}

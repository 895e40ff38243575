"""Output tables are updated atomically."""

import time

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows
from tillstone.sources.catalog import Schema
from tillstone.sources.folders import LOCK_FOLDER, Folder, FolderLockedError


def test_table_can_be_replaced_from_itself_with_new_columns(spark, schema):
    spark.range(3).write.saveAsTable(f"{schema.name}.numbers")
    for name in ("a", "b", "c"):
        schema.replace(
            "numbers",
            schema.read("numbers").toDF("old").selectExpr(f"old + 1 AS {name}"),
        )
    catalog_df = spark.table(f"{schema.name}.numbers")
    assert catalog_df.columns == ["c"]
    assert_same_rows(catalog_df, [(3,), (4,), (5,)])


def test_catalog_reads_reflect_every_write(spark, schema):
    for size in (1, 2, 3):
        schema.replace("numbers", spark.range(size))
        assert spark.table(f"{schema.name}.numbers").count() == size
        schema.append("numbers", spark.range(10))
        assert spark.table(f"{schema.name}.numbers").count() == size + 10


def test_readers_see_old_table_until_new_partitions_are_registered(
    spark, schema, monkeypatch
):
    old_df, new_df = (
        spark.range(size).selectExpr("id", "id % 2 AS part") for size in (3, 5)
    )
    schema.replace("numbers", old_df, partition_by="part")
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(type(spark.catalog), "recoverPartitions", None)
        schema.replace("numbers", new_df, partition_by="part")
    assert schema.tables() == ["numbers"]
    assert_same_rows(spark.table(f"{schema.name}.numbers"), old_df)

    Schema(spark, schema.name)
    assert_same_rows(spark.table(f"{schema.name}.numbers"), new_df)
    assert [
        table.name
        for table in spark.catalog.listTables(schema.name)
        if not table.isTemporary
    ] == ["numbers"]


def test_failed_write_preserves_existing_table(spark, schema):
    schema.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        schema.replace(
            "numbers",
            spark.range(9).selectExpr("IF(id = 5, raise_error('bad row'), id) AS id"),
        )
    assert_same_rows(schema.read("numbers"), [(0,), (1,)])


def test_tables_are_recovered_without_catalog_metadata(spark, tmp_path):
    location = str(tmp_path / "it's here")
    Schema(spark, "first_session", location).replace(
        "numbers", spark.range(2), properties={"load": 4}
    )
    reopened = Schema(spark, "second_session", location)
    assert spark.table("second_session.numbers").count() == 2
    reopened.append("numbers", spark.range(2, 3))
    assert (reopened.tables(), reopened.properties("numbers")) == (
        ["numbers"],
        {"load": 4},
    )
    assert_same_rows(spark.table("second_session.numbers"), [(0,), (1,), (2,)])


def test_append_batch_is_idempotent(spark, schema):
    for batch_id in (0, 0, 1, 1):
        schema.append_batch("events", spark.range(2), batch_id)
        assert spark.table(f"{schema.name}.events").count() == 2 * (batch_id + 1)
    assert_same_rows(
        spark.table(f"{schema.name}.events"), [(0, 0), (1, 0), (0, 1), (1, 1)]
    )


def test_staged_partitions_are_committed_after_interrupted_write(
    spark, schema, monkeypatch
):
    schema.replace(
        "numbers", spark.range(3).selectExpr("id AS part", "id"), partition_by="part"
    )
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(Schema, "_write_into", None)
        schema.replace_partitions(
            "numbers", lambda df: df.filter("part = 0").selectExpr("part", "10 AS id")
        )
    schema.replace_partitions(
        "numbers", lambda df: df.filter("part = 1").selectExpr("part", "11 AS id")
    )
    assert_same_rows(schema.read("numbers"), [(0, 10), (1, 11), (2, 2)])


def test_lock_lease_is_renewed_while_held_and_released_on_exit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with folder.locked(lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(FolderLockedError), folder.locked(lease_seconds=2):
            pass
    with folder.locked():
        pass


def test_stale_lock_expires(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text(f"{LOCK_FOLDER}/000000")
    with pytest.raises(FolderLockedError), folder.locked():
        pass
    time.sleep(0.6)
    with folder.locked(lease_seconds=0.5):
        pass


def test_scratch_schema_is_not_registered_in_catalog(spark):
    scratch = Schema.scratch(spark, "test")
    scratch.replace("numbers", spark.range(2))
    assert (scratch.tables(), scratch.read("numbers").count()) == (["numbers"], 2)
    assert not spark.catalog.databaseExists(scratch.name)

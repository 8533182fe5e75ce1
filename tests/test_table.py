from pathlib import Path
from shutil import copytree

import pytest

from tests.support import values
from tillbook.sources.folder import Folder
from tillbook.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        Folder(spark, str(tmp_path / "numbers")),
        partition_by="IF(id % 2 = 0, 'even', 'odd')",
    )


def test_read_raises_on_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(spark.range(0))
    assert table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_self_overwrite_keeps_previous_snapshot_readable(spark, table):
    original_df = table.overwrite(spark.range(3)).read()
    table.overwrite(original_df.selectExpr("id + 10 AS id"))
    assert values(table.read(), "id") == [10, 11, 12]
    assert values(original_df, "id") == [0, 1, 2]


def test_failed_or_unpublished_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(3))
    table.stage(spark.range(100))
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('disk on fire'), id) AS id"
            )
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_put_replaces_only_previous_write_with_same_key(spark, table):
    table.put("first", spark.range(2))
    table.put("second", spark.range(10, 14))
    table.put("second", spark.range(20, 21))
    assert values(table.read(), "id") == [0, 1, 20]


def test_metadata_persists_until_overwritten(spark, table):
    table.overwrite(spark.range(1), batch_id=1, owner="sales")
    table.publish(table.contents(), batch_id=2)
    assert table.contents().notes == {"batch_id": 2, "owner": "sales"}


def test_superseded_paths_contain_exactly_the_unreferenced_files(spark, table):
    table.overwrite(spark.range(2))
    table.overwrite(spark.range(4))
    table.publish(table.contents().without(["odd"]) + table.stage(spark.range(7, 8)))

    superseded_files = {
        file
        for path in table.superseded_paths()
        for file in Path(path).rglob("*.parquet")
    }
    active_files = {
        Path(uri.removeprefix("file:")) for uri in table.read().inputFiles()
    }
    assert (
        superseded_files
        == set(Path(table.folder.path).rglob("*.parquet")) - active_files
    )
    assert values(table.read(), "id") == [0, 2, 7]


def test_copy_of_active_files_preserves_row_deletions(spark, table, tmp_path):
    table.overwrite(spark.range(2))
    contents = table.overwrite(spark.range(6))
    table.publish(
        table.stage_removal(
            contents, contents.read_with_places().filter("id IN (1, 5)")
        ).rest
    )

    superseded = set(table.superseded_paths())
    copy_dir = tmp_path / "write-a copy"
    copytree(
        table.folder.path,
        copy_dir,
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in superseded
        ],
    )
    assert values(Table(Folder(spark, str(copy_dir))).read(), "id") == [0, 2, 3, 4]

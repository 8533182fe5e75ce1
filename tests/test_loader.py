import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import to_multiset, day, settings_of, values
from tillbook.ingest.loader import RawLoader
from tillbook.model import DEPARTMENTS
from tillbook.session import create_local_df
from tillbook.sources.archive import ARCHIVE_SCHEMA, CHUNK_MARKER, restore_files
from tillbook.sources.folder import Folder
from tillbook.sources.table import Table
from tillbook.streaming.files import load_new_files


@pytest.fixture
def loader(warehouse):
    return RawLoader(warehouse, DEPARTMENTS)


@pytest.fixture
def land(spark, tmp_path):
    def write_files(contents_by_name):
        (tmp_path / "landing").mkdir(exist_ok=True)
        for name, text in contents_by_name.items():
            (tmp_path / "landing" / name).write_text(text)
        return Folder(spark, str(tmp_path / "landing"))

    return write_files


def test_loads_listed_files_once_and_quarantines_malformed_lines(loader, land):
    folder = land(
        {
            "a [1]+%.csv": "id,name\n1,Toys\nx,Bad\n",
            "empty.csv": "",
            "b.csv": "\n2,Pets",
            "c.csv": "\n3,",
        }
    )
    first_result = loader.load(folder, ["a [1]+%.csv", "empty.csv"], day(1))
    second_result = loader.load(
        folder, ["a [1]+%.csv", "empty.csv", "b.csv", "b.csv"], day(2)
    )

    assert to_multiset(first_result) == Counter(
        [("a [1]+%.csv", "LOADED", 1, 1), ("empty.csv", "LOADED", 0, 0)]
    )
    assert to_multiset(second_result, "load_status", "rows_loaded") == {
        ("SKIPPED", 0): 2,
        ("LOADED", 1): 1,
    }
    assert to_multiset(loader.table.read()) == Counter(
        [(1, "Toys", "a [1]+%.csv", day(1)), (2, "Pets", "b.csv", day(2))]
    )
    assert to_multiset(loader.quarantine.read(), "line_text", "column_name") == Counter(
        [("x,Bad", "department_id")]
    )
    loader.check_row_count()


def test_load_raises_on_missing_file(loader, land):
    with pytest.raises(FileNotFoundError, match="b.csv"):
        loader.load(land({"a.csv": "\n1,Toys"}), ["a.csv", "b.csv"], day(1))
    assert not loader.table.exists()


def test_skips_only_header_regardless_of_file_partitioning(spark, loader, land):
    line_counts = {"long.csv": 900, "a.csv": 2, "b.csv": 1, "c.csv": 8, "d.csv": 3}
    folder = land(
        {
            name: "".join(f"{i},{name}\n" for i in range(count))
            for name, count in line_counts.items()
        }
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings_of(spark, small_partition_conf):
        loader.load(folder, line_counts, day(1))
    expected = Counter(
        (i, name) for name, count in line_counts.items() for i in range(1, count)
    )
    assert (
        to_multiset(loader.table.read(), "department_id", "department_name") == expected
    )


def test_load_can_be_retried_after_failed_publish(loader, land, monkeypatch):
    folder = land({"a.csv": "\n1,Toys", "b.csv": "\n2,Pets\nx,Bad"})
    loader.load(folder, ["a.csv"], day(1))
    original_publish = Table.publish

    def failing_publish(table, contents, **metadata):
        if table == loader.table:
            raise ConnectionError
        original_publish(table, contents, **metadata)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", failing_publish)
        loader.load(folder, ["b.csv"], day(2))

    assert to_multiset(loader.load(folder, ["b.csv"], day(2))) == Counter(
        [("b.csv", "LOADED", 1, 1)]
    )
    assert values(loader.table.read(), "department_id") == [1, 2]
    assert loader.quarantine.read().count() == 1


def test_large_archived_file_is_restored_in_chunks_and_loaded_as_one_file(
    spark, warehouse
):
    loader = RawLoader(warehouse, DEPARTMENTS, volume_mark=CHUNK_MARKER)
    lines = [f"{line_number},Aisle" for line_number in range(1, 26)]
    archive_rows = [
        ("d.csv", line_number, "departments", line, day(1))
        for line_number, line in enumerate(lines, start=1)
    ]
    random.Random(1).shuffle(archive_rows)
    landing = restore_files(
        create_local_df(spark, archive_rows, ARCHIVE_SCHEMA), lines_per_volume=10
    )

    folder = landing.folder(DEPARTMENTS)
    assert folder.names() == ["d.csv", "d.csv.continued-00001", "d.csv.continued-00002"]
    assert (
        "".join(
            Path(folder.path_of(name)).read_text() for name in folder.names()
        ).splitlines()
        == lines
    )
    assert to_multiset(loader.load(folder, ["d.csv"], day(1))) == Counter(
        [("d.csv", "LOADED", 24, 0)]
    )
    assert values(loader.table.read(), "department_id") == list(range(2, 26))


def test_file_stream_loads_late_file_regardless_of_age(loader, land, warehouse):
    folder = land({"new.csv": "\n1,Toys"})
    load_new_files(loader, folder, warehouse.root / "progress")
    land({"old.csv": "\n2,Pets"})
    os.utime(folder.path_of("old.csv"), (0, day(1).timestamp() - 10**8))
    for _ in range(2):
        load_new_files(loader, folder, warehouse.root / "progress")
    assert values(loader.table.read(), "department_id") == [1, 2]


def test_chunk_like_file_names_load_as_regular_files(loader, land, warehouse):
    folder = land(
        {"x.continued-1.csv": "id,name\n1,Toys", "x.continued-2.csv": "id,name\n2,Pets"}
    )
    assert to_multiset(loader.load(folder, ["x.continued-1.csv"], day(1))) == {
        ("x.continued-1.csv", "LOADED", 1, 0): 1
    }
    load_new_files(loader, folder, warehouse.root / "progress")
    assert to_multiset(loader.loaded_files(), "rows_loaded", "rows_rejected") == {
        (1, 0): 2
    }


def test_file_streams_load_same_file_name_from_different_folders(
    spark, loader, warehouse, tmp_path
):
    for shop_id in (1, 2):
        (tmp_path / f"shop{shop_id}").mkdir()
        (tmp_path / f"shop{shop_id}" / "export.csv").write_text(
            f"id,name\n{shop_id},Toys"
        )
        load_new_files(
            loader,
            Folder(spark, str(tmp_path / f"shop{shop_id}")),
            warehouse.root / f"progress{shop_id}",
        )
    assert values(loader.table.read(), "department_id") == [1, 2]
    loader.check_row_count()


def test_file_loads_once_across_batch_loads_streams_and_checkpoints(
    loader, land, warehouse
):
    folder = land({"a.csv": "\n1,Toys", "b.csv": "\n2,Pets"})
    loader.load(Folder(folder.spark, f"file:{folder.path}/"), ["a.csv"], day(1))
    load_new_files(loader, folder, warehouse.root / "progress")
    land({"c.csv": "\n3,Books"})
    load_new_files(loader, folder, warehouse.root / "new-progress")
    assert to_multiset(
        loader.load(folder, ["b.csv", "c.csv"], day(2)), "load_status"
    ) == {("SKIPPED",): 2}
    assert values(loader.table.read(), "department_id") == [1, 2, 3]


def test_file_stream_loads_batch_once_after_post_write_failure(
    loader, land, warehouse, monkeypatch
):
    folder = land({"a.csv": "\n1,Toys"})
    original_append = RawLoader.append

    def append_then_fail(*args):
        original_append(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RawLoader, "append", append_then_fail)
        load_new_files(loader, folder, warehouse.root / "progress")
    load_new_files(loader, folder, warehouse.root / "progress")
    assert values(loader.table.read(), "department_id") == [1]

"""Tests for versioned tables: upserts, time travel, compaction, crash recovery and concurrent jobs."""

from datetime import date, timedelta
from functools import partial
from random import Random
from threading import Barrier

import pytest

from tests.compare import collect_tuples
from tickstrata.session import run_concurrently, create_small_dataframe
from tickstrata.sources.files import Folder
from tickstrata.tables.table import Table

SCHEMA = "id long, value string, day date, clock long"
MONDAY, TUESDAY, WEDNESDAY = (date(2031, 2, 3) + timedelta(days) for days in range(3))
LARGE_ID_GAP = 1 << 20


@pytest.fixture
def rows(spark):
    return lambda *values, columns=SCHEMA: create_small_dataframe(
        spark, values, columns
    )


def scanned_partitions(df) -> set[str]:
    return {
        path.split("day=")[1].split("/")[0]
        for path in df.inputFiles()
        if "day=" in path
    }


def test_replace_overwrites_schema(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "a", MONDAY, 1)))
    table.replace(rows(("text",), columns="id string"))
    assert (table.read().dtypes, collect_tuples(table.read())) == (
        [("id", "string")],
        [("text",)],
    )


def test_exactly_one_concurrent_writer_publishes_each_file(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/a folder")
    barrier = Barrier(4)

    def try_publish(name: str, writer: str) -> str | None:
        barrier.wait(60)
        try:
            folder.publish_text(name, writer)
        except FileExistsError:
            return None
        return writer

    for name in map(str, range(100)):
        results = run_concurrently(
            spark, *(partial(try_publish, name, writer) for writer in "abcd")
        )
        assert [result for result in results if result] == [folder.read_text(name)]
    assert folder.publishes_exclusively and folder.count("*") == 100

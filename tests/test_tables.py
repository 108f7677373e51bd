"""Tests for idempotent and atomic table writes, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chaindesk.sources.folders import Folder
from chaindesk.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from chaindesk.sources.tables import AppendTable, KeyedTable, Period
from tests.support.rows import at, frame, collect_tuples

NOTES_SCHEMA = {"id": "bigint", "at": "timestamp_ntz", "text": "string"}
DAY = 86_400


def notes(spark, *rows):
    return frame(
        spark,
        NOTES_SCHEMA,
        [
            {"id": key, "at": None if s is None else at(s), "text": text}
            for key, s, text in rows
        ],
    )


def collect_text_by_id(df):
    return dict(collect_tuples(df, "id", "text"))


@pytest.fixture
def appended(spark, tmp_path):
    return AppendTable(
        Folder(spark, str(tmp_path / "notes")), NOTES_SCHEMA, ["id"], dated_by="at"
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        Folder(spark, str(tmp_path / "notes")), NOTES_SCHEMA, ["id"], dated_by="at"
    )


def test_unwritten_table_is_empty_with_declared_schema(appended, keyed):
    for table in (appended, keyed):
        assert table.read().isEmpty()
        assert dict(table.read().dtypes) == NOTES_SCHEMA


def test_insert_new_skips_existing_keys(spark, appended):
    appended.insert_new(notes(spark, (1, 0, "first"), (2, None, "undated")))
    second_batch = notes(
        spark, (1, 0, "changed"), (2, None, "changed"), (3, DAY, "new")
    )
    appended.insert_new(second_batch, Period.of(second_batch, "at"))
    assert collect_tuples(appended.read(), "id", "text") == [
        (1, "first"),
        (2, "undated"),
        (3, "new"),
    ]
    assert Path(appended.folder.path, "trade_date=2025-03-04").is_dir()


def test_period_read_prunes_date_partitions(spark, appended):
    appended.insert_new(
        notes(spark, (1, 0, "early"), (2, 60, "wanted"), (3, DAY, "next day"))
    )
    # This deliberately corrupt file fails the read unless its partition is pruned.
    Path(appended.folder.path, "trade_date=2025-03-04", "broken.parquet").write_text(
        "not Parquet"
    )
    assert collect_text_by_id(appended.read(Period((at(30), at(90))))) == {2: "wanted"}


def test_period_includes_late_record_timestamp_but_not_intervening_days(
    spark, appended
):
    appended.insert_new(
        notes(
            spark,
            (1, 0, "late"),
            (2, 60, "unwanted"),
            (3, DAY, "between"),
            (4, 2 * DAY, "now"),
        )
    )
    # This deliberately corrupt file fails the read unless its partition is pruned.
    Path(appended.folder.path, "trade_date=2025-03-04", "broken.parquet").write_text(
        "not Parquet"
    )
    period = Period.of(notes(spark, (1, 0, ""), (4, 2 * DAY, ""), (5, None, "")), "at")
    assert collect_text_by_id(appended.read(period)) == {1: "late", 4: "now"}


def test_period_merges_overlapping_then_closest_intervals(monkeypatch):
    intervals = [
        (at(start), at(end))
        for start, end in ((50, 60), (0, 10), (2, 3), (10, 20), (23, 24))
    ]
    assert Period(*intervals).stretches == [
        (at(0), at(20)),
        (at(23), at(24)),
        (at(50), at(60)),
    ]
    monkeypatch.setattr(Period, "MAX_STRETCHES", 2)
    assert Period(*intervals).stretches == [(at(0), at(24)), (at(50), at(60))]


def test_merge_upserts_and_deletes(spark, keyed):
    keyed.merge(notes(spark, (1, 0, "kept"), (2, 0, "old"), (3, 0, "old")))
    keyed.merge(
        notes(spark, (2, DAY, "moved"), (3, 0, "gone"), (4, 0, "new")),
        deleted=F.col("text") == "gone",
    )
    assert collect_text_by_id(keyed.read()) == {1: "kept", 2: "moved", 4: "new"}
    assert collect_text_by_id(keyed.read(Period((at(0), at(1))))) == {
        1: "kept",
        4: "new",
    }
    assert collect_text_by_id(keyed.read(before=1)) == {1: "kept", 2: "old", 3: "old"}


def test_merge_is_idempotent_per_revision(spark, keyed):
    keyed.merge(notes(spark, (1, 0, "first try")), revision=4)
    keyed.merge(notes(spark, (1, 0, "second try")), revision=4)
    assert collect_text_by_id(keyed.read()) == {1: "first try"}


def test_failed_write_preserves_previous_revision(spark, keyed):
    keyed.merge(notes(spark, (1, 0, "safe")))
    failing_df = (
        notes(spark, (1, 0, "lost"))
        .repartition(1)
        .withColumn("text", F.raise_error("text").cast("string"))
    )
    with pytest.raises(PySparkException):
        keyed.replace(failing_df)
    assert collect_text_by_id(keyed.read()) == {1: "safe"}


def test_write_without_commit_marker_is_ignored(spark, keyed, monkeypatch):
    keyed.merge(notes(spark, (1, 0, "safe")))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "touch", lambda folder, name: None)
        keyed.merge(notes(spark, (1, 0, "unmarked")))
    keyed.merge(notes(spark, (2, 0, "later")))
    assert collect_text_by_id(keyed.read()) == {1: "safe", 2: "later"}


def test_change_sets_over_limit_are_compacted_into_full_revision(
    spark, keyed, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)
    for index in range(4):
        keyed.merge(notes(spark, (index, 0, "own"), (9, 0, f"shared {index}")))
    assert collect_text_by_id(keyed.read()) == {
        0: "own",
        1: "own",
        2: "own",
        3: "own",
        9: "shared 3",
    }
    assert all("3-full-" in path for path in keyed.read().inputFiles())


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    def materialize_to_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    existing_file = materialize_to_file(spark.range(1))
    with short_lived_scratch():
        scoped_file = materialize_to_file(spark.range(1))
        assert scoped_file.exists()
    assert existing_file.exists()
    assert not scoped_file.parent.exists()


def make_stub_session(master, settings):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_scratch_folder_is_under_shared_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert create_scratch_folder(session).path.startswith("hdfs:///shared/chaindesk-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(make_stub_session(master, {}))

import random

import pyarrow as pa
import pytest
from pitchledger.sources import files
from pitchledger.sources.scratch import materialize
from pitchledger.sources.snapshots import Snapshot


def table(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(["id", "part", "value"])
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def read_sorted_rows(snapshot, table_name="numbers"):
    return sorted(map(tuple, snapshot.read(table_name).collect()))


def test_publish_is_atomic_and_retains_old_versions(spark, tmp_path):
    first = (
        Snapshot.open(spark, str(tmp_path))
        .replace("numbers", table(spark, [(1, 1, 1)]))
        .publish()
    )
    draft = (
        first.replace("numbers", table(spark, [(2, 2, 2)]))
        .replace("others", table(spark, []))
        .note(step="two")
    )
    assert read_sorted_rows(Snapshot.open(spark, str(tmp_path))) == [(1, 1, 1)]
    with pytest.raises(LookupError, match="others"):
        Snapshot.open(spark, str(tmp_path)).read("others")
    draft.publish()
    latest = Snapshot.open(spark, str(tmp_path))
    assert (
        read_sorted_rows(latest),
        read_sorted_rows(latest, "others"),
        latest.notes,
    ) == ([(2, 2, 2)], [], {"step": "two"})
    assert read_sorted_rows(Snapshot.open(spark, str(tmp_path), first.version)) == [
        (1, 1, 1)
    ]


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    snapshot = Snapshot.open(spark, str(tmp_path))
    snapshot.note(writer="fast").publish()
    with pytest.raises(files.ConcurrentPublishError):
        snapshot.note(writer="slow").publish()
    assert Snapshot.open(spark, str(tmp_path)).notes == {"writer": "fast"}


def test_latest_version_tracks_each_publish(spark, tmp_path):
    for version in range(20):
        assert files.latest_version(spark, str(tmp_path)) == version
        files.publish_version(spark, str(tmp_path), version + 1, {})


def test_small_updates_do_not_rewrite_large_table(spark, tmp_path):
    df = table(spark, [(i, 0, 0) for i in range(5000)])
    snapshot = Snapshot.open(spark, str(tmp_path)).replace("numbers", df, key=["id"])
    (base_dir,) = snapshot.tables["numbers"].folders
    for i in range(6):
        snapshot = snapshot.append(
            "numbers", table(spark, [(i, 0, 1)]), table(spark, [(4999 - i, 0, 0)])
        ).publish()
    first_dir, *delta_dirs = snapshot.tables["numbers"].folders
    assert first_dir == base_dir and spark.read.parquet(*delta_dirs).count() == 12
    assert read_sorted_rows(snapshot) == [(i, 0, int(i < 6)) for i in range(4994)]


def test_replace_partition_does_not_rewrite_other_partitions(spark, tmp_path):
    rows = table(spark, [(1, 0, 0), (2, -1, 0), (3, None, 0)])
    first = (
        Snapshot.open(spark, str(tmp_path))
        .declare("numbers", rows.schema, ["part"])
        .replace("numbers", rows)
    )
    latest = first
    for part, rows in [(0, [(4, 0, 1)]), (7, [(5, 7, 1)]), (0, [(6, 0, 2)]), (-1, [])]:
        latest = Snapshot.open(
            spark,
            latest.replace_partition("numbers", part, table(spark, rows))
            .publish()
            .location,
        )
    assert read_sorted_rows(latest) == [(3, None, 0), (5, 7, 1), (6, 0, 2)]
    assert latest.tables["numbers"].folders == first.tables["numbers"].folders


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )

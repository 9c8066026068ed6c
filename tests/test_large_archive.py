"""Tests for loading an archive with too many small files for a single micro-batch."""

from lateline.sources import archive


def test_small_files_are_read_exactly_once_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "_BATCH_FILES_PER_CORE", 10)
    archive_dir = tmp_path / "archive"
    batch_size = 10 * spark.sparkContext.defaultParallelism
    archive_dir.mkdir()
    for snapshot_id in range(2 * batch_size + 1):
        # Placeholder content, not a valid feed.
        (archive_dir / f"{snapshot_id}_20260504T080000.pb").write_bytes(b"x")
    writer = (
        archive.SnapshotArchive(str(archive_dir))
        .stream(spark)
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(
        str(tmp_path / "read"), "parquet", checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [
        batch_size,
        batch_size,
        1,
    ]
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 3
    )
    output_rows = spark.read.parquet(str(tmp_path / "read")).collect()
    assert sorted(row.snapshot_id for row in output_rows) == list(
        range(2 * batch_size + 1)
    )

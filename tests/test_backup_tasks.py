"""Tests for the Spark task count of a backup with many small ranges."""

from portalyard.jobs.range_backup import read_backup, repair_backup
from tests.comparing import assert_rows


def test_backup_does_not_launch_one_write_or_listing_task_per_range(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    location = str(tmp_path)
    n_ranges = 40 + 4 * sc.defaultParallelism
    sc.setLocalProperty("spark.jobGroup.id", location)
    store = repair_backup(spark.range(n_ranges), ["id"], location, keys_per_range=1)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(store.properties["ranges"]) == n_ranges
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(location)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < n_ranges
    )
    assert_rows(read_backup(spark, location), zip(range(n_ranges)))

"""The shared work folder comes from the session's checkpoint setting."""

from marquee.session import checkpoint_folder, configure, work_folder


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_folder(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_folder(spark, "job"), work_folder(spark, "job")
    assert first.startswith(root + "/marquee/job-") and first != second
    assert spark.sparkContext.getCheckpointDir()


def test_configure_turns_on_adaptive_execution(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"

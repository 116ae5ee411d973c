"""Where jobs put their tables and checkpoints."""

from shoplytics.session import checkpoint_root, run_dir


def test_checkpoint_folder_is_shared_and_runs_are_fresh(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
    df = spark.range(5).checkpoint()
    assert df.count() == 5

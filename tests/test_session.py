from types import SimpleNamespace

import pytest

from starsift import session


def _make_fake_session(master: str, configured_dir: str | None = None):
    """Build a fake SparkSession, since a real session's checkpoint directory is fixed at startup."""
    checkpoint_dirs: list[str] = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_DIR: configured_dir}
    )


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir():
    spark = _make_fake_session("yarn", "hdfs:///shared/")
    first, second = (session.scratch_folder(spark, "corpus") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/starsift/corpus-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_checkpoint_dir(_make_fake_session(master))


def test_local_session_reuses_checkpoint_dir():
    spark = _make_fake_session("local[2]")
    assert session.get_checkpoint_dir(spark) == session.get_checkpoint_dir(spark)


def test_context_managers_unpersist_and_restore_config_on_error(spark):
    key = "spark.sql.shuffle.partitions"
    df = spark.range(3)
    with pytest.raises(InterruptedError), session.cached(df), session.settings(
        spark, {key: "3"}
    ):
        assert df.is_cached and spark.conf.get(key) == "3"
        raise InterruptedError
    assert not df.is_cached and spark.conf.get(key) == "8"

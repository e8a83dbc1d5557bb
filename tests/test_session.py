"""The shared work folder: taken from the session, never invented when configured."""

from firmlens.session import DEFAULT_CONF, checkpoint_root, cut_lineage, work_dir


def test_checkpoint_root_is_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    cut = cut_lineage(df)
    assert sorted(r.v for r in cut.collect()) == list(range(0, 20, 2))


def test_session_defaults_keep_the_ui_off():
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"

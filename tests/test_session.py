"""Session settings and the shared working folder."""

from __future__ import annotations

from bazaar.session import REQUIRED_CONF, checkpoint_root, configure, work_dir


def test_configure_sets_required_settings(spark):
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "marts"), work_dir(spark, "marts")
    assert first.startswith(f"{root}/bazaar/marts-") and second.startswith(f"{root}/bazaar/marts-")
    assert first != second

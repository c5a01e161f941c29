"""Test locks, shared directories and session settings across concurrent runs and threads."""

import time
from functools import partial
from types import SimpleNamespace

import pytest

from loadbay import folders
from loadbay.locks import exclusive
from loadbay.scratch import scratch_folder, shared_folder
from loadbay.session import run_concurrently, session_settings
from tests.support.files import read_files_recursively, put
from tests.support.rows import april_timestamp


def test_lock_stays_exclusive_when_held_past_lease_duration(spark, tmp_path):
    lock_events = []

    def hold_lock(seconds):
        with exclusive(spark, str(tmp_path), lease_seconds=1):
            lock_events.append("in")
            time.sleep(seconds)
            lock_events.append("out")

    run_concurrently(
        spark, *[partial(hold_lock, seconds) for seconds in (1.5, 0, 0, 0, 1.5)]
    )
    assert lock_events == ["in", "out"] * 5
    assert not read_files_recursively(tmp_path)


def test_stale_lock_is_ignored_and_not_deleted(spark, tmp_path):
    put(tmp_path, "holder-dead/claim", b"", april_timestamp(0))
    with pytest.raises(ZeroDivisionError), exclusive(spark, str(tmp_path)):
        raise ZeroDivisionError
    assert list(read_files_recursively(tmp_path)) == ["holder-dead/claim"]


def test_overlapping_settings_are_restored_when_last_context_exits(spark):
    conf_key = "spark.sql.session.timeZone"
    original_value = spark.conf.get(conf_key)
    first, second = [session_settings(spark, {conf_key: "UTC"}) for _ in range(2)]
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "UTC"
    assert spark.conf.get(conf_key) == original_value


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished


def test_scratch_folder_uses_shared_storage_and_is_deleted_on_exit(spark):
    with scratch_folder(spark, "trial") as path:
        folders.write_text(spark, f"{path}/note", "é")
        assert path.startswith(shared_folder(spark))
        assert folders.read_text(spark, f"{path}/note") == "é"
    assert not folders.exists(spark, path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))

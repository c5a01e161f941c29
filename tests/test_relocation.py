"""Tests for archive and quarantine moves, which must be idempotent and never lose files."""

from pathlib import Path

from pyspark.sql import functions as F
from loadbay.sources.landing import list_landing
from loadbay.sources.objects import object_path
from tests.support.files import put


def create_rejected_files_df(spark, lake):
    return list_landing(spark, lake).withColumn("verdict", F.lit("invalid_schema"))


def test_object_path_prevents_traversal_and_limits_filename_length(tmp_path):
    for key in ("../../x", "raw/../../x", "/x", "raw/" + "x" * 999):
        path = Path(object_path(str(tmp_path), "drop", key)).resolve()
        assert path.is_relative_to(tmp_path / "drop")
        assert len(path.name.encode()) <= 255

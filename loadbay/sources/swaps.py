"""Replace a subset of a folder's data files, leaving the rest untouched.

New files are written to a staging folder and then renamed into place. The replaced files are
backed up in `_replaced` so that a change can be rolled back manually.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from loadbay import folders
from loadbay.locks import exclusive

_INCOMING, _OUTGOING = "incoming", "outgoing.json"


@dataclass(frozen=True)
class DataFolder:
    """The folder `parent/name`, which holds data files directly or in subfolders."""

    spark: SparkSession
    parent: str
    name: str

    @property
    def path(self) -> str:
        """The path that readers load the data files from."""
        return f"{self.parent}/{self.name}"

    @property
    def staging(self) -> str:
        """The path where new files are staged before a swap."""
        return self._beside("_staging")

    @contextmanager
    def steady(self) -> Iterator[str]:
        """Hold the swap lock so the files stay consistent, and yield their current version.

        Any swap left incomplete by a crashed run is finished first.
        """
        with exclusive(self.spark, self._beside("_locks/_swaps")):
            for swap_id in folders.list_subdirs_with_marker(
                self.spark, self.staging, _OUTGOING
            ):
                self._exchange(swap_id)
            version_path = self._beside("_versions")
            has_version = folders.exists(self.spark, version_path)
            yield folders.read_text(self.spark, version_path) if has_version else ""

    def swap(
        self, outgoing: Sequence[str], write_func: Callable[[str], None]
    ) -> list[str]:
        """Replace `outgoing` with the files that `write_func` stages, and return the new paths.

        Paths are relative to this folder. If `write_func` raises, nothing changes.
        """
        staging_dir = folders.ScratchDir(self.spark, self.staging, "swap")
        try:
            write_func(f"{staging_dir.path}/{_INCOMING}")
        except Exception:
            staging_dir.discard()
            raise
        with self.steady():
            folders.write_text(
                self.spark,
                f"{staging_dir.path}/{_OUTGOING}",
                json.dumps(list(outgoing)),
            )
            incoming = self._exchange(staging_dir.name)
        staging_dir.discard()
        return incoming

    def _exchange(self, swap_id: str) -> list[str]:
        """Apply a swap's pending file moves. Safe to retry after a crash."""
        spark = self.spark
        staging_path = f"{self.staging}/{swap_id}"
        backup_path = f"{self._beside('_replaced')}/{swap_id}"
        outgoing = set(
            json.loads(folders.read_text(spark, f"{staging_path}/{_OUTGOING}"))
        )
        outgoing -= set(folders.list_data_files(spark, backup_path))
        incoming = folders.list_data_files(spark, f"{staging_path}/{_INCOMING}")
        folders.touch(spark, self._beside("_versions"), swap_id)
        folders.move_all(spark, outgoing, self.path, backup_path)
        folders.move_all(spark, incoming, f"{staging_path}/{_INCOMING}", self.path)
        folders.rename(spark, f"{staging_path}/{_OUTGOING}", f"{staging_path}/done")
        return incoming

    def _beside(self, subdir: str) -> str:
        return f"{self.parent}/{subdir}/{self.name}"

"""Lease-based distributed locks for applications that share only a file system.

A contender writes a claim marker and then lists the other claims. If none is active, it holds the
lock, because any later contender is guaranteed to see its claim. Otherwise it deletes its claim and
retries. This needs no atomic rename or exclusive create, so it also works on object stores.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loadbay import folders

logger = logging.getLogger(__name__)

# A claim not renewed within this period is assumed to belong to a dead run and is ignored.
LEASE_SECONDS = 120.0

_CLAIM_MARKER = "claim"
_INITIAL_BACKOFF_SECONDS = 0.1


@contextmanager
def exclusive(
    spark: SparkSession, path: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Block until the lock in directory `path` is acquired, and hold it until the context exits."""
    claim_dir = _acquire(spark, path, lease_seconds)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 4):
            try:
                folders.touch(spark, f"{claim_dir.path}/{_CLAIM_MARKER}")
            except Py4JJavaError as error:
                logger.warning(
                    "could not renew %s, and will try again: %s", claim_dir.path, error
                )

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        claim_dir.discard()


def is_unlocked(spark: SparkSession, path: str) -> bool:
    """Return True if no active run holds the lock."""
    claim_dir = _try_to_acquire(spark, path, LEASE_SECONDS)
    if claim_dir:
        claim_dir.discard()
    return claim_dir is not None


def _acquire(
    spark: SparkSession, path: str, lease_seconds: float
) -> folders.ScratchDir:
    start_time = time.monotonic()
    while not (claim_dir := _try_to_acquire(spark, path, lease_seconds)):
        elapsed = min(time.monotonic() - start_time, lease_seconds)
        time.sleep(random.uniform(0, _INITIAL_BACKOFF_SECONDS + elapsed / 8))
    return claim_dir


def _try_to_acquire(
    spark: SparkSession, path: str, lease_seconds: float
) -> folders.ScratchDir | None:
    claim_dir = folders.ScratchDir(spark, path, "holder")
    folders.touch(spark, f"{claim_dir.path}/{_CLAIM_MARKER}")
    claim_mtimes = folders.get_marker_mtimes(spark, path, _CLAIM_MARKER)
    # All timestamps come from the file system, so clock skew between machines does not matter.
    expiry_cutoff = claim_mtimes.pop(claim_dir.name) - lease_seconds
    if all(renewed_at < expiry_cutoff for renewed_at in claim_mtimes.values()):
        return claim_dir
    claim_dir.discard()
    return None

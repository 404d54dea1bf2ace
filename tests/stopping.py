"""Fault injection helpers that simulate a cluster failure during a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from signalcast.storage import files


class SimulatedFailure(RuntimeError):
    pass


@contextmanager
def stop_at_commit(number: int = 1, path_part: str = "/commits/") -> Iterator[None]:
    """Fail the ``number``-th commit whose path contains ``path_part``, leaving its data written but uncommitted."""
    original_publish = files.publish_json
    commit_counter = itertools.count(1)

    def publish_or_fail(spark, path, value) -> None:
        if path_part in path and next(commit_counter) == number:
            raise SimulatedFailure(f"stopped before {path}")
        original_publish(spark, path, value)

    with mock.patch.object(files, "publish_json", publish_or_fail):
        yield

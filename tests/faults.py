"""Fault injection that fails a job after it writes a load but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pointlab.sources import files


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def fail_before_commit(after: int = 0) -> Iterator[None]:
    """Allow the first `after` loads to commit, then fail every subsequent commit."""
    original_create_file = files.create_file
    commit_counter = count()

    def create_or_fail(*args: object) -> None:
        if next(commit_counter) >= after:
            raise Stopped
        original_create_file(*args)

    with mock.patch.object(files, "create_file", create_or_fail):
        yield

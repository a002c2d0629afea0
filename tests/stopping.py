"""Fault injection helpers that simulate a job crashing at a chosen commit."""

from collections.abc import Callable
from itertools import count

import pytest

from churnmill.sources.folders import Folder


class SimulatedCrash(BaseException):
    """An injected crash. Extends ``BaseException`` so that ``except Exception`` handlers cannot run cleanup."""


def run_with_crashes(job: Callable[[], object], commits_per_attempt: int = 1) -> int:
    """Retry ``job`` until it completes, crashing each attempt just before it exceeds ``commits_per_attempt``.

    Returns the number of simulated crashes.
    """
    original_rename = Folder.rename
    for n_crashes in count():
        commit_counter = count()

        def rename_or_crash(folder: Folder, source: str, target: str) -> None:
            if next(commit_counter) >= commits_per_attempt:
                raise SimulatedCrash
            original_rename(folder, source, target)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "rename", rename_or_crash)
            try:
                job()
            except SimulatedCrash:
                assert n_crashes < 50, "The job makes no progress."
            else:
                return n_crashes

"""Fault injection at commit boundaries for crash recovery tests."""

from contextlib import contextmanager
from itertools import count

import pytest

from lexitally.storage.commits import CommitLog


@contextmanager
def stopping_at_commit(number, *, marked=False):
    """Inject a failure at the n-th commit and assert that the block raises it.

    The failure occurs after the data is written. If `marked` is true, the commit marker is
    also written before the failure.
    """
    commit_counter = count(1)
    original_commit = CommitLog.commit

    @contextmanager
    def patched_commit(log, label):
        should_fail = next(commit_counter) == number
        with original_commit(log, label) as pending_commit:
            yield pending_commit
            if should_fail and not marked:
                raise RuntimeError("simulated stop")
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(CommitLog, "commit", patched_commit)
        yield

"""Fault injection for interrupting a job mid-run."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyhouse.sources.store import TableStore


@contextmanager
def stopped_at_commit(
    when: Callable[[TableStore], bool], after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a commit matching ``when`` and assert it is raised."""
    original_commit = TableStore.commit

    def failing_commit(store: TableStore, *args, **kwargs) -> None:
        should_fail = when(store)
        if after or not should_fail:
            original_commit(store, *args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped for the test")

    with patch.object(TableStore, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield

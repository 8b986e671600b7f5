"""Fault injection helpers for testing job recovery."""

import pytest

INJECTED_FAULT_MESSAGE = "a fault made up for the test"


class FailOnceSink:
    """A sink wrapper that raises once, after a load is committed but before the job can checkpoint its progress."""

    def __init__(self, sink, at_load: int) -> None:
        self.sink = sink
        self.writes_left = at_load + 1

    def __getattr__(self, name):
        return getattr(self.sink, name)

    def append(self, *args):
        self.sink.append(*args)
        self._count()

    def upsert(self, *args, **kwargs):
        self.sink.upsert(*args, **kwargs)
        self._count()

    def _count(self):
        self.writes_left -= 1
        if self.writes_left == 0:
            raise ConnectionError(INJECTED_FAULT_MESSAGE)


def run_with_failure_and_recovery(job) -> None:
    """Run the job until the injected failure, rerun it to completion, then run it again with no new input."""
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        job()
    job()
    job()

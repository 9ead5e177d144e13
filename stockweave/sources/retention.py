"""Data retention that limits the growth of a store during long-running jobs."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from stockweave.sources import files
from stockweave.sources.store import Store, folders_written


class RetentionPolicy:
    """Deletes directories written by this run once they have been unreferenced for ``min_age``.

    ``min_age`` should exceed the duration of the slowest read. Directories written by other runs
    are never deleted; use :meth:`Store.unused_folders` to list them.
    """

    def __init__(self, store: Store, min_age: timedelta) -> None:
        self._store = store
        self._min_age = min_age
        self._own: set[str] = set()
        self._unused_since: dict[str, float] = {}

    @contextmanager
    def sweeping(self) -> Iterator[None]:
        """Track the directories the block writes to the store, and delete expired ones on exit."""
        written_paths: list[str] = []
        token = folders_written.set(written_paths)
        try:
            yield
        finally:
            folders_written.reset(token)
            self._own.update(
                path
                for path in written_paths
                if path.startswith(f"{self._store.path}/data/")
            )
            self._sweep()

    def _sweep(self) -> None:
        now = time.monotonic()
        for path in self._own - self._store.snapshot().folders():
            if (
                now - self._unused_since.setdefault(path, now)
                >= self._min_age.total_seconds()
            ):
                fs, hadoop_path = files.resolve_path(self._store.spark, path)
                fs.delete(hadoop_path, True)
                self._own.remove(path)
                del self._unused_since[path]

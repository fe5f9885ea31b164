"""Atomic commits for plain Parquet folders.

Data is written to a new folder and becomes visible only when a versioned JSON commit file references it. A failed
job therefore leaves the previous snapshot readable and exposes no partial output. A single writer is assumed;
a concurrent writer fails on commit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from panelcast.folders import Location

_LOG_DIR = "commits"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a load: its source and its sequence number within that source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _CommitState:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class CommitLog:
    root: Location

    def folders(self) -> list[Location]:
        """Return the folders in the current snapshot, oldest first."""
        return [self.root / name for name in self._state().folders]

    def last_applied(self, source: str) -> int | None:
        return self._state().applied.get(source)

    def has_applied(self, load_id: LoadId) -> bool:
        last_number = self.last_applied(load_id.source)
        return last_number is not None and last_number >= load_id.number

    def worth_merging(self) -> list[Location]:
        """Select folders to compact, starting at the first that is at most twice the size of all newer ones combined.

        Falls back to the newest two. Skipping large old folders keeps write amplification logarithmic.
        """
        folders = self.folders()
        sizes = [folder.signature()[1] for folder in folders]
        start_indices = (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= 2 * sum(sizes[index + 1 :])
        )
        return folders[next(start_indices, -2) :]

    def unused_folders(self) -> list[Location]:
        """Return superseded and uncommitted folders. They are safe to delete only while no job is using the table."""
        active_names = {_LOG_DIR, *self._state().folders}
        return [
            self.root / name
            for name in self.root.children()
            if name not in active_names
        ]

    @contextmanager
    def new_folder(
        self, load_id: LoadId | None = None, replace: bool | Sequence[Location] = ()
    ) -> Iterator[Location]:
        """Yield a new folder and commit it on success, superseding the folders in ``replace`` (all if ``True``)."""
        state = self._state()
        version = state.version + 1
        folder = self.root.unique(f"v{version:010d}")
        yield folder
        retained = (
            []
            if replace is True
            else [
                name
                for name in state.folders
                if self.root / name not in (replace or ())
            ]
        )
        folders = [*retained, folder.path.rpartition("/")[2]]
        applied = {
            **state.applied,
            **({load_id.source: load_id.number} if load_id else {}),
        }
        (self.root / _LOG_DIR / f"{version:010d}.json").commit_json(
            asdict(_CommitState(version, folders, applied))
        )

    def _state(self) -> _CommitState:
        log_files = (self.root / _LOG_DIR).children()
        return (
            _CommitState(**(self.root / _LOG_DIR / log_files[-1]).read_json())
            if log_files
            else _CommitState()
        )

"""Persistent history of a feed's completed loads."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from tallyhouse.ingest import routing
from tallyhouse.schema import TableSpec
from tallyhouse.sources.files import Location
from tallyhouse.sources.store import TableStore

LOAD_HISTORY = TableSpec("load_history", fields=(), key=("load_id",))


@dataclass(frozen=True)
class LoadResult:
    """The outcome and metrics of a single load.

    Attributes:
        routes: row count per route.
        cut_values: number of truncated values.
        folders: store folders containing this load's rows; may be shared with other loads.
        retried: row count per route for the retry, if the load failed and was retried.
    """

    load_id: int
    feed: str
    channel: str
    routes: dict[str, int]
    cut_values: int
    folders: list[str] = field(default_factory=list)
    retried: dict[str, int] | None = None

    @property
    def records(self) -> int:
        return sum(
            count for route, count in self.routes.items() if route != routing.UNREADABLE
        )

    @property
    def outcome(self) -> str:
        if not self.records:
            return "empty"
        return "failed" if routing.CONFLICT in self.routes else "loaded"


class LoadHistory:
    """Load results stored as JSON files and committed atomically with the loaded rows.

    Each commit compacts its results with the most recent files of equal or smaller size, so both
    the file count and write amplification grow only logarithmically.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self._files: dict[str, list[LoadResult]] = {}

    def results(self) -> list[LoadResult]:
        """Return the latest result for each load, ordered by ``load_id``."""
        stored = (
            load
            for name in self._store.folders(LOAD_HISTORY)
            for load in self._read(name)
        )
        return [
            load for _, load in sorted({load.load_id: load for load in stored}.items())
        ]

    def extended(self, results: Iterable[LoadResult]) -> list[str]:
        """Write new results, compacting recent files, and return the history folders to commit."""
        folders = self._store.folders(LOAD_HISTORY)
        results = list(results)
        while folders and len(self._read(folders[-1])) <= len(results):
            results = self._read(folders.pop()) + results
        return [*folders, self.written(results)]

    def written(self, results: list[LoadResult]) -> str:
        folder = self._store.new_folder(LOAD_HISTORY.name)
        self._file(folder).create_text(
            "".join(f"{json.dumps(asdict(load))}\n" for load in results)
        )
        self._files[folder] = results
        return folder

    def _read(self, folder: str) -> list[LoadResult]:
        if folder not in self._files:
            lines = self._file(folder).read_text().splitlines()
            self._files[folder] = [LoadResult(**json.loads(line)) for line in lines]
        return self._files[folder]

    def _file(self, folder: str) -> Location:
        return Location(self._store.spark, self._store.path(folder), "loads.json")

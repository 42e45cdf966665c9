"""High-water marks for finding a table's latest commit without a folder listing, regardless of history length.

A *mark* is a small metadata file that records how far the table is compacted and where its newest commits start. Those
commits are numbered contiguously, so they can be found with existence checks. Marks are also numbered contiguously and
are immutable. A new mark is written for each compaction and for each gap in the commit numbers.
"""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from buysignal.sources.filesystem import FileSystem


class Extent(NamedTuple):
    """A snapshot of a table's layout: rows compacted ``through`` a commit, plus the ``recent`` commits after it.

    ``generation`` names the folder of the compacted rows once the table has been rewritten. ``id_ceilings`` holds the
    maximum compacted id before and after the latest compaction. ``runs`` holds the uncompacted commits as half-open
    ranges, and ``expected`` is the next commit number to probe.
    """

    mark: int = -1
    generation: str = ""
    through: int | None = None
    id_ceilings: tuple[int | None, int | None] | None = (None, None)
    runs: tuple[tuple[int, int], ...] = ()
    expected: int = 0

    @property
    def recent(self) -> list[int]:
        """The uncompacted commit numbers in ascending order."""
        return [commit for run in self.runs for commit in range(*run)]

    @property
    def last_commit(self) -> int | None:
        """The latest commit number, or None if there are no commits."""
        return self.runs[-1][1] - 1 if self.runs else self.through

    @property
    def next_commit(self) -> int:
        """The next commit number, or 0 for a new table."""
        return 0 if self.last_commit is None else self.last_commit + 1

    def with_run(self, start: int, end: int) -> "Extent":
        """Return the extent with the commits in ``[start, end)`` appended."""
        if self.runs and self.runs[-1][1] == start:
            return self._replace(runs=(*self.runs[:-1], (self.runs[-1][0], end)))
        return self._replace(runs=(*self.runs, (start, end))) if start < end else self

    def with_recent(self, commits: Iterable[int]) -> "Extent":
        """Return the extent with its uncompacted commits replaced by ``commits``."""
        return reduce(
            lambda extent, commit: extent.with_run(commit, commit + 1),
            commits,
            self._replace(runs=()),
        )


class HighWaterMark:
    """Reads and writes the marks of the table at ``path``, falling back to ``discover_extent`` if it has none."""

    def __init__(
        self, filesystem: FileSystem, path: str, discover_extent: Callable[[], Extent]
    ):
        self._fs = filesystem
        self._path = path
        self._survey = discover_extent
        self._known = Extent()

    def extent(self) -> Extent:
        """Return the table's current extent. This takes two existence checks if nothing changed since the last call."""
        cached = self._known
        if cached.mark < 0 and not self._fs.is_folder(self._path):
            return cached
        latest_mark = (
            _find_first_missing(
                lambda mark: self._fs.exists(self._folder(mark)), cached.mark + 1
            )
            - 1
        )
        if latest_mark < 0:
            return self._survey()
        if latest_mark > cached.mark:
            cached = Extent(
                **json.loads(
                    self._fs.read_bytes(f"{self._folder(latest_mark)}/mark.json")
                )
            )
        end = _find_first_missing(
            lambda commit: self._fs.exists(f"{self._path}/commit={commit}"),
            cached.expected,
        )
        self._known = cached.with_run(cached.expected, end)._replace(expected=end)
        return self._known

    def move(self, extent: Extent) -> bool:
        """Persist ``extent`` as the next mark. Return False, with no effect, if another writer advanced it first."""
        new_extent = extent._replace(mark=extent.mark + 1)
        content = json.dumps(new_extent._asdict()).encode()
        return self._fs.create_once(
            self._folder(new_extent.mark),
            lambda folder: self._fs.write_bytes(f"{folder}/mark.json", content),
        )

    def _folder(self, mark: int) -> str:
        return f"{self._path}/_marks/{mark}"


def _find_first_missing(exists: Callable[[int], bool], start: int) -> int:
    """Return the exclusive end of the contiguous range beginning at ``start``, using exponential search."""
    stride = 1
    while exists(start + stride - 1):
        start, stride = start + stride, 2 * stride
    while stride := stride // 2:
        if exists(start + stride - 1):
            start += stride
    return start

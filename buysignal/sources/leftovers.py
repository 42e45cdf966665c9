"""Cleanup of folders superseded by compaction, so that long-running streams do not fill the disk."""

from collections import deque
from collections.abc import Collection

from buysignal.sources.filesystem import OwnFolder


class SupersededFolderCleaner:
    """Cleans up folders that this run added to a table. Folders from earlier runs or other writers are never deleted.

    A superseded folder is deleted after ``keep_compactions`` further compactions, which gives in-flight readers
    time to finish. If ``keep_compactions`` is None, all folders are retained.
    """

    def __init__(self, keep_compactions: int | None):
        if keep_compactions is not None and keep_compactions < 1:
            raise ValueError(
                "superseded folders must be kept for at least one compaction"
            )
        self._grace = keep_compactions
        self._in_use: dict[str, OwnFolder] = {}
        self._superseded: deque[list[OwnFolder]] = deque()

    def add(self, folder: OwnFolder) -> None:
        """Register a folder as in use by the table."""
        if self._grace is not None:
            self._in_use[folder.path] = folder

    def after_compaction(
        self, created_folder: OwnFolder | None, active_paths: Collection[str]
    ) -> None:
        """Mark tracked folders not in ``active_paths`` as superseded and delete those past their retention.

        If this run wrote the compaction, the active subfolders of ``created_folder`` are tracked too.
        """
        if self._grace is None:
            return
        for subfolder in (
            created_folder.parts_among(active_paths) if created_folder else ()
        ):
            self.add(subfolder)
        self._superseded.append(
            [self._in_use.pop(path) for path in self._in_use.keys() - active_paths]
        )
        if len(self._superseded) > self._grace:
            for folder in self._superseded.popleft():
                folder.discard()

"""Crash-safe replacement of a directory or some of its subdirectories.

Spark's overwrite mode deletes before it writes, so a failure in between loses data, and a job
cannot overwrite its own input. Here the new data is staged, the swap is recorded in a manifest, and
only then are old and new swapped, with two renames per directory. The next caller completes any
pending swap. This is transparent to readers, since the path never changes.

Output of earlier runs is never deleted. It is archived under `retired`, where a storage lifecycle
rule can expire it.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from lullcast.sources.catalog import refresh_views
from lullcast.sources.files import Location, StagingFolder, remove_current_run_files

WHOLE_FOLDER = {"": None}


class FolderSwap:
    """Manages swaps of `target`, tracked in `metadata_dir`. Supports one writer at a time."""

    def __init__(self, target: Location, metadata_dir: Location | None = None):
        self.target = target
        self._books = metadata_dir or target.parent / f".{target.name}.books"
        self._pending = self._books / "pending"
        self.retired = self._books / "retired"

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new staging directory, which is removed on exit unless it was committed."""
        self.finish()
        staging_folder = StagingFolder(self._books, "swap")
        try:
            yield staging_folder.location / "new"
        finally:
            staging_folder.discard()

    def commit(
        self,
        staging_dir: Location,
        replaced_dirs: Mapping[str, list[str] | None] = WHOLE_FOLDER,
        dropped_dirs: Collection[str] = (),
    ) -> None:
        """Swap the target's `replaced_dirs` for their staged versions and archive `dropped_dirs`.

        Both hold relative paths. If a directory maps to a list of files, only those are archived.
        """
        swap_dir = staging_dir.parent
        manifest = {
            "name": swap_dir.name,
            "folders": dict(replaced_dirs),
            "dropped": list(dropped_dirs),
        }
        (swap_dir / "swap.json").create_text(json.dumps(manifest))
        swap_dir.move_to(self._pending)
        self.finish()
        remove_current_run_files(self.retired / swap_dir.name)

    def finish(self) -> None:
        """Complete the pending swap, if any. Idempotent."""
        if not self._pending.exists():
            return
        manifest = json.loads((self._pending / "swap.json").read_text())
        archive_dir = self.retired / manifest["name"]
        dropped_dirs = [
            name for name in manifest["dropped"] if (self.target / name).exists()
        ]
        self.target.for_each(
            lambda name: (self.target / name).move_to(archive_dir / name), dropped_dirs
        )
        self.target.for_each(
            lambda entry: self._replace(archive_dir, *entry),
            manifest["folders"].items(),
        )
        self._pending.move_to(self._books / manifest["name"])
        refresh_views(self.target)

    def _replace(
        self, archive_dir: Location, subdir: str, replaced_files: list[str] | None
    ) -> None:
        staged = self._pending / "new" / subdir
        live = self.target / subdir
        archived = archive_dir / subdir
        if staged.exists():
            if live.exists() and not archived.exists():
                live.move_to(archived)
            staged.merge_as(live)
        if replaced_files is not None:
            for name in set(archived.names()).difference(replaced_files):
                (archived / name).move_to(live / name)


def finish_pending_swaps(directory: Location) -> None:
    """Complete any pending swaps of the directory itself and of its subdirectories."""
    FolderSwap(directory).finish()
    for pending in directory.matches(".*.books/pending"):
        FolderSwap(directory / pending.parent.name[1:].removesuffix(".books")).finish()

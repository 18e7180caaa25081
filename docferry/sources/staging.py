"""Atomic commits to a collection's directory.

Spark's overwrite mode clears the target before writing, so a job that fails or reads its own target
loses the data. Instead, Spark writes to a staging directory, and only a completed write is moved into
place. The moves are journaled first: if one fails they are rolled back, and if the application
crashes mid-commit, the next process to open the collection completes them.

Committed files are never deleted. Replaced files are retained in ``<database>/_writes/<collection>``,
next to the journal of their original paths. ``CommitJournal.replaced_before`` lists what is safe to expire.
"""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import accumulate
from typing import NamedTuple

from docferry.sources.storage import Move, Storage

# A writer that sends no heartbeat for this long is assumed to have crashed.
ABANDONED_AFTER_SECONDS = 60.0


class FileSwap(NamedTuple):
    """The moves of one commit, with path prefix ``stem``. Existing entries move out, then staged ones move in."""

    stem: str
    outgoing: list[Move]
    incoming: list[Move]

    def rebased(self, old: str, new: str) -> FileSwap:
        """Return a copy with the prefix ``old`` replaced by ``new`` in every path."""

        def rebase(moves: list[Move]) -> list[Move]:
            return [
                (new + source.removeprefix(old), new + target.removeprefix(old))
                for source, target in moves
            ]

        return FileSwap(
            new + self.stem.removeprefix(old),
            rebase(self.outgoing),
            rebase(self.incoming),
        )

    def spoils(self, listed_files: Iterable[str]) -> bool:
        """Return whether this swap invalidates a concurrent listing. Seeing all or none of a pure append is safe."""
        if self.outgoing:
            return True
        split_paths = (_strip_scheme(file).split("/") for file in listed_files)
        listed_paths = {
            path
            for segments in split_paths
            for path in accumulate(segments, "{}/{}".format)
        }
        return (
            len({_strip_scheme(target) in listed_paths for _, target in self.incoming})
            > 1
        )


class StagedWrite:
    """An atomic change to a collection: write to ``folder``, then commit with ``install`` or ``add``.

    Use it as a context manager. Uncommitted staged files are removed on exit.
    """

    def __init__(self, storage: Storage, collection_path: str):
        self._storage = storage
        self._journal = CommitJournal(storage, collection_path)
        self._target = collection_path
        self._stem = self._journal.new_stem()
        self.folder = f"{self._stem}.staged"

    def __enter__(self) -> StagedWrite:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._journal.is_left_open:
            self._storage.remove(self.folder)

    def install(self, staged_dir: str, replace: bool) -> None:
        """Commit the staging directory or a subdirectory as the whole collection. Overwriting requires ``replace``."""
        if replace:
            outgoing = [(self._target, f"{self._stem}.replaced")]
            self._journal.carry_out(
                FileSwap(self._stem, outgoing, [(staged_dir, self._target)])
            )
        else:
            self._storage.move(staged_dir, self._target)

    def add(self, depth: int, replacing: Iterable[str] = ()) -> None:
        """Commit the staged files, nested ``depth`` directories deep, replacing the given files or directories."""
        replaced = set(replacing)
        outgoing = [
            (f"{self._target}/{name}", f"{self._stem}.replaced/{name}")
            for name in sorted(replaced)
        ]
        incoming = [
            (f"{self.folder}/{name}", f"{self._target}/{name}")
            for name in self._arriving("", depth, replaced)
        ]
        self._journal.carry_out(FileSwap(self._stem, outgoing, incoming))

    def _arriving(self, prefix: str, depth: int, replaced: set[str]) -> Iterator[str]:
        """Yield the staged paths to move: whole directories if the target path is free, otherwise their contents."""
        for name in (
            prefix + name
            for name in self._storage.names(f"{self.folder}/{prefix}")
            if name != "_SUCCESS"
        ):
            if (
                depth
                and name not in replaced
                and self._storage.exists(f"{self._target}/{name}")
            ):
                yield from self._arriving(f"{name}/", depth - 1, replaced)
            else:
                yield name


class CommitJournal:
    """A write-ahead log of a collection's file moves. At most one commit is pending at a time."""

    def __init__(self, storage: Storage, collection_path: str):
        database, _, name = collection_path.rpartition("/")
        self._storage = storage
        self._base = f"{database}/"
        self._folder = f"{database}/_writes/{name}"
        self._path = f"{self._folder}/pending.json"
        self.is_left_open = False

    def new_stem(self) -> str:
        """Generate a unique, time-ordered path prefix for the files of one write."""
        return f"{self._folder}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"

    def replaced_before(self, cutoff: float) -> list[str]:
        """List the directories of files replaced by completed commits that started before ``cutoff``."""
        names = set(self._storage.names(self._folder))
        stems = [
            name.removesuffix(".replaced")
            for name in sorted(names)
            if name.endswith(".replaced")
        ]
        committed = [
            f"{self._folder}/{stem}" for stem in stems if f"{stem}.done.json" in names
        ]
        return [
            f"{stem}.replaced"
            for stem in committed
            if self._storage.modified_at(f"{stem}.done.json") < cutoff
        ]

    def records(self) -> set[str]:
        """Return the record names of completed and rolled-back commits, once no commit is pending."""
        self.settle()
        return {
            name
            for name in self._storage.names(self._folder)
            if name.endswith((".done.json", ".undone.json"))
        }

    def swaps_since(self, snapshot: set[str]) -> list[FileSwap]:
        """Return the swaps recorded since ``snapshot``, an earlier result of ``records``."""
        return [
            self._parsed(self._storage.read_text(f"{self._folder}/{name}"))
            for name in self.records() - snapshot
        ]

    def carry_out(self, swap: FileSwap) -> None:
        """Commit the swap atomically, after waiting for any other pending commit."""
        temp_path = f"{swap.stem}.json"
        self._storage.write_text(
            temp_path, json.dumps(swap.rebased(self._base, "")._asdict())
        )
        while not self.is_left_open:
            self.settle()
            with suppress(FileExistsError):
                self._storage.move(temp_path, self._path)
                self.is_left_open = True
        self._finish(swap, swap)

    def settle(self) -> None:
        """Wait for a pending commit to finish, or roll it forward if its writer has crashed."""
        while (text := self._storage.read_text(self._path)) is not None:
            swap = self._parsed(text)
            if not self._take_over(swap):
                time.sleep(0.2)
                continue
            outgoing = [
                move for move in swap.outgoing if not self._storage.exists(move[1])
            ]
            incoming = [move for move in swap.incoming if self._storage.exists(move[0])]
            self._finish(swap, FileSwap(swap.stem, outgoing, incoming))

    def _parsed(self, text: str) -> FileSwap:
        return FileSwap(**json.loads(text)).rebased("", self._base)

    def _finish(self, swap: FileSwap, remaining: FileSwap) -> None:
        with self._giving_signs(swap):
            try:
                self._storage.move_all(remaining.outgoing)
                self._storage.move_all(remaining.incoming)
            except Exception:
                self._undo(swap)
                self._close(f"{swap.stem}.undone.json")
                raise
            self._close(f"{swap.stem}.done.json")

    def _undo(self, swap: FileSwap) -> None:
        exists = self._storage.exists
        self._storage.move_all(
            [(target, source) for source, target in swap.incoming if not exists(source)]
        )
        self._storage.move_all(
            [(target, source) for source, target in swap.outgoing if exists(target)]
        )

    def _close(self, record_path: str) -> None:
        self._storage.move(self._path, record_path)
        self.is_left_open = False

    def _take_over(self, swap: FileSwap) -> bool:
        """Try to claim a commit whose writer has timed out by writing the next heartbeat. Return True on success."""
        count = self._signs(swap)
        last_seen = self._storage.modified_at(
            f"{swap.stem}.alive/{count}" if count else self._path
        )
        return (
            last_seen is not None
            and time.time() - last_seen > ABANDONED_AFTER_SECONDS
            and self._give_sign(swap, count + 1)
        )

    def _signs(self, swap: FileSwap) -> int:
        return len(self._storage.names(f"{swap.stem}.alive"))

    def _give_sign(self, swap: FileSwap, sequence_number: int) -> bool:
        """Try to write a heartbeat: an empty, numbered file that only one caller can create."""
        with suppress(FileExistsError):
            self._storage.write_text(f"{swap.stem}.alive/{sequence_number}", "")
            return True
        return False

    @contextmanager
    def _giving_signs(self, swap: FileSwap) -> Iterator[None]:
        """Send heartbeats in the background, since moving many files can take longer than the writer timeout."""
        stop_event = threading.Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(ABANDONED_AFTER_SECONDS / 4):
                self._give_sign(swap, self._signs(swap) + 1)

        heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()


def _strip_scheme(uri: str) -> str:
    """Strip the URI scheme and authority, which Spark and Hadoop format differently for the same path."""
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri)

"""Files that tasks write to and read from shared storage.

A task names each file anew, and only rows returned by successful tasks refer to files. What a
failed or repeated task leaves behind is therefore never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI (local, HDFS or object store)."""
    if folder.startswith("/"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


class NewFile:
    """A new file in ``folder`` that grows record by record."""

    def __init__(self, folder: str, suffix: str) -> None:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.name, self.length = f"{uuid.uuid4().hex}{suffix}", 0
        self.stream = system.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, record: bytes) -> int:
        """Appends a record and returns where it starts."""
        self.stream.write(record)
        self.length += len(record)
        return self.length - len(record)

    def close(self) -> None:
        self.stream.close()


def read_records(folder: str, places: Iterable[tuple[str, int, int]], gap: int = 1 << 16, most: int = 1 << 23) -> Iterator[bytes]:
    """The records at (file name, offset, length), which come sorted by file and offset.

    Records that lie within ``gap`` bytes of each other are read at once, up to ``most`` bytes.
    """
    system, path = open_folder(folder)
    name, source, run = None, None, []

    def records() -> Iterator[bytes]:
        if run:
            start = run[0][0]
            data = source.read_at(max(a + n for a, n in run) - start, start)
            yield from (data[a - start : a - start + n] for a, n in run)

    for file, offset, length in places:
        if file != name or offset > sum(run[-1]) + gap or offset + length > run[0][0] + most:
            yield from records()
            run = []
            if file != name:
                if source:
                    source.close()
                name, source = file, system.open_input_file(f"{path}/{file}")
        run.append((offset, length))
    yield from records()
    if source:
        source.close()

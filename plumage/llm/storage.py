"""Binary files on the storage that a URI names, read and written inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class NewFile:
    """A file with a name no other attempt uses, so a retried task never meets old bytes."""

    def __init__(self, folder: str, suffix: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
        system, path = located(self.uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self._out = system.open_output_stream(path, compression=None)
        self.size = 0

    def append(self, data: bytes) -> int:
        """Write ``data``; returns the offset where it starts."""
        start = self.size
        self._out.write(data)
        self.size += len(data)
        return start

    def close(self) -> None:
        self._out.close()


class RangeReader:
    """Reads byte ranges; keeps the last file open, as neighbouring ranges share it."""

    def __init__(self):
        self._uri, self._file = None, None

    def read(self, uri: str, offset: int, length: int) -> bytes:
        if uri != self._uri:
            self.close()
            system, path = located(uri)
            self._uri, self._file = uri, system.open_input_file(path)
        self._file.seek(offset)
        return self._file.read(length)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._uri, self._file = None, None

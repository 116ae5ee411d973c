"""Binary files on the shared store that tasks write and read, named by URI."""

from __future__ import annotations

import io

from pyarrow import fs


def open_output(uri: str):
    """A stream that creates the file ``uri`` and its folders."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_input(uri: str, buffer_bytes: int = 1 << 20) -> io.BufferedReader:
    """A seekable, buffered reader of the file ``uri``."""
    store, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(store.open_input_file(path), buffer_bytes)

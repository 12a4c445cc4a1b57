"""Files in the cluster's shared folder, opened from Spark tasks by their URI."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    local = uri.removeprefix("file:") if uri.startswith("file:") else uri
    if local.startswith("/"):
        return fs.LocalFileSystem(), "/" + local.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """A file of a new name in ``folder`` and its URI.

    The name is new for each attempt of a task, so a repeated attempt never
    writes into what an earlier one left; tables list the files that count.
    """
    uri = posixpath.join(folder, f"{uuid.uuid4().hex}{suffix}")
    system, path = _located(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return system.open_output_stream(path, compression=None), uri


def open_file(uri: str):
    """A file for reading at any position."""
    system, path = _located(uri)
    return system.open_input_file(path)

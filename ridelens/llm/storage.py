"""Files that tasks write and read themselves, in the shared folder of the cluster."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path there (local, HDFS, S3, GCS)."""
    local = re.fullmatch(r"(?:file:)?(/.*)", re.sub(r"^file:/+", "/", uri))
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A file name that no other task, and no other attempt of this task, uses."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def make_folder(uri: str) -> None:
    store, path = locate(uri)
    store.create_dir(path, recursive=True)

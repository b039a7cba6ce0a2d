"""Files that tasks write and read themselves, in the shared folder of the session's checkpoints."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(url: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder or file named by URL or absolute path."""
    url = re.sub(r"^file:/+", "/", url)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", url))


def new_file(folder: str, suffix: str) -> str:
    """A file name in ``folder`` that no other task or attempt uses.

    A task that runs again writes another file.  Readers take the names that
    successful tasks return, so files of lost attempts are never read.
    """
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"

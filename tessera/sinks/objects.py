"""Single objects in shared storage, written and read by the tasks themselves.

A location is a folder path or a URL that Arrow's file systems know: ``file:``,
``s3:``, ``gs:``, ``hdfs:``; ``s3a:`` and ``s3n:`` are taken for ``s3:``.
"""

from __future__ import annotations

import posixpath
import re

from pyarrow import fs


def open_location(url: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder."""
    url = re.sub(r"^s3[an]://", "s3://", url)
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", url))


def write_object(folder: str, key: str, data: bytes) -> None:
    """Store ``data`` below ``folder``, replacing an object with the same key.
    Path steps ``.`` and ``..`` in the key are escaped, so none leads outside."""
    system, base = open_location(folder)
    safe = re.sub(r"(?<![^/])\.{1,2}(?![^/])", lambda dots: "%2E" * len(dots[0]), key)
    path = f"{base.rstrip('/')}/{safe}"
    system.create_dir(posixpath.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        out.write(data)

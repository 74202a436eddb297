"""Files that tasks write themselves, on any file system that Arrow has."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from skyledger.sources.locations import resolve_arrow_path


@contextmanager
def new_file(uri: str) -> Iterator[BinaryIO]:
    """A file that appears under its name only once it is whole."""
    system, path = resolve_arrow_path(uri)
    draft = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    file = system.open_output_stream(draft, compression=None, buffer_size=1 << 20)
    try:
        with file:
            yield file
    except BaseException:
        system.delete_file(draft)
        raise
    system.move(draft, path)

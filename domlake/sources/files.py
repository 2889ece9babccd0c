"""Filesystem access from executors and the driver through pyarrow, and names of landed files."""

import re

RAW, PLAIN = "raw/", "plain/"


def resolve(location: str):
    """``(pyarrow filesystem, path)`` for a local path, a ``file:`` URI or any other URI."""
    from pyarrow import fs as pafs

    if "://" not in location and not location.startswith("file:"):
        return pafs.LocalFileSystem(), location
    if location.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + location[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(location)


def exists(location: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def scan_path(raw_path: str) -> str:
    """Where Spark can read a landed file: its own path, or that of a copy.

    Spark passes over files and folders whose names begin with ``_`` or ``.``,
    so those are stored a second time, as ``plain/`` with ``+`` before each name.
    """
    if not re.search(r"/[_.]", raw_path):
        return raw_path
    return PLAIN + raw_path.removeprefix(RAW).replace("/", "/+")


def scan_folders(lake: str, folder: str) -> list[str]:
    """Where Spark finds all files landed below ``folder`` (``raw`` or ``raw/yyyyMMdd``) of the lake."""
    plain = f"{lake}/{PLAIN}{folder[len(RAW):]}"
    return [f"{lake}/{folder}", *([plain] if exists(plain) else [])]


def scan_files(lake: str, raw_paths: list[str]) -> list[str]:
    """Where Spark finds single landed files; characters that it takes for patterns are escaped."""
    return [f"{lake}/" + re.sub(r"([][{}*?\\])", r"\\\1", scan_path(path)) for path in raw_paths]

"""File system operations for paths on HDFS, an object store or local disk.

A :class:`Storage` instance only ever deletes folders that it created itself.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from typing import Any, NamedTuple, Protocol

from pyspark.sql import SparkSession

CHUNK_BYTES = 8 << 20
SUPERSEDED = "_superseded"


class FileEntry(NamedTuple):
    path: str
    is_folder: bool
    size_bytes: int | None
    modified_at: datetime | None


class FileOperations(Protocol):
    """File operations on qualified paths, available both on the driver and in executor tasks."""

    def exists(self, path: str) -> bool: ...

    def is_file(self, path: str) -> bool: ...

    def entries(self, path: str) -> Iterator[FileEntry]:
        """Yield a folder's direct children, a file's own entry, or nothing if the path doesn't exist."""

    def make_folder(self, path: str) -> None: ...

    def rename(self, source: str, target: str) -> None: ...

    def read_bytes(self, path: str, start: int, end: int) -> Iterator[bytes]: ...

    def write_bytes(self, path: str, chunks: Iterable[bytes]) -> None: ...


def require_path(path: str | None, description: str = "output path") -> str:
    """Return ``path``, raising if it is blank, since Hadoop would resolve that to the working directory."""
    if path is None or not str(path).strip().strip("/"):
        raise ValueError(f"The {description} must not be empty.")
    return str(path).rstrip("/")


def require_named_path(path: str) -> str:
    """Return ``path``, raising if it is a relative reference to the working directory or one of its ancestors."""
    if posixpath.basename(posixpath.normpath(require_path(path))) in (".", ".."):
        raise ValueError(f"A dataset needs a name of its own, not {path!r}.")
    return require_path(path)


def require_disjoint_paths(*paths: str) -> None:
    """Raise if a job's output paths are blank, equal or nested, since one output would overwrite another."""
    folders = [posixpath.normpath(require_path(path)) + "/" for path in paths]
    for first, second in itertools.permutations(folders, 2):
        if first.startswith(second):
            raise ValueError(f"The outputs {first} and {second} must not overlap.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def new_superseded_path(folder: str) -> str:
    """Return a unique, timestamped path for backing up the contents of ``folder`` when they are replaced."""
    return f"{folder}/{SUPERSEDED}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def replace_with_backup(
    files: FileOperations, source: str | None, target: str, backup_path: str
) -> None:
    """Move any existing ``target`` to ``backup_path``, then ``source``, if given, to ``target``. Roll back on failure."""
    if target_existed := files.exists(target):
        backup_path = (
            f"{backup_path}-{uuid.uuid4().hex[:8]}"
            if files.exists(backup_path)
            else backup_path
        )
        files.make_folder(posixpath.dirname(backup_path))
        files.rename(target, backup_path)
    try:
        if source:
            files.rename(source, target)
    except BaseException:
        if target_existed and not files.exists(target):
            files.rename(backup_path, target)
        raise


class Storage:
    """Driver-side :class:`FileOperations`, using the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._made: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._call("makeQualified", f"{path}/").toString()

    def exists(self, path: str) -> bool:
        return self._call("exists", path)

    def is_file(self, path: str) -> bool:
        return self._call("isFile", path)

    def is_committed(self, folder: str) -> bool:
        """Return whether a Spark write to ``folder`` completed successfully."""
        return self.exists(f"{folder}/_SUCCESS")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._call("getContentSummary", path).getLength()

    def file_sizes(self, path: str) -> Iterator[int]:
        """Yield the size of each file at or under ``path``, listing the files lazily."""
        files = self._call("listFiles", path, True)
        while files.hasNext():
            yield files.next().getLen()

    def entries(self, path: str) -> Iterator[FileEntry]:
        for status in self._call("listStatus", path) if self.exists(path) else ():
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, timezone.utc
            )
            yield FileEntry(
                status.getPath().toString(),
                status.isDirectory(),
                status.getLen(),
                modified_at,
            )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted, qualified paths that match the glob ``pattern``."""
        if not (statuses := self._call("globStatus", pattern)):
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the direct children of ``folder``."""
        return [
            posixpath.basename(path)
            for path in self.matches(f"{escape_glob(folder)}/*")
        ]

    def make_folder(self, path: str) -> None:
        self._call("mkdirs", path)

    def make_new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under ``parent``."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._made.add(folder)
        return folder

    def make_scratch_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        folder = self.make_new_folder(parent, prefix)
        self._call("deleteOnExit", folder)
        return folder

    def remove_own_folders(self, folders: Iterable[str]) -> None:
        """Delete the ``folders`` that this instance created, ignoring any others."""
        for folder in self._made.intersection(folders):
            self._call("delete", folder, True)
            self._made.remove(folder)

    @contextmanager
    def staging_folder(self, parent: str, prefix: str = "_staging") -> Iterator[str]:
        """Yield a new folder under ``parent``, hidden by default, and delete it when the block exits."""
        folder = self.make_new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_own_folders([folder])

    def rename(self, source: str, target: str) -> None:
        if not self._call("rename", source, self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def read_bytes(self, path: str, start: int, end: int) -> Iterator[bytes]:
        with closing(self._call("open", path)) as stream:
            stream.seek(start)
            for offset in range(start, end, CHUNK_BYTES):
                yield bytes(stream.readNBytes(min(CHUNK_BYTES, end - offset)))

    def write_bytes(self, path: str, chunks: Iterable[bytes]) -> None:
        with closing(self._call("create", path, True)) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def read_marker(self, path: str) -> str:
        with closing(self._call("open", path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_marker(self, path: str, text: str) -> None:
        """Atomically create a small marker file."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.draft"
        self.write_bytes(temp_path, [text.encode("utf-8")])
        self.rename(temp_path, path)

    def _call(self, method: str, path: str, *args: object) -> Any:
        hadoop_path = self._path(path)
        return getattr(hadoop_path.getFileSystem(self._conf), method)(
            hadoop_path, *args
        )

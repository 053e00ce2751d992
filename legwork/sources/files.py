"""File system utilities that complement Spark's readers and writers.

They use the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``:
to the local file system, HDFS or an object store.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from legwork.errors import MissingInputError


class FileSlice(NamedTuple):
    """The first ``length`` bytes of a file."""

    path: str
    length: int


class Storage:
    """File operations on any file system that the Spark session is configured for."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def if_exists(self, path: str) -> str | None:
        """Return the path of an optional input, or None if it does not exist."""
        return path if self.exists(path) else None

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """List the sorted names of a folder's direct children; empty if it does not exist."""
        return sorted(status.getPath().getName() for status in self._list(folder))

    def data_files(self, folder: str) -> list[FileSlice]:
        """List the non-empty part files directly in a folder, in partition order."""
        part_files = {}
        for status in self._list(folder):
            name = status.getPath().getName()
            match = re.fullmatch(r"part-(\d+)-.*c(\d+)(\.\w+)*", name)
            if match and status.getLen():
                sort_key = (int(match[1]), int(match[2]))
                part_files[sort_key] = FileSlice(f"{folder}/{name}", status.getLen())
        return [part_files[sort_key] for sort_key in sorted(part_files)]

    def size(self, path: str) -> int:
        """Return a file's size in bytes."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def read_note(self, path: str) -> Any:
        """Read a small JSON file such as a commit marker, or return None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_note(self, path: str, payload: Any) -> None:
        """Atomically write or overwrite a small JSON file."""
        self.assemble(path, [json.dumps(payload, indent=2), "\n"])

    def assemble(self, path: str, chunks: Iterable[str | FileSlice]) -> None:
        """Stream strings and file slices into a single file and publish it atomically."""
        fs, target = self._resolve(path)
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            # Skip the local checksum file, which cannot be renamed atomically with the data file.
            fs = fs.getRawFileSystem()
        temp_path = self._path(target.getParent(), f"_unfinished-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as output:
            for chunk in chunks:
                if isinstance(chunk, str):
                    output.write(chunk.encode())
                    continue
                source_fs, source = self._resolve(chunk.path)
                with closing(source_fs.open(source)) as stream:
                    bounded_cls = (
                        self._gateway.jvm.org.apache.commons.io.input.BoundedInputStream
                    )
                    bounded_cls(stream, chunk.length).transferTo(output)
        self._publish(fs, temp_path, target)

    def move(self, source: str, destination: str) -> None:
        """Move a file, creating parent folders as needed; fail if the destination exists."""
        fs, target = self._resolve(destination)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(self._path(source), target):
            raise OSError(f"could not move {source} to {destination}")

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Create a hidden staging folder in ``parent`` and delete it on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, staging_path = self._resolve(folder)
        fs.mkdirs(staging_path)
        try:
            yield folder
        finally:
            fs.delete(staging_path, True)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _list(self, folder: str) -> list[Any]:
        fs, hadoop_path = self._resolve(folder)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def _publish(self, fs: Any, temp_path: Any, target: Any) -> None:
        if fs.rename(temp_path, target):
            return
        # HDFS and object stores only replace an existing file with an explicit OVERWRITE option.
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        context.rename(temp_path, target, options)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path``, ``length`` and ``content`` (read only if selected) of matching files.

    The search is recursive. Raises an error if no files match, so that a wrong path cannot
    overwrite a table with an empty one.
    """
    if Storage(spark).exists(folder):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.option("pathGlobFilter", pattern).load(escape_glob(folder))
        if not files.isEmpty():
            return files
    raise MissingInputError(f"no {pattern} files in {folder}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)

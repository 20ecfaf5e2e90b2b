"""List, read and write the small files of a raw zone inside Spark tasks.

Spark's writers cannot control file names, and its readers collect the whole listing on the driver. Paths are relative
to the zone root.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType

from ratemill.sources.files import task_store

# On these file systems uploads are atomic, and folders do not need to be created.
OBJECT_STORES = ("s3", "gcs", "abfs")
# On other file systems, files are written to this hidden folder and then renamed into place.
DRAFT_FOLDER = "_drafts"
HIDDEN_NAME_PATTERN = re.compile(r"\A[._]|\._COPYING_\Z")
# Matches the errors that file systems raise when a path exceeds their length limit.
PATH_TOO_LONG_PATTERN = re.compile(
    r"too ?long|maximum object length|max.*path component", re.IGNORECASE
)

# Remote storage calls are I/O-bound, so each task runs several concurrently.
CALLS_PER_TASK = 16
FILES_PER_BATCH = 256

ENTRY_SCHEMA = (
    "stored_as string, is_folder boolean, landed_at timestamp, size_bytes bigint"
)
_ENTRY_TYPE = pa.struct(
    {
        "stored_as": pa.string(),
        "is_folder": pa.bool_(),
        "landed_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def list_folders(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files in each ``stored_as`` folder, then the subfolders for the caller to redistribute across tasks.

    A single subfolder cannot be split across tasks, so it is listed in this task too.
    """
    zone = _Zone(root_uri)
    folders = (folder for batch in batches for folder in batch["stored_as"].to_pylist())
    while True:
        subfolders = []
        for folder_chunk in batched(folders, CALLS_PER_TASK):
            for entries in zone.for_each(zone.entries, folder_chunk):
                subfolders.extend(
                    zone.relative(entry)
                    for entry in entries
                    if entry.type == FileType.Directory
                )
                if files := [entry for entry in entries if entry.is_file]:
                    yield _to_entry_batch(
                        (zone.relative(file), False, file.mtime_ns // 1000, file.size)
                        for file in files
                    )
        if len(subfolders) != 1:
            break
        folders = subfolders
    yield _to_entry_batch((folder, True, None, None) for folder in subfolders)


def read_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each ``stored_as`` file into a ``content`` column, which is null if the file expired after listing."""
    zone = _Zone(root_uri)
    for batch in batches:
        for offset in range(0, len(batch), FILES_PER_BATCH):
            files = batch.slice(offset, FILES_PER_BATCH)
            contents = zone.for_each(zone.read, files["stored_as"].to_pylist())
            yield files.append_column("content", pa.array(contents, pa.binary()))


def write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``body`` to its ``stored_as`` path and replace both columns with ``is_refused`` (path too long)."""
    zone = _Zone(root_uri)
    for batch in batches:
        paths = batch["stored_as"].to_pylist()
        bodies = dict(zip(paths, batch["body"], strict=True))
        is_written = dict(
            zip(bodies, zone.for_each(zone.write, bodies, bodies.values()), strict=True)
        )
        is_refused = pa.array([not is_written[path] for path in paths], pa.bool_())
        yield batch.drop_columns(["body", "stored_as"]).append_column(
            "is_refused", is_refused
        )


class _Zone:
    def __init__(self, root_uri: str):
        self._store, root = task_store(root_uri)
        self._root = f"{root.rstrip('/')}/"

    def for_each(self, fn: Callable, *iterables: Iterable) -> list:
        if self._store.type_name == "local":
            return list(map(fn, *iterables))
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            return list(pool.map(fn, *iterables))

    def relative(self, entry: FileInfo) -> str:
        return entry.path.removeprefix(self._root)

    def entries(self, folder: str) -> list[FileInfo]:
        listing = self._store.get_file_info(
            FileSelector(self._root + folder, allow_not_found=True)
        )
        return [
            entry
            for entry in listing
            if not HIDDEN_NAME_PATTERN.search(entry.base_name)
        ]

    def read(self, relative_path: str) -> bytes | None:
        try:
            with self._store.open_input_stream(
                self._root + relative_path, compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, relative_path: str, body: pa.StringScalar) -> bool:
        """Write a file atomically. Return ``False`` if the path is too long, and raise on any other failure."""
        path = write_path = self._root + relative_path
        try:
            if self._store.type_name not in OBJECT_STORES:
                write_path = f"{self._root}{DRAFT_FOLDER}/{uuid4().hex}"
                self._store.create_dir(path.rpartition("/")[0])
            with self._store.open_output_stream(write_path, compression=None) as stream:
                stream.write(body.as_buffer())
            if write_path != path:
                self._store.move(write_path, path)
        except OSError as error:
            if PATH_TOO_LONG_PATTERN.search(str(error).replace(relative_path, "")):
                return False
            raise
        return True


def _to_entry_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), _ENTRY_TYPE))

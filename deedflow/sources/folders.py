"""List and read a raw folder on the executors, from a mounted, HDFS, S3, GCS or Azure path.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``,
and lists the whole directory tree in one process. Branch offices do use such names, and their
folders can contain too many files for a single process to list.
"""

import os
import posixpath
import re
from collections.abc import Collection, Iterator
from functools import partial, reduce
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from deedflow.errors import UnreadableFileError
from deedflow.functions.sql import literal
from deedflow.session import create_local_dataframe
from deedflow.sources.tasks import flat_map
from deedflow.storage.paths import resolve_existing_uri
from deedflow.storage.scratch import materialize

_URI_RE = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_DATA_FILE_SUFFIX_RE = re.compile(r"[^/]\.(csv|parquet)\Z", re.IGNORECASE)
# Naming conventions that Spark and similar writers use for part files and marker files.
_PART_FILE_RE = re.compile(r"part[-_.]?(r-|m-)?\d")
_MARKER_RE = re.compile(
    r"_SUCCESS|_(common_|spark_)?metadata|_(started|committed)_.*|_temporary|\..*\.crc"
)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI produced by ``paths.resolve_existing_uri``."""
    scheme, host, path = _URI_RE.fullmatch(uri).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def open_file(root: str, path: str) -> NativeFile:
    """Open the file at ``path``, relative to the folder URI ``root``."""
    filesystem, base_path = resolve_filesystem(root)
    return filesystem.open_input_file(posixpath.join(base_path, path))


def _iter_children(root: str, path: str) -> Iterator[FileInfo]:
    """Yield a folder's direct children. Local listings are streamed; other filesystems return a full list."""
    filesystem, base_path = resolve_filesystem(root)
    folder = posixpath.join(base_path, path)
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(FileSelector(folder))


def list_dataset_parts(root: str, path: str) -> list[FileInfo]:
    """List the non-empty data files of the unpartitioned dataset at ``path`` under ``root``, sorted by name."""
    parts = [
        part
        for part in _iter_children(root, path)
        if not _MARKER_RE.fullmatch(part.base_name)
    ]
    if not all(part.is_file for part in parts):
        raise UnreadableFileError("dataset with subfolders")
    return sorted(
        (part for part in parts if part.size), key=lambda part: part.base_name
    )


def is_marker_sql(path: str) -> str:
    """Build a SQL predicate matching relative paths that are writer markers or are inside a marker folder."""
    return f"{path} RLIKE {literal(f'(^|/)({_MARKER_RE.pattern})(/|$)')}"


def _contains_only_part_files(root: str, path: str) -> bool:
    allow_partitions = path.lower().endswith(".parquet")
    has_parts = False
    for entry in _iter_children(root, path):
        if not _MARKER_RE.fullmatch(entry.base_name):
            if not (
                _PART_FILE_RE.match(entry.base_name)
                if entry.is_file
                else allow_partitions and "=" in entry.base_name
            ):
                return False
            has_parts = True
    return has_parts


def _iter_folder_entries(
    dataset_paths: Collection[str], root: str, folder: str
) -> Iterator[tuple]:
    """Yield a row per direct child of a folder. Subfolders that still need to be listed have a null size."""
    for entry in _iter_children(root, folder):
        path = posixpath.join(folder, entry.base_name)
        if entry.is_file:
            yield root, path, entry.size, False
        elif entry.type == FileType.Directory:
            is_dataset = _DATA_FILE_SUFFIX_RE.search(path) and (
                path in dataset_paths or _contains_only_part_files(root, path)
            )
            yield root, path, 0 if is_dataset else None, True


def list_folder(
    spark: SparkSession,
    root: str,
    recursive: bool = True,
    dataset_paths: Collection[str] = (),
) -> DataFrame | None:
    """List the files under ``root`` as ``root, path, size_bytes, is_folder``, or return None if it is missing.

    ``path`` is relative. Folders are included, with size 0, only if they are datasets such as
    ``deals.parquet/``: they have a data file extension and are either in ``dataset_paths`` or contain
    only parts and markers. The traversal is breadth-first, with one job per level and each level's
    folders distributed across the executors.
    """
    uri = resolve_existing_uri(spark, root)
    if uri is None:
        return None
    folders_df = create_local_dataframe(spark, [(uri, "")], "root STRING, path STRING")
    level_dfs = []
    while True:
        schema = "root STRING, path STRING, size_bytes BIGINT, is_folder BOOLEAN"
        entries_df = materialize(
            flat_map(
                folders_df,
                ["root", "path"],
                partial(_iter_folder_entries, set(dataset_paths)),
                schema,
            )
        )
        level_dfs.append(entries_df.filter("size_bytes IS NOT NULL"))
        folders_df = entries_df.filter("size_bytes IS NULL").select("root", "path")
        if not recursive or folders_df.isEmpty():
            return reduce(DataFrame.union, level_dfs)
        folders_df = folders_df.repartition(spark.sparkContext.defaultParallelism)

"""File I/O for tasks using a shared folder on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tastemesh.sources import filesystem

Arrays = dict[str, np.ndarray]


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, raising if it is not empty."""
    if filesystem.glob(spark.sparkContext, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    return resolve_shared_folder(spark, folder)


def resolve_shared_folder(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, since executors would treat a bare path as local."""
    return filesystem.qualify_path(spark.sparkContext, folder)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if two task attempts write to the same location."""
    fs, path = _locate(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a local or mounted path."""
    fs, path = _locate(location)
    if isinstance(fs, LocalFileSystem):
        return pa.memory_map(path)
    return fs.open_input_file(path)


def unique_file_name(folder: str, suffix: str) -> str:
    """Return a path unique across task attempts. The file is committed only via a manifest."""
    return f"{folder}/{uuid.uuid4().hex}.{suffix}"


def save_arrays(location: str, arrays: Arrays) -> None:
    """Write 1-D arrays to an uncompressed Arrow IPC file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    with create_file(location) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def load_arrays(location: str) -> Arrays:
    """Load saved arrays as zero-copy views. Memory-mapped files are paged in on demand."""
    with open_file(location) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _locate(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe=":/@")
    )

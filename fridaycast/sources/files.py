"""Read and write many small text files as DataFrames of ``file_path`` (relative to a root folder) and ``body``.

Spark's file source handles listing and file discovery using the session's credentials. It cannot read paths taken
from another DataFrame or control output file names, so the executors do both through Arrow.
"""

import posixpath
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from fridaycast.session import get_target_parallelism
from fridaycast.sources.storage import Storage, glob_escaped

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
FILES_PER_BATCH = 64
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_files(
    spark: SparkSession, root: str, folder: str, prefix: str = "", names: str = "*"
) -> DataFrame:
    """Recursively list files matching the glob ``names`` in the entries of ``folder`` that start with ``prefix``.

    Subfolders are listed in parallel. ``file_path`` comes from the source's file index because a scan would skip
    empty files. Names starting with a dot or an underscore are included only if they are directly in ``folder``.
    """
    _configure_listing_parallelism(spark)
    storage, base = Storage(spark), f"{root}/{folder}"
    hidden = (
        []
        if prefix
        else [
            f"{folder}/{name}"
            for name in storage.matches(base, f"[._]{names}", only_files=True)
        ]
    )
    paths = spark.range(1, numPartitions=1).select(
        explode(lit(hidden).cast("array<string>")).alias("file_path")
    )
    if (
        storage.matches(base, f"{glob_escaped(prefix)}*")
        if prefix
        else storage.exists(base)
    ):
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=names
        )
        uris = storage.indexed_files(
            reader.load(f"{glob_escaped(f'{base}/{prefix}')}{'*' if prefix else ''}")
        )
        paths = paths.union(
            uris.repartition(get_target_parallelism(spark)).select(
                _relative_path("value", storage.qualify(root))
            )
        )
    return paths


def stream_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Stream the ``file_path`` and ``body`` of each file under ``folders`` once, regardless of modification time."""
    _configure_listing_parallelism(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="100000d")
    files = reader.load(
        f"{glob_escaped(root)}/{{{','.join(map(glob_escaped, folders))}}}"
    )
    file_path = _relative_path("_metadata.file_path", Storage(spark).qualify(root))
    return files.select(
        file_path, make_valid_utf8(col("content").cast("string")).alias("body")
    )


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read each ``file_path`` into a ``body`` column, which is null for missing files. Invalid UTF-8 is replaced."""
    spark = files.sparkSession
    uri = Storage(spark).qualify(root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_filesystem(uri)
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_PER_BATCH):
                chunk = batch.slice(start, FILES_PER_BATCH)
                bodies = [
                    _read_text(file_system, path)
                    for path in chunk["file_path"].to_pylist()
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.string()))

    schema = StructType([*files.schema.fields, StructField("body", StringType())])
    return files.repartition(get_target_parallelism(spark), "file_path").mapInArrow(
        read_partition, schema
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Return ``files`` without ``body``, writing each file when its row is evaluated. A null body writes an empty file.

    Each file is written atomically, so task retries are safe.
    """
    uri = Storage(files.sparkSession).qualify(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_filesystem(uri)
        for batch in batches:
            for path, body in zip(batch["file_path"], batch["body"]):
                _write_text(file_system, path.as_py(), body.as_py() or "")
            yield batch.drop_columns(["body"])

    return files.mapInArrow(write_partition, files.drop("body").schema)


def unpack_archive(files: DataFrame, root: str) -> None:
    """Write a DataFrame of ``file_path`` and ``body`` as a folder tree under ``root``."""
    partitioned = files.select("file_path", "body").repartition(
        get_target_parallelism(files.sparkSession), "file_path"
    )
    write_files(partitioned, root).write.format("noop").mode("append").save()


def open_filesystem(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at the fully qualified ``uri``, for use on executors."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(rest, fs.LocalFileSystem())
    file_system, base = fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
    return fs.SubTreeFileSystem(base, file_system)


def _configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit listing parallelism unless already configured. By default, Spark starts one task per path, up to 10,000."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, get_target_parallelism(spark))


def _relative_path(uri_column: str, root: str) -> Column:
    """Convert the percent-encoded URI in ``uri_column`` to a path relative to ``root``."""
    escaped = replace(uri_column, lit("+"), lit("%2B"))
    path, base = (
        regexp_replace(uri, r"^[^/]*(//[^/]*)?|/\z", "")
        for uri in (url_decode(escaped), lit(root))
    )
    return substr(path, length(base) + 2).alias("file_path")


def _read_text(file_system: fs.FileSystem, path: str) -> str | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read().decode(errors="replace")
    except FileNotFoundError:
        return None


def _write_text(file_system: fs.FileSystem, path: str, body: str) -> None:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} points outside the archive")
    folder = posixpath.dirname(path)
    file_system.base_fs.create_dir(posixpath.join(file_system.base_path, folder))
    temp_path = posixpath.join(folder, f".{uuid4().hex}.tmp")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(body.encode())
    file_system.move(temp_path, path)

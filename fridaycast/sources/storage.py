"""Read and write small files, such as table pointers, on any file system that the session can write to."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MAX_READ_BYTES = 1 << 30


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """File operations through Hadoop, with the session's own credentials and default file system."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def qualify(self, path: str) -> str:
        """Return ``path`` with its scheme and authority, so that it resolves the same way on every node."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
        file_system, hadoop_path = self._locate(folder)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def matches(self, folder: str, pattern: str, only_files: bool = False) -> list[str]:
        """Return the sorted paths, relative to ``folder``, that match the glob ``pattern``."""
        file_system, glob_path = self._locate(f"{glob_escaped(folder)}/{pattern}")
        statuses = (
            status
            for status in file_system.globStatus(glob_path) or ()
            if not only_files or status.isFile()
        )
        split_paths = (status.getPath().toString().split("/") for status in statuses)
        return sorted(
            "/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths
        )

    def indexed_files(self, source: DataFrame) -> DataFrame:
        """Return ``source.inputFiles()`` as a DataFrame with a ``value`` column, keeping the paths in the JVM."""
        spark = source.sparkSession
        jvm = self._gateway.jvm
        uris = jvm.scala.Predef.genericWrapArray(source._jdf.inputFiles()).toSeq()
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        return DataFrame(
            spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
        )

    def read_bytes(self, path: str) -> bytes:
        if self.size(path) > MAX_READ_BYTES:
            raise ValueError(f"{path} is larger than {MAX_READ_BYTES} bytes")
        file_system, hadoop_path = self._locate(path)
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        with self.create(path, overwrite) as stream:
            stream.write(content)

    def copy_into(self, stream, path: str, trim_bytes: int = 0) -> None:
        """Copy the file at ``path``, excluding its last ``trim_bytes`` bytes, into a stream from :meth:`create`."""
        file_system, hadoop_path = self._locate(path)
        with closing(file_system.open(hadoop_path)) as source:
            self._gateway.jvm.org.apache.commons.io.IOUtils.copyLarge(
                source, stream, 0, self.size(path) - trim_bytes
            )

    def size(self, path: str) -> int:
        file_system, hadoop_path = self._locate(path)
        if not file_system.exists(hadoop_path):
            raise FileNotFoundError(path)
        return file_system.getFileStatus(hadoop_path).getLen()

    @contextmanager
    def create(self, path: str, overwrite: bool = False) -> Iterator:
        """Yield an output stream to a temporary file that is renamed to ``path`` once the write completes.

        Unless ``overwrite`` is set, the rename fails if ``path`` exists at that point.
        """
        folder, _, name = path.rpartition("/")
        file_system, temp_path = self._locate(f"{folder}/.{name}.{uuid4().hex}")
        with closing(file_system.create(temp_path, False)) as stream:
            yield stream
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        context = self._hadoop("fs.FileContext").getFileContext(
            file_system.getUri(), self._conf
        )
        context.rename(temp_path, self._locate(path)[1], options)

    def _locate(self, path: str):
        hadoop_path = self._hadoop("fs.Path")(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _hadoop(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")

"""Small text files on any Hadoop file system: list, read, and publish atomically."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class HadoopFiles:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def tables(self, folder: str) -> list[tuple[str, int, int]]:
        """The folders below ``folder``: path, bytes in all their files, and when they were last changed (ms)."""
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [(s.getPath().toString(), self._fs.getContentSummary(s.getPath()).getLength(), s.getModificationTime())
                for s in self._fs.listStatus(p) if s.isDirectory()]

    def parquet_columns(self, path: str) -> dict[str, set[str]]:
        """The top-level columns of each Parquet file at ``path``, from their footers."""
        jvm, conf = self.spark._jvm.org.apache.parquet.hadoop, self.spark._jsc.hadoopConfiguration()

        def columns(file) -> set[str]:
            source = jvm.util.HadoopInputFile.fromPath(file, conf)
            reader = jvm.ParquetFileReader.open(source)
            try:
                return {f.getName() for f in reader.getFooter().getFileMetaData().getSchema().getFields()}
            finally:
                reader.close()

        found, files = [], self._fs.listFiles(self._path(path), True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName().endswith(".parquet") and not file.getName().startswith(("_", ".")):
                found.append(file)
        with ThreadPoolExecutor(16) as pool:
            return dict(zip([f.toString() for f in found], pool.map(columns, found), strict=True))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            jio = self.spark._jvm.java.io
            reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return "\n".join(lines)

    def publish_text(self, path: str, body: str) -> bool:
        """Write ``body`` to a hidden temporary file, then rename it to ``path``.

        Returns False (leaving ``path`` untouched) when ``path`` already exists.
        """
        final = self._path(path)
        tmp = self._path(f"{final.getParent().toString()}/.{final.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final):
            return False
        return bool(self._fs.rename(tmp, final))

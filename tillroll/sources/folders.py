"""Directory listing and small-file I/O on any file system accessible to the Spark session."""

import json

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed via Hadoop FileSystem with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, subdir: str = ".") -> list[str]:
        """List non-hidden entries in the directory or ``subdir``; empty if it does not exist."""
        path = self._hadoop_path(self._root, subdir)
        if not self._files.exists(path):
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call, not several per entry.
        entries = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(entries).mkString("\n")
        names = (entry.rpartition("/")[2] for entry in listing.splitlines())
        return [name for name in names if not name.startswith(".")]

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        stream = self._files.create(self._hadoop_path(self._root, name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        dst_path = self._hadoop_path(self._root, dst)
        self._files.mkdirs(dst_path.getParent())
        if not self._files.rename(self._hadoop_path(self._root, src), dst_path):
            raise OSError(f"Could not rename {src} to {dst_path}")

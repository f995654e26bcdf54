"""Small-file I/O on any file system Spark can access, using Hadoop's public FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._api = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._api.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern``."""
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def claim(self, name: str) -> bool:
        """Create an empty file. Return False if it already exists."""
        return self._system.createNewFile(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read an entire file as UTF-8 text."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file under a temporary name and rename it, so readers never see a partial write."""
        if not self._system.rename(
            self._drafted(f"{name}.partial", text), self._locate(name)
        ):
            raise OSError(f"could not finish writing {self.path}/{name}")

    def replace_text(self, name: str, text: str, draft: str) -> None:
        """Overwrite a file by writing the new temporary file ``draft`` and renaming it into place."""
        overwrite = self._gateway.new_array(self._api.Options.Rename, 1)
        overwrite[0] = self._api.Options.Rename.OVERWRITE
        source, target = map(
            self._system.makeQualified, (self._drafted(draft, text), self._locate(name))
        )
        self._api.FileContext.getFileContext(
            target.toUri(), self._system.getConf()
        ).rename(source, target, overwrite)

    def _drafted(self, name: str, text: str):
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._locate(name)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

"""Task-written part files, tracked by a manifest, for formats that Spark has no writer for.

Each task attempt writes to a unique file name, and the manifest, which Spark commits, lists only
files from successful attempts. Readers use the manifest, so orphaned files from a lost executor
are harmless. The folder can be on any shared file system that Arrow supports.
"""

from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from laneledger.sources.files import SharedPath


class PartFolder:
    """A folder handle that tasks use to read and write part files."""

    def __init__(self, uri: str) -> None:
        self._uri = uri

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        fs, path = arrow_fs.FileSystem.from_uri(self._uri)
        fs.create_dir(path)
        return fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, memory-mapping it if it is mounted locally."""
        fs, path = arrow_fs.FileSystem.from_uri(self._uri)
        if isinstance(fs, arrow_fs.LocalFileSystem):
            return pa.memory_map(f"{path}/{name}")
        return fs.open_input_file(f"{path}/{name}")


def new_part_name() -> str:
    """Generate a unique file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08}-{uuid4().hex[:12]}"


def new_folder(spark: SparkSession, path: str) -> PartFolder:
    """Return an output folder. Raises FileExistsError if it already contains a manifest."""
    if SharedPath(spark, f"{path}/manifest").exists():
        raise FileExistsError(path)
    return PartFolder(SharedPath(spark, path).uri())


def write_manifest(parts: DataFrame, path: str) -> None:
    """Commit the output by writing the manifest of its part files."""
    parts.write.parquet(f"{path}/manifest")


def open_folder(spark: SparkSession, path: str) -> tuple[PartFolder, DataFrame]:
    """Return a committed output folder and its manifest, with one partition per part file."""
    manifest = spark.read.parquet(f"{path}/manifest")
    repartitioned = manifest.repartitionByRange(max(manifest.count(), 1), "name")
    return PartFolder(SharedPath(spark, path).uri()), repartitioned

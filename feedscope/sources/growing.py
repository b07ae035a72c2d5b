"""Follow text files while others still append to them, as a stream of whole lines.

Spark's own file source reads each file once. This one keeps the size up to which each file has been
read. A micro-batch covers the bytes since then, cut into ranges, and a line belongs to the range that
holds its line feed. So a line that an append has cut is held back until its end is there, and then comes
whole; ranges are read in parallel, and reading one again after a lost executor gives the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RANGE_BYTES = 64 << 20
CHUNK = 1 << 20


class ByteRange(InputPartition):
    def __init__(self, file: str, start: int, end: int):
        self.file, self.start, self.end = file, start, end


def _chunks(file, start: int, end: int) -> Iterator[bytes]:
    file.seek(start)
    while start < end:
        chunk = file.read(min(CHUNK, end - start))
        if not chunk:
            raise EOFError("a followed file has become shorter")
        start += len(chunk)
        yield chunk


def _line_start(file, at: int) -> int:
    """Where the line that holds the byte ``at`` starts."""
    while at:
        low = max(0, at - CHUNK)
        found = b"".join(_chunks(file, low, at)).rfind(b"\n")
        if found >= 0:
            return low + found + 1
        at = low
    return 0


def lines_ending_in(file, start: int, end: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Positions and bytes of the lines whose line feed lies in the range, some lines at a time."""
    if not any(b"\n" in chunk for chunk in _chunks(file, start, end)):
        return
    at = _line_start(file, start)
    begun: list[bytes] = []  # pieces of the line that the chunks so far have not ended
    for chunk in _chunks(file, at, end):
        *ended, rest = chunk.split(b"\n")
        if ended:
            ended[0] = b"".join([*begun, ended[0]])
            begun, positions = [], []
            for line in ended:
                positions.append(at)
                at += len(line) + 1
            yield positions, ended
        begun.append(rest)


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, path: str, range_bytes: int):
        self.path, self.range_bytes = path, range_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The size of every file below the folder; names that start with a dot or an underscore are left out."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True))
        return {f.path[len(root):].lstrip("/"): f.size for f in found if f.is_file and f.base_name[0] not in "._"}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        return [ByteRange(file, low, min(low + self.range_bytes, size)) for file, size in sorted(end.items())
                for low in range(start.get(file, 0), size, self.range_bytes)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(f"{root.rstrip('/')}/{partition.file}") as file:
            for positions, lines in lines_ending_in(file, partition.start, partition.end):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition.file] * len(lines)), pa.array(positions, pa.int64()),
                     pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())], ["file", "position", "value"])


class GrowingLines(DataSource):
    """The format ``growing_lines``; options ``path`` and ``rangeBytes``."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file string, position long, value string"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))


def read_growing_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines of all files below a folder, old and new: ``file`` (its name in the folder), ``position`` (first byte), ``value``.

    Only a line feed ends a line; carriage returns and spaces stay. Files may grow and be added, not shrink.
    The checkpoint notes one number for each file, so roll files by the hour or day rather than by the line.
    """
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").option("path", path).option("rangeBytes", range_bytes).load()


def follow_lines(spark: SparkSession, path: str, sink: str, checkpoint: str, trigger: dict | None = None):
    """Append every new line to a Parquet sink, looking for more each second; returns the running query."""
    return (read_growing_lines(spark, path).writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start())

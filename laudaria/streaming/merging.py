"""A merge-on-read table that stores each batch as a separate segment."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laudaria.plans.workspace import locate

# Minimum number of segments merged in one compaction.
FAN_IN = 8


class _Segment(NamedTuple):
    first: int
    last: int
    size: int


class MergedTable:
    """Merge-on-read table of Parquet segments named `lotes-<first>-<last>` after their batch range.

    `merge` reduces any set of changes to the current rows. It must give the same result on all changes
    at once as on already merged subsets. Each batch writes only its own changes. The newest segments
    are compacted, in parallel by key, once the oldest of them is no larger than the rest combined, so a
    row is rewritten a logarithmic number of times. Segments are immutable and visible only once complete,
    so interruptions lose no data and readers are unaffected by writes. Segments superseded by a
    compaction are no longer read and may be expired. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._segments = self._live_segments()

    def changes(self) -> DataFrame:
        """Return the rows of all live segments without merging them."""
        return self._rows(self._segments)

    def read(self) -> DataFrame:
        """Merge the segments and return the table's current rows."""
        return self._merge(self.changes())

    def add(self, changes: DataFrame, number: int) -> None:
        """Write the changes of batch `number`, skipping a replayed batch that is already stored."""
        if self._segments and number <= self._segments[-1].last:
            return
        self._segments.append(self._write(changes, number, number))
        for start in range(len(self._segments) - FAN_IN + 1):
            oldest, *newer = self._segments[start:]
            if oldest.size <= sum(segment.size for segment in newer):
                self._segments[start:] = [
                    self._write(self._rows([oldest, *newer]), oldest.first, number)
                ]
                break

    def _path(self, first: int | str, last: int | str) -> str:
        return f"{self._folder}/lotes-{first}-{last}"

    def _rows(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return self._spark.range(0).select().to(self._schema.toNullable())
        return self._spark.read.schema(self._schema).parquet(
            *(self._path(*segment[:2]) for segment in segments)
        )

    def _write(self, rows: DataFrame, first: int, last: int) -> _Segment:
        self._merge(rows).write.parquet(self._path(first, last), mode="overwrite")
        return self._segment(first, last)

    def _segment(self, first: int, last: int) -> _Segment:
        fs, path = locate(self._spark, self._path(first, last))
        return _Segment(first, last, fs.getContentSummary(path).getLength())

    def _live_segments(self) -> list[_Segment]:
        fs, pattern = locate(self._spark, f"{self._path('*', '*')}/_SUCCESS")
        names = (
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or []
        )
        batch_ranges = [tuple(map(int, name.split("-")[1:])) for name in names]
        segments = []
        for first, last in sorted(
            batch_ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if not segments or first > segments[-1].last:
                segments.append(self._segment(first, last))
        return segments

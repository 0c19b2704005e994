"""Source -> transform -> sink pipelines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

Source = Callable[[], DataFrame]
Transform = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Pipeline:
    """One source, one transform and one sink.

    The transform is a plain DataFrame function, so Spark plans the whole
    pipeline at once and pushes filters and projections into the source.
    """

    source: Source
    transform: Transform
    sink: Sink

    def dry_run(self) -> DataFrame:
        """The transformed rows, without writing anything."""
        return self.source().transform(self.transform)

    def run(self) -> None:
        """Transform the source and write the result with the sink."""
        self.sink(self.dry_run())

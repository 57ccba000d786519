"""Per-batch preview of message values on the driver log."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _print(text: str) -> None:
    print(text, flush=True)


class BatchPreview:
    """Print up to ``n`` values of each micro-batch, then ``...`` when more remain, to
    the driver's standard output (or to ``emit``, such as a logger method).

    Only ``n + 1`` rows ever reach the driver (``take``), never the whole batch.
    ``record`` receives (batch_id, batch_rows, shown_rows, has_more) for auditing;
    counting the batch is a distributed count, not a collect.  Returns whether the batch
    held any value.
    """

    def __init__(self, n: int = 10, column: str = "payload", emit: Callable[[str], None] | None = None,
                 record: Callable[[int, int, int, bool], None] | None = None, count_rows: bool = True):
        self.n = n
        self.column = column
        self.emit = emit or _print
        self.record = record
        self.count_rows = count_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> bool:
        head = [r[0] for r in batch.select(F.col(self.column)).take(self.n + 1)]
        shown = head[: self.n]
        has_more = len(head) > self.n
        lines = ["-------------------------------------------",
                 f"Time: {datetime.datetime.now(datetime.timezone.utc).isoformat()} batch {batch_id}",
                 "-------------------------------------------"]
        lines += ["null" if v is None else str(v) for v in shown]
        if has_more:
            lines.append("...")
        self.emit("\n".join(lines))
        if self.record is not None and head:
            rows = batch.count() if self.count_rows else len(head)
            self.record(batch_id, rows, len(shown), has_more)
        return bool(head)

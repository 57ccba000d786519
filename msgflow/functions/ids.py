"""Document ids and bulk action lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def stable_doc_id(topic="topic", partition="partition_id", offset="record_offset") -> Column:
    """``topic:partition:offset``: unique per log record, so a replay overwrites the
    same document instead of adding a copy."""
    return F.concat_ws(":", _col(topic), _col(partition).cast("string"), _col(offset).cast("string"))


def bulk_action_line(index: str, doc_id, doc_type: str | None = None) -> Column:
    """``{"index":{"_index":"<index>","_id":"<id>"}}`` for one bulk item; ``doc_type``
    adds a legacy mapping type (``"_type"``) for clusters that still use one.  Values
    are JSON-escaped by ``to_json``."""
    fields = [F.lit(index).alias("_index")]
    if doc_type:
        fields.append(F.lit(doc_type).alias("_type"))
    fields.append(_col(doc_id).alias("_id"))
    return F.to_json(F.struct(F.struct(*fields).alias("index")))


def parse_doc_id(doc_id) -> Column:
    """Split ``topic:partition:offset`` back into a struct; null fields when the id has
    another form (such as a generated id)."""
    d = _col(doc_id)
    pattern = r"^(.+):([0-9]{1,10}):([0-9]{1,19})$"
    ok = d.rlike(pattern)
    return F.struct(
        F.when(ok, F.regexp_extract(d, pattern, 1)).alias("topic"),
        F.when(ok, F.regexp_extract(d, pattern, 2).try_cast("int")).alias("partition_id"),
        F.when(ok, F.regexp_extract(d, pattern, 3).try_cast("long")).alias("record_offset"),
    )

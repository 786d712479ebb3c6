"""Joins of a large table of texts with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A broadcast list of 64-bit ids takes about 25 bytes an id in each executor.
MAX_BROADCAST_IDS = 2_000_000


def with_ids(docs: DataFrame, ids: DataFrame, how: str, id_col: str | list[str] = "doc_id", size: int | None = None) -> DataFrame:
    """``docs`` joined on ``id_col`` (one column or several) with a short table, without moving the texts if its size allows it.

    ``how`` is a Spark join type, such as ``left_semi`` or ``left_anti``. ``size`` is the number of values in ``ids``, which is counted if it is not
    given. A short list is sent to every executor; a longer one is joined by shuffling both
    sides.
    """
    size = ids.count() if size is None else size
    return docs.join(F.broadcast(ids) if size <= MAX_BROADCAST_IDS else ids, id_col, how)

"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring, a document hashes to a place on it, and the next
point clockwise names its shard. A shard that is full passes the document on to the next
point whose shard still has room. Capacities add up to the number of documents and differ by
at most one, so counts do too, while most documents stay where the plain ring puts them when
shards or documents are added.

The ring is divided into ``CELLS`` equal cells. Documents are counted by cell, and this table
of bounded size decides which ranks of which cell go to which shard. Ranks are taken within a
cell, so the work is spread over thousands of groups of equal expected size.

The place on the ring comes from the document id; ties are ordered by text checksum and size.
Null texts count as empty. Repeated rows are placed one by one.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicscore.session import materialize
from civicscore.sources.tables import read_table

CELLS = 1 << 14
POINTS_PER_SHARD = 128


def ring(shards: int) -> list[tuple[int, int]]:
    """The points of all shards in ring order: cell and shard."""
    import xxhash

    points = (xxhash.xxh64_intdigest(f"{shard}/{k}") for shard in range(shards) for k in range(POINTS_PER_SHARD))
    return sorted((h % CELLS, i // POINTS_PER_SHARD) for i, h in enumerate(points))


def place_cells(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Ranges of ranks (cell, from, to, shard, first slot) that fill every shard to its capacity."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slot = [0] * shards
    points = ring(shards)
    cells = [c for c, _ in points]
    out = []
    # All documents first try their own shard; what finds it full goes on clockwise.
    waiting = [(bisect.bisect_left(cells, cell) % len(points), cell, 0, n) for cell, n in sorted(counts.items())]
    while waiting:
        passed_on = []
        for at, cell, first, last in waiting:
            shard = points[at][1]
            take = min(room[shard], last - first)
            if take:
                out.append((cell, first, first + take, shard, slot[shard]))
                slot[shard] += take
                room[shard] -= take
            if first + take < last:
                while room[points[at][1]] == 0:
                    at = (at + 1) % len(points)
                passed_on.append((at, cell, first + take, last))
        waiting = passed_on
    return out


def assign_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", order: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place in the shard, gapless from 0.

    ``order`` names columns that order rows of equal id. Columns called ``shard`` or ``slot``
    are replaced.
    """
    spark = rows.sparkSession
    place = F.xxhash64(F.lit("place"), F.col(id_col))
    rows = materialize(rows.drop("shard", "slot").withColumn("_place", place).withColumn("_cell", F.pmod("_place", F.lit(CELLS)).cast("int")))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}  # at most CELLS rows
    ranges = spark.createDataFrame(place_cells(counts, shards), "_cell int, _from long, _to long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", id_col, *order)) - 1
    # Ranges are at most one a cell and one more each time that a shard fills up.
    placed = rows.withColumn("_rank", rank).join(F.broadcast(ranges), "_cell").where("_rank >= _from and _rank < _to")
    return placed.withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from")).select(*[c for c in rows.columns if c not in ("_place", "_cell")], "shard", "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt to 24 shards whose counts differ by one at most."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, source_dir, "documents").select("doc_id", (F.octet_length(data) + F.lit(8)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = assign_shards(docs, 24, order=("text_crc32", "size"))
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})

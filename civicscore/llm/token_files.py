"""Token files: flat unsigned integers with 64-bit document offsets, made to be memory-mapped.

Each part has three files. ``part-N.ids`` holds the token ids of its documents one behind the
other (16-bit if the vocabulary allows, else 32-bit, little-endian), ``part-N.offsets`` where
each document begins and the last one ends, ``part-N.docs`` the document ids; both are signed
64-bit. Parts hold ascending ranges of document ids. A part's base, the ids in all parts
before it, is the prefix sum over the parts' sizes, so parts are written independently.

Files are written under a name of the attempt's own and then renamed, so a task that runs
again replaces its part as a whole. A null text is empty and leaves only the end token.
Repeated rows are kept, ordered by text; rows with a null document id are left out.
"""

from __future__ import annotations

import re
import sys
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicscore.llm.tokens import encoder, read_tokenizer, tokenizer_path, with_end_token
from civicscore.llm.words import blocks
from civicscore.session import fresh_path, materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open(path: str):
    """The file system of a path or URI, and the path in it.

    Schemes are those of pyarrow (``file``, ``hdfs``, ``s3``, ``gs``, ``abfs`` ...) and Hadoop's ``s3a`` and ``s3n``.
    """
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _mapped(path: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped if it is in a mounted file system, else read."""
    system, inner = _open(path)
    if system.get_file_info(inner).size == 0:
        return np.zeros(0, dtype)
    if system.type_name == "local":
        return np.memmap(inner, dtype=dtype, mode="r")
    with system.open_input_file(inner) as f:
        return np.frombuffer(f.read(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order; return the list of parts.

    ``folder`` is a new folder that all executors reach. ``end_id`` follows each document. The
    list has ``part``, ``path``, ``dtype``, ``n_docs``, ``n_tokens`` and ``base``.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches):
        encoding = encoder(definition)
        dtype = "<u2" if max(encoding.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}"
        system, inner = _open(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        own = f"{inner}.{uuid.uuid4().hex}"
        n_docs = n_tokens = 0
        with (
            system.open_output_stream(own + ".ids") as ids_file,
            system.open_output_stream(own + ".offsets") as offsets_file,
            system.open_output_stream(own + ".docs") as docs_file,
        ):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                docs_file.write(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for block in blocks(batch.column(1)):
                    ids, bounds = with_end_token(*encoding.encode(block), end_id)
                    ids_file.write(ids.astype(dtype).tobytes())
                    offsets_file.write((n_tokens + bounds[1:]).astype("<i8").tobytes())
                    n_tokens += len(ids)
                    n_docs += len(bounds) - 1
        for kind in (".ids", ".offsets", ".docs"):
            system.move(own + kind, inner + kind)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "dtype": [dtype], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = materialize(ordered.mapInArrow(run, "part long, path string, dtype string, n_docs long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_token_files(parts: DataFrame) -> DataFrame:
    """The documents in the files of a list of parts: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit.
    """

    def run(batches):
        for batch in batches:
            for part in batch.to_pylist():
                ids = _mapped(part["path"] + ".ids", part["dtype"])
                offsets, docs = _mapped(part["path"] + ".offsets", "<i8"), _mapped(part["path"] + ".docs", "<i8")
                for i in range(0, len(docs), 1000):
                    at = offsets[i : i + 1001]
                    texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])]
                    columns = [docs[i : i + 1000], part["base"] + at[:-1], np.diff(at)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(texts, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    each = parts.select("path", "dtype", "base").repartition(max(1, parts.count()))
    return each.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each one's ids."""
    docs = read_table(spark, source_dir, "documents")
    parts = write_token_files(docs, fresh_path(spark, "token_files"), tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(parts).withColumn("ids_crc32", F.crc32("ids")).drop("ids")

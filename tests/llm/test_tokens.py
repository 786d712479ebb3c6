"""Token ids, token files and packed sequences against the tokenizers library on whole texts."""

import glob
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from civicscore.llm import packing, token_files
from civicscore.llm.tokens import Encoder, read_tokenizer, tokenizer_path
from civicscore.llm.words import blocks
from civicscore.session import fresh_path
from tests.llm.rows import ODD_TEXTS, documents

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
#: Made-up texts with white space of all kinds, contractions and control strings.
TEXTS = [*ODD_TEXTS, "a  b   c\n\n\nd \n e", "x  y \n z　　 w", "It's I'LL\n'd  's", "<|endoftext|> a <|endoftext|>", "tab\t\tx\r\ny ", "é ́x", "İstanbul ΣΑΣ ΟΔΟΣ ", "12 345  6"]


def plain_ids(name, texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", NAMES)
def test_ids_equal_those_of_whole_texts(spark, sf0001, name):
    texts = [*TEXTS, *[r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()]]
    encoder = Encoder(read_tokenizer(tokenizer_path(name)))
    for size in (1 << 20, 50):  # the second pass finds most pieces known
        got = []
        for block in blocks(pa.array(texts), size):
            ids, bounds = encoder.encode(block)
            got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == plain_ids(name, texts)


def test_token_files_hold_all_ids_in_order(spark):
    texts = TEXTS * 20
    folder = fresh_path(spark, "test_token_files")
    parts = token_files.write_token_files(documents(spark, texts, first_id=-5).repartition(5), folder, tokenizer_path(NAMES[0]), 2)
    want = [[*ids, 2] for ids in plain_ids(NAMES[0], texts)]
    rows = sorted(token_files.read_token_files(parts).collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.doc_id for r in rows] == list(range(-5, len(texts) - 5))
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    files = sorted(glob.glob(folder.removeprefix("file://") + "/*"))
    assert {os.path.splitext(f)[1] for f in files} == {".ids", ".offsets", ".docs"} and len(files) == 3 * parts.count()
    flat = np.concatenate([np.fromfile(f, "<u2") for f in files if f.endswith(".ids")])
    assert flat.tolist() == [i for ids in want for i in ids]
    none = token_files.write_token_files(documents(spark, TEXTS).limit(0), fresh_path(spark, "none"), tokenizer_path(NAMES[0]), 2)
    assert token_files.read_token_files(none).collect() == []


def check_pieces(rows, want, size=2048):
    """Every id lies in one piece, pieces fill their sequences without gaps, few tokens are padding."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == want.keys()
    for i, pieces in docs.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            ids = np.array(want[i][at : at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(want[i]), zlib.crc32(ids)) and r.length > 0
            at += r.length
        assert at == len(want[i])
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return len(sequences) * size - sum(map(len, want.values()))


def test_packed_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    want = {i: [*ids, 1] for i, ids in zip(texts, plain_ids(NAMES[1], texts.values()))}
    assert check_pieces(packing.packed_documents(spark, sf0001).collect(), want) < 2048


def test_packing_of_odd_rows(spark):
    docs = documents(spark, TEXTS)
    want = {i: [*ids, 1] for i, ids in enumerate(plain_ids(NAMES[1], TEXTS))}
    rows = packing.pack_documents(docs.coalesce(1), tokenizer_path(NAMES[1]), 1, size=16).selectExpr("*", "crc32(ids) ids_crc32").collect()
    assert check_pieces(rows, want, 16) < 16
    assert packing.pack_documents(docs.limit(0), tokenizer_path(NAMES[1]), 1).collect() == []


def test_costs_are_balanced():
    lengths = [int(x) for x in np.random.default_rng(1).integers(1, 900, 2000)]
    cost = packing.Cost()
    costs = defaultdict(float)
    for _, _, n, sequence, _ in packing.assign(lengths, 2048, cost):
        costs[sequence] += cost.of(n)
    values = sorted(costs.values())[1:]  # one sequence may be partly filled
    assert values[-1] / values[0] < 1.3


def test_each_piece_goes_to_the_cheapest_sequence_with_room():
    """The choice of sequence against a search through all of them, one piece at a time."""
    cost = packing.Cost()
    for seed in range(20):
        random = np.random.default_rng(seed)
        lengths, size = [int(n) for n in random.integers(1, 90, int(random.integers(1, 60)))], 40
        expected = [(d, s, size) for d, n in enumerate(lengths) for s in range(0, n - size + 1, size)]
        whole = len(expected)
        expected = [(*piece, k, 0) for k, piece in enumerate(expected)]
        left = [(n % size, d, n - n % size) for d, n in enumerate(lengths) if n % size]
        total = sum(n for n, *_ in left)
        sequences = [{"room": min(size, total - at), "used": 0, "cost": 0.0} for at in range(0, total, size)]
        while left:
            left.sort(key=lambda piece: (-piece[0], *piece[1:]))
            n, doc, start = left.pop(0)
            open_ones = [k for k, q in enumerate(sequences) if q["room"] >= n] or [k for k, q in enumerate(sequences) if q["room"]]
            k = min(open_ones, key=lambda k: (sequences[k]["cost"], k))
            put = min(n, sequences[k]["room"])
            expected.append((doc, start, put, whole + k, sequences[k]["used"]))
            sequences[k] = {"room": sequences[k]["room"] - put, "used": sequences[k]["used"] + put, "cost": sequences[k]["cost"] + cost.of(put)}
            if put < n:
                left.append((n - put, doc, start + put))
        assert packing.assign(lengths, size, cost) == expected


def test_documents_are_cut_only_if_no_sequence_has_room():
    lengths = [int(n) for n in np.random.default_rng(4).lognormal(5.5, 1.2, 1600)]
    placed = packing.assign(lengths, 2048, packing.Cost())
    rooms = defaultdict(int)
    for _, _, n, sequence, _ in placed:
        rooms[sequence] += n
    for doc, start, n, sequence, _ in placed:
        if n < min(2048, lengths[doc] - start):
            assert max(rooms.values()) < lengths[doc] - start
        rooms[sequence] -= n


def test_token_files_open_hadoop_paths():
    system, path = token_files._open("s3a://bucket/shared/part-0?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/shared/part-0")

"""Token ids of a batch of texts, with a memory of words that were encoded before.

Byte-pair tokenizers encode a word the same way wherever it stands, as long as the white
space before it comes along. So texts are cut in front of white space, each distinct piece is
encoded once, and its ids are looked up after that. The ids equal those of whole texts.

Control strings of the vocabulary, such as an end-of-text mark, are read as such wherever a text
holds them, as the tokenizers library does by itself. Texts that hold one are encoded whole.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
from pyspark import cloudpickle

from civicscore.llm.words import Block, Spans, hashes, spans

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Memory of an encoder for pieces; when it is full, the encoder starts anew.
MAX_BYTES = 32 << 20

#: Last bytes of white-space characters beyond ASCII, by the bytes before them.
WIDE_SPACES = {b"\xc2": (0x85, 0xA0), b"\xe1\x9a": (0x80,), b"\xe2\x80": (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF), b"\xe2\x81": (0x9F,), b"\xe3\x80": (0x80,)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition (a few MB), read here so that tasks need no file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _after_wide_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether white space beyond ASCII ends at each place."""
    found = np.zeros(len(places), bool)
    wide = np.flatnonzero(data[places - 1] >= 0x80)
    for lead, last in WIDE_SPACES.items():
        n = len(lead) + 1
        near = wide[(places[wide] >= n) & np.isin(data[places[wide] - 1], last)]
        for k, byte in enumerate(lead):
            near = near[data[places[near] - n + k] == byte]
        found[near] = True
    return found


class Encoder:
    """A tokenizer and the ids of the pieces it has encoded."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.controls = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.fold_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.clear()

    def clear(self) -> None:
        self.keys, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.store, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = [], []
        groups = [pieces[i : i + 1000] for i in range(0, len(pieces), 1000)]
        for group, e in zip(groups, self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            ids.append(np.array(e.ids, np.uint32))
            lengths.append(np.bincount(np.array(e.word_ids, np.int64), minlength=len(group)))
        ids, lengths = np.concatenate(ids), np.concatenate(lengths)
        start = self.used + np.cumsum(lengths) - lengths
        if self.used + len(ids) > len(self.store):
            self.store = np.concatenate((self.store[: self.used], np.zeros(self.used // 2 + 2 * len(ids), np.uint32)))
        self.store[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.length = (np.insert(a, at, b) for a, b in ((self.keys, keys), (self.start, start), (self.length, lengths)))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end in it."""
        ids, bounds = self._encode_pieces(block)
        data = block.data.tobytes()
        whole = set()
        for control in self.controls:
            at = data.find(control)
            while at >= 0:
                whole.add(int(np.searchsorted(block.offsets, at, side="right")) - 1)
                at = data.find(control, at + 1)
        if not whole:
            return ids, bounds
        each = np.split(ids, bounds[1:-1])
        for row in whole:
            text = data[block.offsets[row] : block.offsets[row + 1]].decode("utf-8", "replace")
            each[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.cumsum([0, *map(len, each)])

    def _encode_pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        words, row_ends = spans(block), block.offsets[1:]
        # Every byte belongs to a piece: white space and the word after it, or white space at a text's end.
        is_row_end, is_end = np.zeros((2, len(block.data) + 1), bool)
        is_row_end[row_ends[row_ends > block.offsets[:-1]]] = True
        is_end[words.end] = True
        ends = np.flatnonzero(is_end | is_row_end)
        ends = ends[~_after_wide_space(block.data, ends) | is_row_end[ends]]
        pieces = Spans(np.concatenate(([0], ends[:-1])) if len(ends) else ends, ends, np.searchsorted(ends, block.offsets, side="right"))
        keys, first, piece = np.unique(hashes(block, pieces, self.fold_case), return_index=True, return_inverse=True)
        if sum(a.nbytes for a in (self.keys, self.start, self.length, self.store)) > MAX_BYTES:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            new = first[~known]
            data = block.data.tobytes()
            self._learn(keys[~known], [data[a:b].decode("utf-8", "replace") for a, b in zip(pieces.start[new].tolist(), pieces.end[new].tolist())])
            at = np.searchsorted(self.keys, keys)
        length = self.length[at][piece].astype(np.int64)
        out = np.concatenate(([0], np.cumsum(length)))
        ids = self.store[np.repeat(self.start[at][piece] - out[:-1], length) + np.arange(out[-1])]
        return ids, out[pieces.bounds]


def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer.

    Shipped functions get new globals with every task, while an entry of ``sys.modules`` lasts
    as long as the worker, which then knows the words of earlier tasks.
    """
    kept = sys.modules.setdefault("civicscore_encoders", types.ModuleType("civicscore_encoders"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, Encoder(definition)
    return kept.encoder


def with_end_token(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

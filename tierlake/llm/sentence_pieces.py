"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is composed of a normaliser (a space before the text, spaces as
U+2581), the pieces with bytes as a fallback, and a grammar of neighbours.  For a
model of the BPE type, two pieces may stand side by side at no cost if merging
their joined text gives just these two, and never otherwise.  The cheapest path
through the lattice of an input is then the library's own encoding: a sequence of
pieces is what merging gives exactly if all its neighbours are.

Words are composed side by side with array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.tokens import mix, ragged, text_slices

SPACE = "▁"
#: Distinct words whose paths a task remembers.
REMEMBERED = 200_000

_U = np.uint64
#: Sizes of the lookup tables, and of the memory of neighbours.
_TABLE, _PAIRS = 1 << 19, 1 << 21
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Lookup:
    """A fixed map from 64-bit keys to numbers for arrays of keys; -1 if absent."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            shift = _U(13 * len(self.levels) % 40)
            place = (mix(keys) >> shift & _U(_TABLE - 1)).astype(np.int64)
            table_keys, table_values = np.zeros(_TABLE, _U), np.full(_TABLE, -1, np.int32)
            _, first = np.unique(place, return_index=True)
            table_keys[place[first]], table_values[place[first]] = keys[first], values[first]
            self.levels.append((shift, table_keys, table_values))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, mixed = np.full(keys.shape, -1, np.int32), mix(keys)
        for shift, table_keys, table_values in self.levels:
            place = (mixed >> shift & _U(_TABLE - 1)).astype(np.int64)
            found = np.where((table_keys[place] == keys) & (found < 0), table_values[place], found)
        return found


class PieceTransducer:
    """Encodes and decodes with a SentencePiece model of the BPE type, without character
    mappings; other models are refused."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = ModelProto.FromString(model.serialized_model_proto())
        training, rules = spec.trainer_spec, spec.normalizer_spec
        if training.model_type != training.BPE or training.treat_whitespace_as_suffix:
            raise ValueError(f"{path} is not a BPE model with a space before each word")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError(f"{path} normalises texts by rules that are not supported")
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes = np.full(256, model.unk_id(), np.int32)
        texts = []
        usable: dict[str, int] = {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                texts.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                usable[name] = i
                texts.append(name.replace(SPACE, " ").encode())
        self.piece_starts = np.cumsum([0, *map(len, texts)])
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.longest = max(map(len, usable), default=1)
        self._compile(usable, [model.get_score(i) for i in range(self.size)])
        self.known: dict[str, np.ndarray] = {}

    def _compile(self, usable: dict[str, int], scores: list[float]) -> None:
        """Arcs for the pieces, and how each piece came about by its last merge."""
        # characters that are no piece have numbers above the pieces
        order = sorted(set(scores), reverse=True)
        rank = {score: i + 1 for i, score in enumerate(order)}
        self.rank = np.zeros(self.size + 1, np.int32)
        left, right = (np.full(self.size + 1, -1, np.int32) for _ in range(2))
        dead, merges = [], []
        for name, i in usable.items():
            if len(name) == 1:
                continue
            self.rank[i] = rank[scores[i]]
            merges += [(usable[name[:k]], usable[name[k:]], i) for k in range(1, len(name)) if name[:k] in usable and name[k:] in usable]
            parts = list(name)
            while len(parts) > 1:
                best = max(((scores[usable[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in usable), default=None)
                if best is None:
                    break
                k = -best[1]
                if len(parts) == 2:
                    left[i], right[i] = usable.get(parts[0], -1), usable.get(parts[1], -1)
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) > 1:
                dead.append(name)  # merging never gives this piece
        self.left, self.right = left, right
        a, b, made = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        self.merged = _Lookup(a.astype(_U) << _U(32) | b.astype(_U) | _U(1 << 63), made)
        live = {name: i for name, i in usable.items() if name not in dead}
        self.arcs = _Lookup(np.array([self._key(name) for name in live], _U), np.fromiter(live.values(), np.int32))
        self.pairs_seen = np.zeros(_PAIRS, _U)
        self.pairs_fit = np.zeros(_PAIRS, bool)

    @staticmethod
    def _key(name: str) -> int:
        key = 0
        for c in name:
            key = (key * 0x9E3779B97F4A7C15 + ord(c) + 1) & (1 << 64) - 1
        return key

    def _neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of a and b gives a and b again.

        Undoes their merges from the last to the first: at no time may the two pieces
        at the border have been next in line to merge."""
        fit = np.ones(len(a), bool)
        limit, at = np.full(len(a), np.iinfo(np.int32).max), np.arange(len(a))
        while len(at):
            made = self.merged(a.astype(_U) << _U(32) | b.astype(_U) | _U(1 << 63))
            clash = (made >= 0) & (self.rank[made] < limit)
            fit[at[clash]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~clash & ((rank_a > 0) | (rank_b > 0))
            a, b, rank_a, rank_b, at = a[go], b[go], rank_a[go], rank_b[go], at[go]
            # of two merges of one rank the left one comes first
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fit

    def _fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """_neighbours with a memory of pairs."""
        keys = a.astype(_U) << _U(32) | b.astype(_U) | _U(1 << 63)
        place = (mix(keys) & _U(_PAIRS - 1)).astype(np.int64)
        new = np.flatnonzero(self.pairs_seen[place] != keys)
        fit = self.pairs_fit[place]
        if len(new):
            some, own = np.unique(keys[new], return_inverse=True)
            fits = self._neighbours((some >> _U(32) & _U(0x7FFFFFFF)).astype(np.int64), (some & _U(0xFFFFFFFF)).astype(np.int64))
            fit[new] = fits[own]
            self.pairs_seen[place[new]], self.pairs_fit[place[new]] = keys[new], fit[new]
        return fit

    def _compose(self, words: list[str]) -> list[np.ndarray]:
        """The cheapest path of each word, as piece ids.  Words are sorted by length, so
        that those that have ended leave the arrays."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        lengths = np.array([len(words[i]) for i in order])
        codes = np.zeros((len(words), lengths[0]), np.uint32)
        codes[np.arange(lengths[0]) < lengths[:, None]] = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32)
        # the last piece of the path to each place, and where it starts; -2: no piece,
        # which stands for a character as bytes and merges with nothing
        last = np.full((len(words), lengths[0] + 1), -1, np.int32)
        back = np.zeros((len(words), lengths[0] + 1), np.int32)
        last[:, 0] = -2
        for end in range(1, lengths[0] + 1):
            n = int(np.searchsorted(-lengths, -end, "right"))
            key, power = np.zeros(n, _U), _U(1)
            open_ = np.ones(n, bool)
            for size in range(1, min(end, self.longest) + 1):
                key = key + (codes[:n, end - size].astype(_U) + _U(1)) * power
                power = _U(int(power) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
                piece, before = self.arcs(key), last[:n, end - size]
                able = np.flatnonzero(open_ & (piece >= 0) & (before != -1))
                inner = able[before[able] >= 0]
                good = np.ones(n, bool)
                good[inner] = self._fit(before[inner], piece[inner])
                able = able[good[able]]
                last[able, end], back[able, end] = piece[able], end - size
                open_[able] = False
                if size == 1:
                    bare = np.flatnonzero(piece < 0)
                    last[bare, end], back[bare, end] = -2, end - 1
                    open_[bare] = False
                if not open_.any():
                    break
        paths: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        for row, i in enumerate(order):
            path, end = [], len(words[i])
            row_last, row_back = last[row].tolist(), back[row].tolist()
            while end:
                if row_last[end] == -2:
                    path += self.bytes[list(reversed(words[i][end - 1].encode()))].tolist()
                else:
                    path.append(row_last[end])
                end = row_back[end]
            paths[i] = np.array(path[::-1], np.int32)
        return paths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the limits of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # no piece has a space after another character, so words are encoded apart
        split = [_WORD.findall((" " + text).replace(" ", SPACE)) if text else [] for text in texts]
        known = self.known
        new = list({word for words in split for word in words if word not in known})
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            known.update(zip(part, self._compose(part), strict=True))
        paths = [known[word] for words in split for word in words]
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, paths), np.int64, len(paths)))])
        return np.concatenate([np.zeros(0, np.int32), *paths]), ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts in a row, without the space put before each."""
        starts, lengths = self.piece_starts[ids], self.piece_starts[ids + 1] - self.piece_starts[ids]
        data = self.piece_bytes[ragged(starts, lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[limits]
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        return np.delete(data, ends[filled]), ends - np.searchsorted(filled, np.arange(len(ends)))


@lru_cache(maxsize=2)
def load(path: str) -> PieceTransducer:
    return PieceTransducer(path)


def encode_documents(documents: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Every row (``document``: a struct of all columns) with ``pieces``, the ids of its
    whole text, and ``decoded``, the text they give back.

    Ids equal the library's for the same model, without begin and end marks.  The
    text comes back whole, except that U+2581 becomes a space.  Null text is empty."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load(model_path)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("document").field(text_column)):
                text = data.tobytes()
                ids, limits = transducer.encode([text[a:b].decode() for a, b in pairwise(offsets.tolist())])
                back, ends = transducer.decode(ids, limits)
                pieces = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(ids))
                decoded = pa.StringArray.from_buffers(end - row, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(back)))
                yield pa.RecordBatch.from_arrays([batch.column("document")[row:end], pieces, decoded], ["document", "pieces", "decoded"])

    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    schema = T.StructType([*packed.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return packed.mapInArrow(task, schema)

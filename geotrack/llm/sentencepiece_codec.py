"""SentencePiece encoding and decoding in numpy, with the ids that SentencePiece gives for the same model file.

A text is cut before each run of spaces, because no piece reaches across such a place. New words of equal
length advance together; hashes of their substrings probe the sorted hashes of the pieces.

- BPE files: every step joins, in each word, the two neighbours that make the piece with the highest score
  (the earliest merge), the leftmost of equals, until no neighbours make a piece.
- Unigram files: at each position one vectorised maximum over the piece lengths extends the best
  segmentations and stores the back pointers (Viterbi), which gives the highest sum of piece scores.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 300_000
CELLS_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 500
FEW_WORDS = 10
NO_PIECE = np.iinfo(np.int64).max


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).astype(np.uint64)


class PieceCodec(dict):
    """Encoder and decoder for one model file; as a dictionary, the ids of words seen before.

    The model must keep texts as they are (identity normalisation), put a space before each text and fall
    back to bytes, so that every text without ``▁`` comes back unchanged; ``▁`` comes back as a space.
    """

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        if model.decode(model.encode(sample := "  Aﬁ  b\t\n ")) != sample:
            raise ValueError(f"{path} does not keep texts as they are")
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        trained = proto.trainer_spec
        self.merges = trained.model_type == trained.BPE
        if not self.merges and trained.model_type != trained.UNIGRAM:
            raise ValueError(f"{path} is neither a BPE nor a unigram model")
        if self.merges and any(p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces):
            raise ValueError(f"{path} has pieces that its merges do not make")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in plain]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path} has pieces that reach across spaces")
        self.texts = [b""] * len(ids)
        for i, piece in zip(plain, pieces):
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([byte])
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash_of(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int32)[order]
        self.scores = np.array([model.get_score(i) for i in plain])[order]
        self.ranks = np.unique(-self.scores, return_inverse=True)[1].astype(np.int64)
        self.rank_of = {pieces[i]: rank for i, rank in zip(order.tolist(), self.ranks.tolist())}
        self.id_of = dict(zip(pieces, plain))
        self.unknown_score = min(model.get_score(i) for i in ids) - UNKNOWN_PENALTY

    @staticmethod
    def _hash_of(piece: str) -> np.uint64:
        points = _code_points([piece], len(piece))
        total = np.zeros(1, np.uint64)
        for i in range(len(piece)):
            total = total * FACTOR + points[:, i] + np.uint64(1)
        return total[0]

    def segment(self, words: list[str]) -> np.ndarray:
        """Ids of words of one length, a row each; -1 stands for a character without a piece, -2 for no id."""
        n, length, longest = len(words), len(words[0]), self.longest
        points = _code_points(words, length)
        scores = np.full((n, length + 1, longest), -np.inf)  # by end and, from the longest on, piece length
        ids = np.full((n, length + 1, longest), -1, np.int32)
        hashes = np.zeros((n, length), np.uint64)
        for size in range(1, min(longest, length) + 1):
            hashes = hashes[:, :length - size + 1] * FACTOR + points[:, size - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = self.hashes[at] == hashes
            missing = self.unknown_score if size == 1 else -np.inf
            scores[:, size:, longest - size] = np.where(found, self.scores[at], missing)
            ids[:, size:, longest - size] = np.where(found, self.ids[at], -1)
        best = np.full((n, longest + length + 1), -np.inf)
        best[:, longest] = 0
        back, rows = np.zeros((n, length + 1), np.int64), np.arange(n)
        for end in range(1, length + 1):
            reached = scores[:, end] + best[:, end:end + longest]
            back[:, end] = reached.argmax(axis=1)
            best[:, end + longest] = reached[rows, back[:, end]]
        ends, out = np.full(n, length), np.full((n, length), -2, np.int32)
        for step in range(length - 1, -1, -1):
            open_ = ends > 0
            if not open_.any():
                break
            chosen = back[rows, ends]
            out[open_, step] = ids[rows, ends, chosen][open_]
            ends = np.where(open_, ends - (longest - chosen), 0)
        return out

    def merge(self, words: list[str]) -> np.ndarray:
        """As :meth:`segment`, by merges."""
        n, length = len(words), len(words[0])
        points, sums = _code_points(words, length), np.zeros((length + 1, n), np.uint64)
        for i in range(length):
            sums[i + 1] = sums[i] * FACTOR + points[:, i] + np.uint64(1)
        powers = np.cumprod(np.array([1] + [FACTOR] * length, np.uint64))
        after = np.repeat(np.arange(1, length + 2)[:, None], n, axis=1)  # by start of a part, that of the next; 0 if joined
        before, keys, bits = after - 2, np.full((length, n), NO_PIECE), length.bit_length()

        def look_up(start: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hashes = sums[end, row] - sums[start, row] * powers[end - start]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            return at, self.hashes[at] == hashes

        start, row = np.divmod(np.arange((length - 1) * n), n)
        end = start + 2
        while True:
            at, found = look_up(start, end, row)
            keys[start, row] = np.where(found, self.ranks[at] << bits | start, NO_PIECE)
            best = keys.min(axis=0)
            row = np.flatnonzero(best != NO_PIECE)
            if not row.size:
                break
            start = best[row] & ((1 << bits) - 1)
            middle = after[start, row]
            end = after[middle, row]
            keys[start, row] = keys[middle, row] = NO_PIECE
            after[start, row], after[middle, row], before[end, row] = end, 0, start
            left, right = start > 0, end < length
            start, end, row = (np.concatenate(x) for x in (
                (before[start[left], row[left]], start[right]), (end[left], after[end[right], row[right]]),
                (row[left], row[right])))
        start, row = np.nonzero(after[:length])
        at, found = look_up(start, after[start, row], row)
        out = np.full((n, length), -2, np.int32)
        out[row, start] = np.where(found, self.ids[at], -1)
        return out

    def merge_few(self, words: list[str]) -> np.ndarray:
        """As :meth:`merge`, word by word with a heap: for few words, and for long ones, whose cost it keeps near linear."""
        length, ranks = len(words[0]), self.rank_of
        out = np.full((len(words), length), -2, np.int32)
        for row, word in enumerate(words):
            after, before = list(range(1, length + 2)), list(range(-1, length))
            heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(length - 1) if word[i:i + 2] in ranks]
            heapq.heapify(heap)
            while heap:
                _, start, end = heapq.heappop(heap)
                middle = after[start]
                if not middle or after[middle] != end:
                    continue  # one of the two has been joined to another part
                after[start], after[middle], before[end] = end, 0, start
                for a, b in ((before[start], end), (start, after[end])):
                    if a >= 0 and b <= length and (rank := ranks.get(word[a:b])) is not None:
                        heapq.heappush(heap, (rank, a, b))
            starts = [i for i in range(length) if after[i]]
            out[row, starts] = [self.id_of.get(word[i:after[i]], -1) for i in starts]
        return out

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            some = max(1, CELLS_AT_ONCE // (length * self.longest))
            merge = self.merge if min(some, len(group)) >= FEW_WORDS else self.merge_few
            for i in range(0, len(group), some):
                rows = (merge if self.merges else self.segment)(group[i:i + some])
                used = rows != -2
                data, start = rows[used].astype("<i4").tobytes(), 0
                ends, unknown = 4 * np.cumsum(used.sum(axis=1)), (rows == -1).any(axis=1)
                for word, end, spelt in zip(group[i:i + some], ends.tolist(), unknown.tolist()):
                    ids, start = data[start:end], end
                    self[word] = self._with_bytes(word, np.frombuffer(ids, "<i4")).astype("<i4").tobytes() if spelt else ids

    def _with_bytes(self, word: str, ids: np.ndarray) -> np.ndarray:
        out, at = [], 0
        for i in ids.tolist():
            if i == -1:
                out += [self.byte_ids[b] for b in word[at].encode()]
                at += 1
            else:
                out.append(i)
                at += len(self.texts[i].decode())
        return np.array(out)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; an empty or null text has none."""
        split = [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        new = [word for word in set().union(*split) if word not in self]
        self._learn(new)
        out = [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in split]
        if len(self) > CACHED_WORDS:  # those that came first are the common ones
            for word in new:
                del self[word]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that gave these ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(1)
def load_codec(path: str) -> PieceCodec:
    """One per worker process, so that later tasks find the words of earlier ones."""
    return PieceCodec(path)


def _encoded(codec: PieceCodec, texts: pa.Array) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    for i in range(0, len(texts), ROWS_AT_ONCE):
        some = texts.slice(i, ROWS_AT_ONCE).to_pylist()
        yield some, codec.encode(some)


def _as_lists(parts: list[np.ndarray], sizes: list[int]) -> pa.ListArray:
    flat = np.concatenate([np.zeros(0, "<i4"), *parts])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat, pa.int32()))


def encode_pieces(text: Column, model_file: str) -> Column:
    """Piece ids of a text; an empty array for an empty or null one."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        parts, sizes = [], []
        for _, found in _encoded(load_codec(model_file), texts):
            parts.append(np.concatenate(found))
            sizes += map(len, found)
        return _as_lists(parts, sizes)

    return encode(text)


def encode_and_restore(text: Column, model_file: str) -> Column:
    """Struct of the ``pieces`` of a text and whether decoding them gives the text back (``restored``)."""
    @F.arrow_udf(T.StructType().add("pieces", T.ArrayType(T.IntegerType())).add("restored", "boolean"))
    def encode(texts: pa.Array) -> pa.Array:
        codec, parts, sizes, restored = load_codec(model_file), [], [], []
        for some, found in _encoded(codec, texts):
            parts.append(np.concatenate(found))
            sizes += map(len, found)
            restored += [codec.decode(ids) == (x or "") for x, ids in zip(some, found)]
        return pa.StructArray.from_arrays([_as_lists(parts, sizes), pa.array(restored, pa.bool_())], ["pieces", "restored"])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of piece ids; empty for none or null."""
    @F.pandas_udf(T.StringType())
    def decode(lists: pd.Series) -> pd.Series:
        codec = load_codec(model_file)
        return pd.Series(["" if ids is None else codec.decode(np.asarray(ids)) for ids in lists], dtype=object)

    return decode(ids)

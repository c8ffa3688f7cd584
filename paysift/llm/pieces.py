"""SentencePiece encoding and decoding by weighted finite-state transducers.

Encoding composes three transducers with the text and takes the shortest path
in the tropical semiring: the normaliser (a blank in front, blanks written as
``▁``), the pieces of the vocabulary, and the fall-back from characters without
a piece to their UTF-8 bytes. A state of the piece transducer is the piece read
last. For a vocabulary built by merging pairs, the step from one piece to the
next costs nothing when merging would leave their border alone and infinitely
much when it would not; exactly one path of finite weight remains, and it is the
segmentation that merging gives.

No piece holds a blank after another character, so the path always passes
through a border before each word. Words are therefore composed one by one, and
the paths of recent ones are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysift.llm.common import per_batch, type_of

BLANK = "▁"
INFINITE = float("inf")
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class PieceTransducer:
    """The compiled transducers of one SentencePiece model of the merging (BPE) kind."""

    def __init__(self, model: bytes, remembered: int = 50_000):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        if trained.model_type != 2 or rules.precompiled_charsmap or not rules.escape_whitespaces or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only merging models that keep the text's characters and put one blank in front are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == NORMAL}
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if self.kinds[i] == BYTE}
        self.unknown = self.kinds.index(UNKNOWN)
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("a piece holds a blank after another character, so texts cannot be cut into words")
        self.made_of = lru_cache(None)(self._made_of)
        self.steps: dict[int, bool] = {}
        #: What a path is made of: the pieces that merging can make, and characters that only stand inside pieces.
        self.units = {p: i for p, i in self.ids.items() if self._whole(p)}
        self.inner = sorted({c for p in self.units for c in p} - self.units.keys())
        self.units |= {c: len(self.pieces) + i for i, c in enumerate(self.inner)}
        #: How long the units are at most that begin with these four characters; others have three or fewer.
        self.longest: dict[str, int] = {}
        for unit in self.units:
            self.longest[unit[:4]] = max(len(unit), self.longest.get(unit[:4], 3))
        self.paths = Paths(self, remembered)

    def _made_of(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None for a single character."""
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if self._whole(left) and self._whole(right) and self.step(left, right, piece) == 0:
                return left, right
        return None

    def _whole(self, piece: str) -> bool:
        """Whether merging can make ``piece``; characters without a piece stay by themselves."""
        return len(piece) == 1 or piece in self.score and self.made_of(piece) is not None

    def step(self, left: str, right: str, until: str | None = None) -> float:
        """Weight of reading ``right`` after ``left``: 0, or infinite if a merge would cross their border.

        Merges happen in the order of their scores, the leftmost first among
        equals. Going back in time from the finished pieces, the part made last
        is undone each time; two parts that stand side by side at the border
        would have merged if that merge comes before the next use of either.
        ``until`` asks only for merges before the one making that piece.
        """
        now, tie_crosses = (-self.score[until], False) if until else (INFINITE, False)
        while True:
            crossing = -self.score.get(left + right, -INFINITE)
            if crossing < now or tie_crosses and crossing == now:
                return INFINITE
            made_left, made_right = (-self.score[x] if len(x) > 1 else -INFINITE for x in (left, right))
            if len(left) == len(right) == 1:
                return 0.0
            tie_crosses = made_right >= made_left
            if tie_crosses:
                now, right = made_right, self.made_of(right)[0]
            else:
                now, left = made_left, self.made_of(left)[1]

    def shortest_path(self, word: str) -> list[int]:
        """Piece identifiers on the path of finite weight through one word.

        The search tries the longest piece first and goes back where no piece may
        follow. Only one path leads to any position, so a position it
        had to leave is never entered again.
        """
        units, steps, longest, size = self.units, self.steps, self.longest, len(word)
        path, starts, left = [-1], [], set()
        at, end = 0, min(size, longest.get(word[:4], 3))
        while at < size:
            before = path[-1]
            while end > at:
                unit = units.get(word[at:end])
                if unit is not None and end not in left and (before < 0 or (free := steps.get(before << 20 | unit)) or free is None and self.free_step(before, unit)):
                    break
                end -= 1
            else:
                if word[at] in units:
                    left.add(at)
                    path.pop()
                    at, end = starts.pop(), at - 1
                    continue
                # No piece holds this character, so nothing merges across it.
                unit, end = -1 - ord(word[at]), at + 1
            path.append(unit)
            starts.append(at)
            at, end = end, min(size, end + longest.get(word[end : end + 4], 3))
        del path[0]
        if min(path) >= 0 and max(path) < len(self.pieces):
            return path
        return [i for unit in path for i in self.written_out(unit)]

    def written_out(self, unit: int) -> list[int]:
        """The identifiers of a unit of a path: of its bytes if it is a character without a piece."""
        if 0 <= unit < len(self.pieces):
            return [unit]
        character = chr(-1 - unit) if unit < 0 else self.inner[unit - len(self.pieces)]
        return [self.bytes.get(b, self.unknown) for b in character.encode()]

    def free_step(self, before: int, unit: int) -> bool:
        """Whether reading ``unit`` after ``before`` costs nothing, remembered for the pairs in use."""
        if len(self.steps) > 1_000_000:
            self.steps.clear()
        left, right = (self.pieces[i] if i < len(self.pieces) else self.inner[i - len(self.pieces)] for i in (before, unit))
        free = self.step(left, right) == 0
        self.steps[before << 20 | unit] = free
        return free

    def encode(self, text: str) -> np.ndarray:
        """The piece identifiers of a text; none for an empty one."""
        if not text:
            return np.empty(0, np.int32)
        if "  " in text or text[0] == " " or text[-1] == " " or BLANK in text:
            words = [w[1:] if w[1:2] not in ("", BLANK) else w for w in WORDS.findall(BLANK + text.replace(" ", BLANK))]
        else:
            words = text.split(" ")
        return np.frombuffer(b"".join(map(self.paths.__getitem__, words)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of identifiers."""
        return self.decode_all(pa.array([list(ids)], pa.list_(pa.int32())))[0]

    def decode_all(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of identifiers: the same transducers read backwards, for all lists at once."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        written = pa.LargeListArray.from_arrays(offsets, self.written.take(lists.flatten()))
        texts = pc.binary_join(written, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [text.decode("utf-8", "replace").removeprefix(" ") for text in texts]

    @cached_property
    def written(self) -> pa.LargeBinaryArray:
        """What each identifier writes."""
        found = [
            bytes([int(p[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else p.replace(BLANK, " ").encode()
            for p, kind in zip(self.pieces, self.kinds)
        ]
        return pa.array(found, pa.large_binary())


class Paths(dict[str, bytes]):
    """The paths of recent words, as 32-bit identifiers; a word stands for itself after one blank.

    When full, the recent paths become the older ones, so memory stays bounded
    while frequent words are kept.
    """

    def __init__(self, transducer: PieceTransducer, size: int):
        super().__init__()
        self.transducer, self.size, self.older = transducer, size, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = np.array(self.transducer.shortest_path(word if word[0] == BLANK else BLANK + word), np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


#: A word with the blanks before it, or blanks at the end.
WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


@lru_cache(2)
def transducer(model: bytes) -> PieceTransducer:
    """The transducer of a model, compiled once per worker process."""
    return PieceTransducer(model)


def encoded_batch(batch: pa.RecordBatch, model: bytes) -> pa.RecordBatch:
    """``doc_id``, ``pieces`` and ``n_pieces`` of a batch with ``doc_id`` and ``text``."""
    ids = [transducer(model).encode(t or "") for t in batch["text"].to_pylist()]
    sizes = np.array([len(x) for x in ids], np.int64)
    flat, offsets = np.concatenate(ids), pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(sizes)], ["doc_id", "pieces", "n_pieces"])


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``pieces`` (identifiers of the whole text) and ``n_pieces``.

    ``model`` is the content of a SentencePiece model file. A null text counts
    as empty and has no pieces.
    """
    return docs.select("doc_id", "text").mapInArrow(per_batch(lambda batch: encoded_batch(batch, model)), f"doc_id {type_of(docs, 'doc_id')}, pieces array<int>, n_pieces long")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` written by its ``pieces``; no pieces give an empty text.

    Texts come back as they were, except that ``▁`` in them becomes a blank.
    """

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(transducer(model).decode_all(batch["pieces"]), pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(per_batch(decode), f"doc_id {type_of(encoded, 'doc_id')}, text string")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``encode_documents`` with ``decoded_sha256``, the digest of the text that the pieces decode to.

    Both directions run on the same batch, so the pieces are not sent to Python again.
    """

    def both(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = encoded_batch(batch, model)
        digests = [sha256(text.encode()).hexdigest() for text in transducer(model).decode_all(found["pieces"])]
        return pa.RecordBatch.from_arrays([*found.columns, pa.array(digests, pa.string())], [*found.schema.names, "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(per_batch(both), f"doc_id {type_of(docs, 'doc_id')}, pieces array<int>, n_pieces long, decoded_sha256 string")

"""Encode text as SentencePiece ids and back with a weighted transducer.

The transducer is the composition of three: a normaliser (blanks become the mark
``U+2581``, with a mark put before the text), the pieces, which read characters
and write an id, and the byte fallback, which writes a character that no piece
knows as its UTF-8 bytes. Composed with a text it gives a lattice of arcs, and
the ids are the labels of its cheapest path (weights add up along a path, and
the least sum wins).

For a unigram model an arc costs the piece's negative log probability. A BPE
model is a matter of merges instead: two neighbouring pieces are as the merges
leave them only if no merge crosses the border between them. The arcs obey that
as a constraint, which leaves one path to each position: the merges' own result.

Between two characters that no piece holds side by side every path passes, so a
text falls apart into short stretches there, and each stretch met before is
looked up instead of being composed again.
"""

from __future__ import annotations

import os
import pickle
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.llm.frames import read

MARK = "▁"
NORMAL, USER_DEFINED, BYTE, BPE, UNIGRAM = 1, 4, 6, 2, 1


class Remembered(dict):
    """Results by argument; when full, those not asked for since the last time go."""

    def __init__(self, compute: Callable, most: int):
        self.compute, self.most, self.before = compute, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        found = self.before.get(key)
        if found is None:
            found = self.compute(key)
        self[key] = found
        return found


class PieceTransducer:
    """Pieces with scores, byte pieces, and the normaliser's settings.

    ``pieces`` maps a piece to ``(id, score)`` and ``byte_ids`` holds the 256 ids
    of the byte pieces, or none if characters without a piece become ``unknown``.
    """

    #: Stretches, and pairs of pieces, that a process remembers before it forgets the older ones.
    MOST_REMEMBERED = 300_000

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: Sequence[int], unknown: int = 0, merges: bool = True,
                 add_mark: bool = True, join_blanks: bool = False):
        self.pieces, self.byte_ids, self.unknown = pieces, list(byte_ids), unknown
        self.merges, self.add_mark, self.join_blanks = merges, add_mark, join_blanks
        self.text_of = {i: p.encode() for p, (i, _) in pieces.items()} | {b: bytes([n]) for n, b in enumerate(self.byte_ids)}
        # After a blank, only stretches that begin with one can hold both.
        self.blank_opens = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.parts = {p: self._last_merge(p) for p in pieces if len(p) > 1} if merges else {}
        # A trie of the pieces: what begins a piece without being one has no id.
        self.arcs = {p[:n]: None for p in pieces for n in range(1, len(p))} | {
            p: arc for p, arc in pieces.items() if not merges or len(p) == 1 or self.parts[p]}
        self.stretch = re.compile(self._stretches(pieces))
        self._forget()

    def _forget(self) -> None:
        self.remembered = Remembered(lambda s: np.array(self.shortest_path(s), dtype=np.int32).tobytes(), self.MOST_REMEMBERED)
        self.compatible = Remembered(lambda pair: self._may_follow(*pair), self.MOST_REMEMBERED)

    @staticmethod
    def _stretches(pieces: Iterable[str]) -> str:
        """A pattern for stretches that no piece reaches across: a word with the marks
        before it, and apart from it the signs that no piece joins to letters."""
        beside = defaultdict(set)
        for p in pieces:
            for a, b in zip(p, p[1:]):
                if MARK not in (a, b):
                    beside[a].add(b)
                    beside[b].add(a)
        joined, todo = set(), [c for c in beside if c.isalpha()]
        while todo:
            if (c := todo.pop()) not in joined:
                joined.add(c)
                todo += beside[c]
        signs = "".join(re.escape(c) for c in sorted(beside.keys() - joined | set(string.punctuation + string.digits) - joined))
        apart = f"{MARK}*[{signs}]+|" if signs else ""
        return f"{apart}{MARK}*[^{MARK}\n{signs}]+|{MARK}+|\n"

    @classmethod
    def from_model(cls, model: bytes) -> "PieceTransducer":
        """Compile a SentencePiece model file of type BPE or unigram."""
        from sentencepiece import sentencepiece_model_pb2 as format_

        proto = format_.ModelProto.FromString(model)
        norm, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if norm.precompiled_charsmap or not norm.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave characters as they are and mark blanks in front are supported")
        if kind not in (BPE, UNIGRAM) or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("only BPE and unigram models without pieces defined by users are supported")
        pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        by_name = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        return cls(pieces, [by_name[f"<0x{n:02X}>"] for n in range(256)] if by_name else [],
                   next((i for i, p in enumerate(proto.pieces) if p.type == 2), 0), kind == BPE,
                   norm.add_dummy_prefix, norm.remove_extra_whitespaces)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("remembered", "compatible")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes ``piece``, or None if merging its
        characters by falling score never arrives at it."""
        parts = list(piece)
        while len(parts) > 2:
            score, at = max(((self.pieces[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                             if a + b in self.pieces), default=(0, None))
            if at is None:
                return None
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two pieces alone. Their merges are
        undone latest first; a pair across the border that would have merged before
        either side was complete breaks them up."""
        a, b, score = left, right, self.pieces
        done, from_left = float("-inf"), False  # scores fall as merging goes on; of equal ones the leftmost comes first
        while True:
            across = score.get(a + b)
            if across and (across[1] > done or across[1] == done and from_left):
                return False
            when_a, when_b = (score[x][1] if len(x) > 1 else float("inf") for x in (a, b))
            if when_a == when_b == float("inf"):
                return True
            if when_b <= when_a:
                done, b, from_left = when_b, self.parts[b][0], True
            else:
                done, a, from_left = when_a, self.parts[a][1], False

    def shortest_path(self, text: str) -> list[int]:
        """The ids along the cheapest path through the lattice of a normalised stretch."""
        arcs, merges, compatible, size = self.arcs.get, self.merges, self.compatible, len(text)
        far = float("inf")
        cost, last = [0.0] + [far] * size, [""] * (size + 1)
        for start in range(size):
            here, before = cost[start], last[start]
            if here == far:
                continue
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                arc = arcs(piece, 0)
                if not arc:
                    if end - start == 1 and piece not in self.pieces:
                        weight = 1e3  # bytes, or the unknown piece, where no piece reads the character
                    elif arc == 0:
                        break
                    else:
                        continue
                elif not merges:
                    weight = -arc[1]
                elif cost[end] == far and (not start or compatible[before, piece]):
                    weight = 1.0
                else:
                    continue  # merging leaves one path to each position
                if here + weight < cost[end]:
                    cost[end], last[end] = here + weight, piece
        found, end = [], len(text)
        while end:
            piece = last[end]
            found.append(piece)
            end -= len(piece)
        return list(chain.from_iterable(self._ids(p) for p in reversed(found)))

    def _ids(self, piece: str) -> Sequence[int]:
        if piece in self.pieces:
            return (self.pieces[piece][0],)
        return [self.byte_ids[b] for b in piece.encode("utf-8", "replace")] if self.byte_ids else (self.unknown,)

    def normalise(self, text: str) -> str:
        if self.join_blanks:
            text = re.sub(" +", " ", text.strip(" "))
        return (MARK if self.add_mark and text else "") + text.replace(" ", MARK)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        text = self.normalise(text)
        if not self.blank_opens:
            return np.array(self.shortest_path(text), dtype=np.int32)
        return np.frombuffer(b"".join(map(self.remembered.__getitem__, self.stretch.findall(text))), dtype=np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``; ids without a text of their own are left out."""
        try:
            out = b"".join(map(self.text_of.__getitem__, ids))
        except KeyError:
            out = b"".join(self.text_of.get(i, b"") for i in ids)
        text = out.decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.add_mark and text.startswith(" ") else text


def _coder(shared, text_at: str):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unpacked once in a process, so later tasks there find what earlier ones remembered.
        if "coder" not in shared.value:
            shared.value["coder"] = pickle.loads(shared.value["packed"])
        coder = shared.value["coder"]
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                ids, same = [], []
                for text in batch.column(text_at).to_pylist():
                    own = None if text is None else coder.encode(text)
                    ids.append(own)
                    same.append(None if own is None else coder.decode(own.tolist()) == text)
                ends = np.cumsum([0] + [0 if x is None else len(x) for x in ids]).astype(np.int32)
                flat = np.concatenate([x for x in ids if x is not None] + [np.empty(0, np.int32)])
                lists = pa.ListArray.from_arrays(pa.array(ends, mask=np.array([x is None for x in ids] + [False])), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), lists, pa.array(same, pa.bool_())], ["key", "token_ids", "round_trip"])
    return code


def encode_texts(docs: DataFrame, transducer: PieceTransducer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids, n_tokens, round_trip`` for each document.

    ``round_trip`` tells whether decoding gives the text back; it doesn't where the
    text holds the mark itself or the model drops blanks. An empty text has no ids,
    a null text null ones. Repeated rows stay; other columns are ignored.
    """
    # Its size is the vocabulary's.
    shared = docs.sparkSession.sparkContext.broadcast({"packed": cloudpickle.dumps(transducer)})
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    coded = rows.mapInArrow(_coder(shared, "text"), f"key {kind}, token_ids array<int>, round_trip boolean")
    return coded.select(F.col("key").alias("doc_id"), "token_ids", F.when(F.col("token_ids").isNotNull(), F.size("token_ids"))
                        .alias("n_tokens"), "round_trip")


def load_transducer(model: str | None = None) -> PieceTransducer:
    """Compile the model file at ``model``, by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names on the driver."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceTransducer.from_model(file.read())


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as ids, each decoded again as a check."""
    return encode_texts(read(spark, root, "documents"), load_transducer())

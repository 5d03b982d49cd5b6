"""Token ids in files that give random access to every token.

An id is split into bytes. The first level holds the lowest byte of every token,
each later level the next byte of those tokens that have one. A bitmap beside each
level says which tokens go on, and a directory counts the bits before each of its
words, so the rest of a token is found by counting, without decoding any other.

A file is a run of blocks. A block holds whole documents in order of their ids:
a head, the document ids, where each document starts, and the levels.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from matchframe.llm.frames import new_folder, read, staged

MAGIC = b"TOKENS01"
#: A block is closed at so many tokens; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 22
BLOCKS_PER_FILE = 16
#: Words whose ids a process remembers before it starts anew.
MOST_WORDS = 700_000
STOPS = ".,;:!?"
#: Documents encoded together.
SLICE = 10_000


def _aligned(part: bytes) -> bytes:
    """Filled up to whole 64-bit words, so that every part can be read in place."""
    return part + bytes(-len(part) % 8)


def pack_block(doc_ids: np.ndarray, starts: np.ndarray, tokens: np.ndarray) -> bytes:
    """The bytes of a block; ``starts`` has a number more than there are documents."""
    levels, rest = [], tokens.astype(np.uint32)
    while len(rest) or not levels:
        goes_on = rest > 255
        words = np.frombuffer(_aligned(np.packbits(goes_on, bitorder="little").tobytes()), np.uint64)
        before = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        levels += [_aligned(rest.astype(np.uint8).tobytes()), words.tobytes(), _aligned(before.astype(np.uint32).tobytes())]
        rest = rest[goes_on] >> 8
    parts = [doc_ids.astype(np.int64).tobytes(), starts.astype(np.int64).tobytes(), *levels]
    return b"".join([MAGIC, np.array([len(doc_ids), len(parts), *map(len, parts)], np.int64).tobytes(), *parts])


class TokenBlock:
    """A block read in place: nothing is decoded before it is asked for."""

    def __init__(self, data: bytes, at: int = 0):
        if data[at:at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no block of tokens at byte {at}")
        head = at + len(MAGIC)
        docs, n = np.frombuffer(data, np.int64, 2, head)
        sizes = np.frombuffer(data, np.int64, n, head + 16)
        ends = head + 16 + 8 * n + np.cumsum([0, *sizes])
        part = lambda i, kind: np.frombuffer(data, kind, sizes[i] // np.dtype(kind).itemsize, ends[i])
        self.doc_ids, self.starts, self.end = part(0, np.int64), part(1, np.int64), int(ends[-1])
        self.levels = [(part(i, np.uint8), part(i + 1, np.uint64), part(i + 2, np.uint32)) for i in range(2, n, 3)]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The tokens at these places of the block, in any order."""
        found = np.zeros(len(places), np.uint32)
        open_, where = np.arange(len(places)), np.asarray(places, dtype=np.int64)
        for level, (low, goes_on, before) in enumerate(self.levels):
            found[open_] |= low[where].astype(np.uint32) << np.uint32(8 * level)
            word, bit = goes_on[where >> 6], (where & 63).astype(np.uint64)
            further = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            open_, where = open_[further], (before[where >> 6] + np.bitwise_count(below)).astype(np.int64)[further]
            if not len(open_):
                break
        return found

    def document(self, i: int) -> np.ndarray:
        """The tokens of a document: neighbours stay neighbours in each level."""
        start, end = int(self.starts[i]), int(self.starts[i + 1])
        found, open_ = np.zeros(end - start, np.uint32), slice(None)
        for level, (low, goes_on, before) in enumerate(self.levels):
            found[open_] |= low[start:end].astype(np.uint32) << np.uint32(8 * level)
            further = np.unpackbits(goes_on.view(np.uint8)[start >> 3:(end + 7) >> 3], bitorder="little")[start & 7:(start & 7) + end - start]
            if not further.any():
                break
            open_ = np.flatnonzero(further) if level == 0 else open_[further.astype(bool)]
            word, bit = goes_on[start >> 6], np.uint64(start & 63)
            start = int(before[start >> 6]) + int(np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))))
            end = start + len(open_)
        return found


class WordIds(dict):
    """The ids of words, as bytes. The tokenizer never joins characters across blanks, nor
    a letter or digit with a full stop and its like, so a text has the ids of
    such parts one after the other, and each part needs encoding once."""

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def of_words(self, words: list[str]) -> list[bytes]:
        stems = [word.rstrip(STOPS) for word in words]
        stems = [stem if stem[-1:].isalnum() else word for stem, word in zip(stems, words)]
        ends = [word[len(stem):] for stem, word in zip(stems, words)]
        if len(self) > MOST_WORDS:
            self.clear()
        new = list(set().union(stems, ends) - self.keys())
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[part] = np.array(found.ids, np.uint32).tobytes()
        return [self[stem] + self[end] if end else self[stem] for stem, end in zip(stems, ends)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text end."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        known, used = self.of_words(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        flat, length = np.frombuffer(b"".join(known), np.uint32), np.array([len(x) // 4 for x in known], np.int64)
        ends = np.concatenate([[0], np.cumsum(length[used])])
        shift = (np.cumsum(length) - length)[used] - ends[:-1]
        return flat[np.repeat(shift, length[used]) + np.arange(ends[-1])], ends[np.array(split.offsets)[1:] - split.offsets[0].as_py()]


def _pack(shared, end_id: int, block_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What a process has learnt about words stays with the broadcast value for its next tasks.
        words = shared.value.get("words") or shared.value.setdefault("words", WordIds(shared.value["tokenizer"]))
        docs, sizes, held = [], [], []

        def block() -> pa.RecordBatch:
            data = pack_block(np.concatenate(docs), np.cumsum([0, *np.concatenate(sizes)]), np.concatenate(held))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                part = whole.slice(start, SLICE)
                tokens, ends = words.encode(part.column("text").fill_null(""))
                tokens, ends = np.insert(tokens, ends, end_id), ends + np.arange(1, len(ends) + 1)
                ids, first, done = part.column("id").to_numpy(), 0, 0
                while first < len(ids):
                    # As many documents as the block has room for, or one that is longer than a block.
                    room = block_tokens - sum(map(len, held))
                    last = int(np.searchsorted(ends, done + room, "right"))
                    if last <= first:
                        if held:
                            yield block()
                            docs, sizes, held = [], [], []
                            continue
                        last = first + 1
                    docs.append(ids[first:last])
                    sizes.append(np.diff(ends[first:last], prepend=done))
                    held.append(tokens[done:ends[last - 1]])
                    first, done = last, ends[last - 1]
        if held:
            yield block()
    return pack


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text and write the ids to files in ``folder``, by rising document id.

    ``tokenizer`` is a file of the ``tokenizers`` library that cuts texts as :class:`WordIds` says. ``end_id`` closes each document; a null text counts as empty. Ids
    are whole numbers and not null; rows that repeat one follow each other in order of their texts.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})  # as large as the vocabulary
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(_pack(shared, end_id, block_tokens), "block binary")
    # The text writer puts bytes out unchanged, into any store that Spark reaches, and a line break after each block.
    blocks.select(F.col("block").cast("string").alias("value")).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(folder)


def blocks_of(data: bytes) -> Iterator[TokenBlock]:
    at = 0
    while at < len(data):
        block = TokenBlock(data, at)
        yield block
        at = block.end + 1


def _documents(with_ids: bool):
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*[batch.column(c) for c in ("path", "content")]):
                for number, block in enumerate(blocks_of(content.as_buffer().to_pybytes())):
                    for first in range(0, len(block.doc_ids), 500):
                        own = range(first, min(first + 500, len(block.doc_ids)))
                        ids = [block.document(i) for i in own]
                        yield pa.RecordBatch.from_pylist([{
                            "file": path.as_py(), "block": number, "doc_id": int(block.doc_ids[i]), "place": int(block.starts[i]), "n_tokens": len(x),
                            "ids_crc32": zlib.crc32(x.astype("<u4").tobytes()), "token_ids": x.astype(np.int64) if with_ids else None}
                            for i, x in zip(own, ids)], pa.schema([
                                ("file", pa.string()), ("block", pa.int32()), ("doc_id", pa.int64()), ("place", pa.int64()), ("n_tokens", pa.int64()),
                                ("ids_crc32", pa.int64()), ("token_ids", pa.list_(pa.int64()))]))
    return documents


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, token_ids`` for each document in the files of
    ``folder``. ``start`` is the number of tokens in all documents before it."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    docs = staged(files.mapInArrow(_documents(with_ids), "file string, block int, doc_id long, place long, n_tokens long, ids_crc32 long, token_ids array<long>"),
                  "token-documents")
    # One row for some millions of tokens; the first and last ids put the blocks in order.
    blocks = docs.groupBy("file", "block").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("first", "last", "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return docs.join(starts, ["file", "block"]).select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "token_ids")


def write_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents and list what the files hold."""
    folder = new_folder(spark, "tokens")
    write_tokens(read(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, folder, with_ids=False).drop("token_ids")

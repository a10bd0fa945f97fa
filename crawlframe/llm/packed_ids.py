"""Token ids as compact files: fixed-width bit packing in blocks.

Every id takes the fewest bits that can hold the vocabulary, so position ``i``
of a block is bit ``i * width``: a block unpacks in one numpy step and any
stretch of it can be read alone.  Files are Parquet with one block to a row;
beside the packed ids, a block says where it begins and where its documents
end.  Spark's writer commits them, so a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.common import only_memory

BLOCK_IDS = 1 << 18
# Words remembered per Python worker, about 100 MB, and the longest of them.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64
# Where a space between others belongs to the stretch before it.
JOINED_SPACE = re.compile(r"\s (?!\S)")
# Latin, Greek and Cyrillic letters; marks without the apostrophe, which may begin an English ending.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u052f"
MARKS = r"!-&(-/:-@\[-`{-~"
PIECE = re.compile(rf" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|(?<=\S)\n(?=\S)")
# Byte-level vocabularies write a byte as its Latin-1 character, or one above 255 if that is not visible.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in VISIBLE)}
CHARACTER_NAMES = {n: chr(n).encode().decode("latin-1").translate(BYTE_NAMES) for n in range(0x530)}
# Parts of words remembered besides whole words: marks, endings and frequent stems.
REMEMBERED_PIECES = 1 << 16

BLOCK = "part int, block int, first_id bigint, n_ids bigint, width int, doc_ids array<bigint>, doc_sizes array<bigint>, packed binary"


def id_width(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids side by side, ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):  # the same layout as numpy's own
        return ids.astype(f"<u{width // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(width)) & 1, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, reading only their bytes."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count, start * width // 8).astype("<u4")
    first, last = start * width // 8, -(-(start + count) * width // 8)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, last - first, first), bitorder="little")
    bits = bits[start * width - first * 8 :][: count * width].reshape(count, width)
    return (bits.astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


class WordEncoder(dict):
    """A byte-level BPE tokenizer that remembers the ids of words.

    Its rules never join a word to the space after it, so a text's ids are
    those of its words, each with the space before it.  A word not met before
    is cut into its letters, digits and marks, as the library cuts it, and they
    go straight to the library's model; the library itself takes words with
    other characters.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        self.library = tokenizers.Tokenizer.from_str(definition)
        self.model = self.library.model
        added = self.library.get_added_tokens_decoder().values()
        # The library finds these names anywhere in a text, so texts with one are encoded whole.
        self.names = re.compile("|".join(re.escape(token.content) for token in added) or r"(?!)")
        rules = json.loads(definition)
        cuts = rules.get("pre_tokenizer") or {}
        usual = cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True) and not cuts.get("add_prefix_space", True)
        self.cut = PIECE.findall if usual and not rules.get("normalizer") else lambda word: ()
        self.pieces: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: list[str]) -> bytes:
        coded = b""
        for piece in pieces:
            known = self.pieces.get(piece)
            if known is None:
                ids = [token.id for token in self.model.tokenize(piece.translate(CHARACTER_NAMES))]
                known = array("I", ids).tobytes()
                if len(self.pieces) < REMEMBERED_PIECES and len(piece) <= REMEMBERED_LENGTH:
                    self.pieces[piece] = known
            coded += known
        return coded

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # A text's first word has no space before it and is looked up with a mark that no word has.
        text = word[1:] if word[:1] == " " else " " + word
        pieces = self.cut(text)
        whole = len("".join(pieces)) == len(text)
        ids = self._encode_pieces(pieces) if whole else self._encode_whole(text)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for a null text."""
        if len(self) > REMEMBERED_WORDS:
            # Frequent words came first, so the older half is the one worth keeping.
            kept = list(islice(self.items(), REMEMBERED_WORDS // 2))
            self.clear()
            self.update(kept)
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif JOINED_SPACE.search(text) or self.names.search(text):
                out.append(self._encode_whole(text))
            else:
                first, *rest = text.split(" ")
                out.append(b"".join(map(self.__getitem__, [" " + first, *rest] if first else rest)))
        return out


def _encoder(definition) -> WordEncoder:
    """The worker's encoder for a broadcast definition, built once."""
    key, text = definition.value
    return only_memory(("tokenizer", key), lambda: WordEncoder(text))


def broadcast_tokenizer(spark: SparkSession, path: str):
    """A tokenizer file's content for the workers; its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return spark.sparkContext.broadcast((hash(definition), definition))


def token_count(text: Column, tokenizer) -> Column:
    """Number of ids of a text column; 0 for null."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in _encoder(tokenizer).encode(texts.to_pylist())], pa.int64())

    return of_batch(text)


def write_token_files(docs: DataFrame, path: str, tokenizer, vocabulary: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, close it with ``end_id``, and write packed blocks in ascending id order.

    Texts are dealt to tasks by ranges of their ids, and a task writes its
    range as one part.  A null text counts as empty; null ids come first;
    rows that repeat an id are all written, in the order of their texts'
    hashes.  A block holds whole documents: about ``BLOCK_IDS`` ids, or one
    longer document.
    """
    width, end = id_width(vocabulary), np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, written = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            sizes = [len(c) // 4 for c in coded]
            row = [part, number, written, sum(sizes), width, list(ids), sizes, pack(np.frombuffer(b"".join(coded), "<u4"), width)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "block", "first_id", "n_ids", "width", "doc_ids", "doc_sizes", "packed"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            texts = _encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids.append(doc_id)
                coded.append(text + end)
                held += len(text) // 4 + 1
                if held >= BLOCK_IDS:
                    yield block()
                    number, written, held = number + 1, written + held, 0
                    ids.clear()
                    coded.clear()
        if ids:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``before``, the number of ids in all parts before theirs."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part")  # one row per written part


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"]).tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(row["before"] + row["first_id"] + ends - sizes, pa.int64()),
                        "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(ends - sizes, ends, strict=True)], pa.binary()),
                    }
                )

    return _placed_blocks(spark, path).mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def read_id_span(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from overall position ``start`` on, reading only the blocks that hold them."""
    begin = F.col("before") + F.col("first_id")
    inside = _placed_blocks(spark, path).where((begin < start + count) & (begin + F.col("n_ids") > start))
    parts = []
    for row in inside.select(begin.alias("begin"), "n_ids", "width", "packed").orderBy("begin").toLocalIterator():
        low, high = max(start, row.begin), min(start + count, row.begin + row.n_ids)
        parts.append(unpack(row.packed, row.width, low - row.begin, high - low))
    return np.concatenate(parts) if parts else np.empty(0, "<u4")

"""Remove passages that an earlier document already has, by suffix automata.

A passage counts as repeated when a window of ``min_words`` consecutive words
also starts in a document with a smaller id.  Comparing all documents with all
others is avoided by routing: the least hash among a window's 5-word groups
names the shard that it belongs to, so equal windows always meet, and
neighbouring windows mostly share a shard and travel as one segment.

1. Group names are counted; only those seen in two or more documents matter.
2. Segments under such names go to their shards, copies within one task
   folded into their first document.
3. A shard streams its segments in document order through a suffix automaton
   of what earlier documents brought: where the match is at least
   ``min_words`` long, the segment is repeated; what is new is added.
4. Every document drops the words of its repeated windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import only_memory, release_memory, stored

MIN_WORDS = 13
GROUP_WORDS = 5
# Windows per segment at most; longer runs are cut.
SEGMENT_WINDOWS = 64
# Names seen in more documents than this are split further, window by window.
CROWDED_DOCUMENTS = 2000
# Size of the filters that tell tasks which names matter: 16 MB each, however
# many names there are.  A fuller filter lets more segments through, which
# costs time but changes nothing.
FILTER_BITS = 27
# Segments that a task folds at a time.
FOLD_SEGMENTS = 200_000
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * _U(2) + _U(1)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(29))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            size = max(count, 2 * SLICE_BYTES)
            steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            cls.up, cls.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return cls.up, cls.down


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, ascending by start; equal contents have equal hashes."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(starts, base + SLICE_BYTES)))
        piece = values[base : ends[low:high].max()]
        up, down = _Powers.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        a, b = starts[low:high] - base, ends[low:high] - base
        out[low:high] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64) * _U(0x94D049BB133111EB)
        low = high
    return _mixed(out)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word of a batch of binary texts, and where each text's words begin."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    word = ~gap
    opens, closes = word[1:-1] & gap[:-2], word[1:-1] & gap[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] = word[1:-1][inner]
    closes[inner - 1] = word[1:-1][inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return _span_hashes(_BYTES[data], starts, ends), np.searchsorted(starts, bounds)


def segments(codes: np.ndarray, begins: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one shard name: text number, first word, number of windows, name."""
    groups = min_words - GROUP_WORDS + 1
    count = len(codes) - min_words + 1
    if count <= 0:
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty.astype(np.uint64)
    named = np.zeros(len(codes) - GROUP_WORDS + 1, np.uint64)
    for k in range(GROUP_WORDS):
        named = named * _U(_BASE) + codes[k : k + len(named)]
    named = _mixed(named)
    least = named[:count].copy()
    for k in range(1, groups):
        np.minimum(least, named[k : k + count], out=least)
    whole = np.ones(count + 1, bool)  # windows that lie within one text
    across = (begins[1:-1, None] - np.arange(1, min_words)).ravel()
    whole[across[(across >= 0) & (across < count)]] = False
    whole[count] = False
    opens = whole[:count].copy()
    opens[1:] &= ~whole[: count - 1] | (least[1:] != least[:-1])
    first = np.flatnonzero(opens)
    closes = whole[:count] & (~whole[1:] | np.append(least[1:] != least[:-1], True))
    length = np.flatnonzero(closes) + 1 - first
    pieces = -(-length // SEGMENT_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + nth * SEGMENT_WINDOWS
    length = np.minimum(np.repeat(length, pieces) - nth * SEGMENT_WINDOWS, SEGMENT_WINDOWS)
    return np.searchsorted(begins, start, side="right") - 1, start, length, least[start]


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self):
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _step(self, state: int, word) -> int:
        """The state reached over a known word, split off when longer sequences share it."""
        steps, link, length = self.steps, self.link, self.length
        target = steps[state][word]
        if length[target] == length[state] + 1:
            return target
        copy = len(steps)
        steps.append(dict(steps[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        link[target] = copy
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = copy
            state = link[state]
        return copy

    def add(self, words) -> None:
        """Add one sequence."""
        steps, link, length = self.steps, self.link, self.length
        last = 0
        for word in words:
            if word in steps[last]:
                last = self._step(last, word)
                continue
            new, state = len(steps), last
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = link[state]
            if state >= 0:
                link[new] = self._step(state, word)
            last = new

    def matches(self, words) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends there."""
        steps, link, length = self.steps, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in steps[state]:
                state = link[state]
                matched = length[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            yield matched


class _Shard:
    """The segments under one name, met in document order."""

    def __init__(self, min_words: int):
        self.min_words = min_words
        self.earlier: set[bytes] = set()
        self.waiting: list[bytes] = []
        self.automaton: SuffixAutomaton | None = None
        self.document = None

    def repeated(self, document: int, codes: bytes) -> list[tuple[int, int]]:
        """Runs of the segment's windows that documents before this one have: first window and count."""
        if document != self.document:
            for added in self.waiting:
                if added not in self.earlier:
                    self.earlier.add(added)
                    if self.automaton is not None:
                        self.automaton.add(np.frombuffer(added, np.uint32).tolist())
            self.waiting, self.document = [], document
        windows = len(codes) // 4 - self.min_words + 1
        if codes in self.earlier:
            return [(0, windows)]
        self.waiting.append(codes)
        if not self.earlier:
            return []
        if self.automaton is None:
            self.automaton = SuffixAutomaton()
            for added in self.earlier:
                self.automaton.add(np.frombuffer(added, np.uint32).tolist())
        runs: list[tuple[int, int]] = []
        for end, matched in enumerate(self.automaton.matches(np.frombuffer(codes, np.uint32).tolist())):
            if matched >= self.min_words:
                window = end - self.min_words + 1
                if runs and sum(runs[-1]) == window:
                    runs[-1] = (runs[-1][0], runs[-1][1] + 1)
                else:
                    runs.append((window, 1))
        return runs


def _names(docs: DataFrame, min_words: int) -> DataFrame:
    """``name, doc_id`` of every segment."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only_memory("passages")
        for batch in batches:
            codes, begins = word_codes(batch.column("text"))
            text, _, _, name = segments(codes, begins, min_words)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.record_batch({"name": name.view(np.int64), "doc_id": pa.array(ids[text], pa.int64())})
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(of_batches, "name bigint, doc_id bigint")


def _name_filter(names: DataFrame) -> np.ndarray:
    """The names as a bitmap of fixed size, built by Spark from partial bitmaps."""
    bit = F.pmod("name", F.lit(1 << FILTER_BITS)) + 1
    parts = names.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        out[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def _inside(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = names & _U((1 << FILTER_BITS) - 1)
    return (bits[at >> _U(3)] >> (at & _U(7)).astype(np.uint8)) & np.uint8(1) > 0


SEGMENT = "shard bigint, doc_id bigint, row_id bigint, start int, windows int, codes binary"
SPAN = "row_id bigint, start int, windows int"


def _routed_segments(docs: DataFrame, repeated, crowded, min_words: int) -> DataFrame:
    """Segments whose name several documents have, with their words' codes.

    Of equal segments met in one task, only the first document's keeps its
    codes; the others are known to be repeated and need no shard.
    """

    def cut(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        codes, begins = word_codes(batch.column("text"))
        text, start, length, name = segments(codes, begins, min_words)
        wanted = _inside(repeated.value, name)
        text, start, length, name = (a[wanted] for a in (text, start, length, name))
        split = _inside(crowded.value, name)
        times = np.where(split, length, 1)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text, name, alone = (np.repeat(a, times) for a in (text, name, split))
        start, length = np.repeat(start, times) + nth, np.where(alone, 1, np.repeat(length, times))
        content = _span_hashes(codes, start, start + length + min_words - 1)
        short = codes.astype(np.uint32)
        return {
            "shard": np.where(alone, content, name).view(np.int64),
            "doc_id": batch.column("doc_id").to_numpy(zero_copy_only=False)[text],
            "row_id": batch.column("row_id").to_numpy(zero_copy_only=False)[text],
            "start": (start - begins[text]).astype(np.int32),
            "windows": length.astype(np.int32),
            "content": content,
            "codes": np.array([short[a:b].tobytes() for a, b in zip(start, start + length + min_words - 1, strict=True)], object),
        }

    def fold(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        rows = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
        order = np.lexsort((rows["doc_id"], rows["content"]))
        content, document = rows["content"][order], rows["doc_id"][order]
        begins = np.flatnonzero(np.append(True, content[1:] != content[:-1])) if len(order) else order
        first = np.repeat(document[begins], np.diff(np.append(begins, len(order))))
        later = order[document > first]
        rows["codes"][later] = None
        rows["shard"][later] = rows["row_id"][later]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        names = ("shard", "doc_id", "row_id", "start", "windows", "codes")
        return pa.record_batch({n: pa.array(rows[n], t) for n, t in zip(names, types, strict=True)})

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only_memory("passages")
        held, count = [], 0
        for batch in batches:
            held.append(cut(batch))
            count += len(held[-1]["shard"])
            if count >= FOLD_SEGMENTS:
                yield fold(held)
                held, count = [], 0
        if held:
            yield fold(held)
        del held
        release_memory()

    return docs.select("doc_id", "row_id", "text").mapInArrow(of_batches, SEGMENT)


def _matched_spans(routed: DataFrame, min_words: int) -> DataFrame:
    """Stream every shard's segments in document order; the spans that earlier documents have."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only_memory("passages")
        shard, name = None, None
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for key, document, row, start, windows, codes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if codes is None:
                    runs = [(0, windows)]
                else:
                    if key != name or shard is None:
                        shard, name = _Shard(min_words), key
                    runs = shard.repeated(document, codes)
                for first, count in runs:
                    out[0].append(row)
                    out[1].append(start + first)
                    out[2].append(count)
            yield pa.record_batch({"row_id": pa.array(out[0], pa.int64()), "start": pa.array(out[1], pa.int32()), "windows": pa.array(out[2], pa.int32())})
        shard = None
        release_memory()

    return routed.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(of_batches, SPAN)


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    ``docs`` holds ``doc_id``, ``row_id`` (the same for equal rows only) and
    ``text`` as binary.  Returns ``row_id, start, windows``: the run covers
    the words from ``start`` to ``start + windows + min_words - 2``.
    """
    usable = docs.where("doc_id is not null and text is not null")
    seen = _names(usable, min_words).groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("times"))
    names = stored(seen.where("low < high").select("name", "times"), "repeated-names")
    context = docs.sparkSession.sparkContext
    repeated = context.broadcast(_name_filter(names))
    crowded = context.broadcast(_name_filter(names.where(F.col("times") > CROWDED_DOCUMENTS)))
    return _matched_spans(_routed_segments(usable, repeated, crowded, min_words), min_words)


def cut_words(text: bytes, spans: list[tuple[int, int]], min_words: int) -> tuple[bytes, int, int]:
    """``text`` without the words of the spans, its number of words, and how many went.

    A removed word takes the white space after it along; all else stays as it was.
    """
    if not spans:
        return text, len(text.split()), 0
    words = _WORD.findall(text)
    keep = np.ones(len(words), bool)
    for start, windows in spans:
        keep[start : start + windows + min_words - 1] = False
    lead = text[: len(text) - sum(map(len, words))]
    return lead + b"".join(w for w, k in zip(words, keep.tolist(), strict=True) if k), len(words), int((~keep).sum())


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space, compared as they are.
    A word goes when it lies in a window of ``min_words`` words that also
    starts in a document with a smaller id; windows are judged on the input,
    so chains of copies all refer to the first.  The first document keeps its
    passage, and repeats within one document stay.  A null text has no words
    and stays null; rows with a null id neither lose words nor cost others
    any.  Rows that repeat an id are one document in this respect.  Columns of
    the three names are replaced; all others stay.
    """
    names = ("kept_text", "n_words", "n_removed")
    rows = docs.drop(*names).select(
        F.struct(*(c for c in docs.columns if c not in names)).alias("row"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
    ).withColumn("row_id", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("doc_id", "row_id", "text"), min_words)
    spans = spans.groupBy("row_id").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))

    @F.arrow_udf("kept_text binary, n_words bigint, n_removed bigint")
    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = [
                cut_words(text or b"", list(zip(starts or (), windows or (), strict=True)), min_words)
                for text, starts, windows in zip(*(c.to_pylist() for c in columns), strict=True)
            ]
            kept, total, removed = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], list(names))
        release_memory()

    joined = rows.select("row", "row_id").join(spans, "row_id", "left")
    done = cut(F.col(f"row.`{text_column}`").cast("binary"), F.col("spans.start"), F.col("spans.windows"))
    return joined.select("row", done.alias("cut")).select(
        "row.*",
        F.when(F.col(f"row.`{text_column}`").isNotNull(), F.col("cut.kept_text").cast("string")).alias("kept_text"),
        "cut.n_words",
        "cut.n_removed",
    )

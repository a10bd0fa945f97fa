"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs, ordered by the score of the
piece that a pair would form and then from left to right, and merges the first
one until none is left.  Pieces never hold a space after another character, so
a text is encoded one space-led chunk at a time and repeated chunks are looked
up.  The agendas of a batch's new chunks are worked off together, one merge in
each chunk at a time, in numpy; only long chunks have a heap of their own.
What the agendas give is checked against the sentencepiece library, batch by
batch.
"""

from __future__ import annotations

import codecs
import re
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.common import only_memory

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Chunks remembered per Python worker, about 100 MB, and the longest of them.
REMEMBERED_CHUNKS = 400_000
REMEMBERED_LENGTH = 64
# Chunks up to this length share their merge rounds.
SHORT_CHUNK = 32
NO_PAIR = np.int32(2**31 - 1)

# The library writes one replacement character for every byte that is no part of a character.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder for one BPE model file's bytes, with byte fallback."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED_CHUNKS):
        self.remembered = remembered
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i))]
        self.pieces = {self.library.id_to_piece(i): i for i in plain}
        self.rank = {piece: -self.library.get_score(i) for piece, i in self.pieces.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that reach over a space")
        self.end = self.library.eos_id()
        self.known: dict[str, bytes] = {}
        self.texts = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.texts[self.library.unk_id()] = " ⁇ ".encode()
        self.spaced = {i for piece, i in self.pieces.items() if piece[0] == SPACE}
        self._tabulate_pairs()

    def _tabulate_pairs(self) -> None:
        """Symbols by number (pieces by id, then characters that only occur inside pieces) and what their pairs form."""
        number = dict(self.pieces)
        for char in sorted({c for piece in self.pieces for c in piece} - number.keys()):
            number[char] = len(self.texts) + len(number)
        self.of_char = np.full(0x110000, -1, np.int64)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        for b, i in enumerate(self.byte_ids[:128]):
            if self.of_char[b] < 0:
                self.of_char[b] = i  # a character of one byte and no piece
        pairs = {}
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = number.get(piece[:cut]), number.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_forms = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        order = {score: place for place, score in enumerate(sorted(set(self.rank.values())))}
        self.place = np.full(len(self.texts), NO_PAIR, np.int32)
        for piece, i in self.pieces.items():
            self.place[i] = order[self.rank[piece]]

    def _forms(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair forms and its place in the agenda's order."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        forms = self.pair_forms[at]
        return forms, np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.place[forms], NO_PAIR)

    def merge_together(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many short chunks at once: each round merges the first pair of every chunk's agenda.

        Returns all ids and how many each chunk has.  Every character must
        have a number.
        """
        symbols = self._numbered("".join(chunks))
        owner = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        finished = []
        forms, agenda = self._forms(symbols, np.append(symbols[1:], -1))
        agenda[np.append(owner[1:] != owner[:-1], True)] = NO_PAIR
        while len(owner):
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.repeat(np.minimum.reduceat(agenda, begins), np.diff(np.append(begins, len(owner))))
            done = first == NO_PAIR
            if done.any():
                finished.append((owner[done], symbols[done]))
                left = ~done
                owner, symbols, forms, agenda, first = (a[left] for a in (owner, symbols, forms, agenda, first))
                if not len(owner):
                    break
            best = np.flatnonzero(agenda == first)
            best = best[np.append(True, owner[best[1:]] != owner[best[:-1]])]
            symbols[best] = forms[best]
            stay = np.ones(len(owner), bool)
            stay[best + 1] = False
            owner, symbols, forms, agenda = (a[stay] for a in (owner, symbols, forms, agenda))
            best -= np.arange(len(best))  # one symbol has gone before each later one
            changed = np.concatenate([best, best[best > 0] - 1])
            after = np.minimum(changed + 1, len(owner) - 1)
            forms[changed], agenda[changed] = self._forms(symbols[changed], symbols[after])
            agenda[changed[(owner[after] != owner[changed]) | (after == changed)]] = NO_PAIR
        owner, symbols = (np.concatenate(parts) for parts in zip(*finished, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(chunks))

    def merge(self, chunk: str) -> list[int]:
        """Encode one chunk of any length with a heap as its agenda."""
        rank, symbols = self.rank, list(chunk)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = []
        for i in range(len(symbols) - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in rank:
                agenda.append((rank[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= len(symbols) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                longer = pair + symbols[k]
                if longer in rank:
                    heappush(agenda, (rank[longer], i, longer))
            h = before[i]
            if h >= 0:
                longer = symbols[h] + pair
                if longer in rank:
                    heappush(agenda, (rank[longer], h, longer))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            else:
                ids.extend(self.byte_ids[b] for b in symbol.encode("utf-8", "replace"))
        return ids

    def _numbered(self, text: str) -> np.ndarray:
        return self.of_char[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode words that follow a space and check the ids against the library's."""
        numbers = self._numbered("\n".join(words))
        strange = set() if (numbers >= 0).all() and (numbers < len(self.texts)).all() else {
            w for w in words if w and not (0 <= (n := self._numbered(w)).min() and n.max() < len(self.texts))
        }
        alone = [w for w in words if len(w) >= SHORT_CHUNK or w in strange]
        shared = [w for w in words if not (len(w) >= SHORT_CHUNK or w in strange)]
        coded = [self.merge(SPACE + w) for w in alone]
        ids = np.fromiter(chain.from_iterable(coded), np.int32)
        counts = np.array([len(c) for c in coded], np.int64)
        if shared:
            more, more_counts = self.merge_together([SPACE + w for w in shared])
            ids, counts = np.concatenate([ids, more.astype(np.int32)]), np.concatenate([counts, more_counts])
        # The library puts a leading space before a text, but not before an empty one.
        expected = [e if w else self.merge(SPACE) for w, e in zip(alone + shared, self.library.encode(alone + shared, num_threads=1), strict=True)]
        if list(map(len, expected)) != counts.tolist() or (np.fromiter(chain.from_iterable(expected), np.int32) != ids).any():
            raise ValueError("the merged ids differ from the sentencepiece library's")
        data, ends = ids.tobytes(), (np.cumsum(counts) * 4).tolist()
        return {w: data[a:b] for w, a, b in zip(alone + shared, [0, *ends], ends, strict=False)}

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts, each closed by the end id, and the offsets of the texts."""
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif "  " in text or text[0] == " " or SPACE in text:
                split.append([chunk[1:] for chunk in CHUNK.findall(SPACE + text.replace(" ", SPACE))])
            else:
                split.append(text.split(" "))
        if len(self.known) > self.remembered:
            # Frequent chunks came first, so the older half is the one worth keeping.
            self.known = dict(islice(self.known.items(), self.remembered // 2))
        known = self.known
        new = set().union(*split).difference(known)
        learned = self.learn(list(new)) if new else {}
        known.update((w, ids) for w, ids in learned.items() if len(w) <= REMEMBERED_LENGTH)
        end = np.int32(self.end).tobytes()
        coded = []
        for words in split:
            try:
                coded.append(b"".join(map(known.__getitem__, words)) + end)
            except KeyError:
                coded.append(b"".join([known[w] if w in known else learned[w] for w in words]) + end)
        offsets = np.zeros(len(coded) + 1, np.int64)
        np.cumsum([len(c) // 4 for c in coded], out=offsets[1:])
        return np.frombuffer(b"".join(coded), np.int32), offsets

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control ids are silent and the leading space is dropped."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each-byte")
        first = next((i for i in ids if self.texts[i]), None)
        return text[1:] if first in self.spaced else text


def _codec(model, remembered: int = REMEMBERED_CHUNKS) -> PieceCodec:
    """The worker's codec for a broadcast model, built once."""
    key, data = model.value
    return only_memory(("pieces", key, remembered), lambda: PieceCodec(data, remembered))


def broadcast_model(spark: SparkSession, path: str):
    """A vocabulary file's bytes for the workers; its size does not depend on the data."""
    with open(path, "rb") as file:
        model = file.read()
    return spark.sparkContext.broadcast((hash(model), model))


def encode_pieces(text: Column, model) -> Column:
    """Ids of a text column as an array, closed by the end id; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = _codec(model).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    return of_batch(text)


def recode_pieces(text: Column, model, remembered: int = REMEMBERED_CHUNKS // 4) -> Column:
    """A struct of a text's ``ids``, as :func:`encode_pieces` gives them, and the ``decoded`` text.

    One Python worker does both, so only one holds the vocabulary.  It remembers
    fewer chunks than where encoding is all there is to do: this costs some time
    and leaves memory to the stages around it.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def of_batch(texts: pa.Array) -> pa.Array:
        codec = _codec(model, remembered)
        ids, offsets = codec.encode(texts.to_pylist())
        decoded = [codec.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return of_batch(text)


def decode_pieces(ids: Column, model) -> Column:
    """The text of an array of ids; null for a null array."""

    @F.arrow_udf("string")
    def of_batch(lists: pa.Array) -> pa.Array:
        decode = _codec(model).decode
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        spans = zip(offsets[:-1], offsets[1:], lists.is_valid().to_pylist(), strict=True)
        return pa.array([decode(values[a:b].tolist()) if valid else None for a, b, valid in spans], pa.string())

    return of_batch(ids)

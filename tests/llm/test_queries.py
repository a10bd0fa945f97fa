"""The corpus queries over a small stored corpus, every column against a plain computation."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from crawlframe.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"word{i}" for i in range(40))
TEXTS = {
    1: PASSAGE,
    2: PASSAGE,
    3: "An opening of its own.\n" + " ".join(PASSAGE.split()[5:30]) + "\nand an end",
    4: None,
    5: "",
    6: " \t\n",
    7: "one",
    8: "a<|endoftext|>b </s> <unk>",
    9: "Über die  Straße nach 東京 🚀\r\n# $5 | <b>",
    10: "the same line here again\nthe same line here again\n\n" * 3,
    -11: "less than nothing " * 9,
}


@pytest.fixture()
def tables(documents, scratch):
    documents([(i, text) for i, text in TEXTS.items()]).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def words(text):
    return WORD.findall(text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df, *columns):
    """The named columns, by their first one."""
    found = {row[0]: tuple(row)[1:] for row in df.select(*columns).collect()}
    assert len(found) == df.count()
    return found


def windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def covered(items, size, chosen):
    """Positions in windows that are chosen."""
    return {i + k for i, window in enumerate(windows(items, size)) if chosen(window) for k in range(size)}


def test_near_duplicates(spark, tables):
    prints = {}
    for i, text in TEXTS.items():
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = windows(found, 3) or ([tuple(found)] if found else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = min(component[a], component[b])
    want = {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert rows(queries.near_duplicates(spark, tables), "doc_id", "fingerprint", "component_id") == want


def test_repeated_passages(spark, tables):
    first = {}
    for i in sorted(TEXTS):
        for window in windows(words(TEXTS[i]), 13):
            first.setdefault(window, i)
    want = {}
    for i, text in TEXTS.items():
        found = words(text)
        gone = covered(found, 13, lambda window: first[window] < i)
        want[i] = (len(found), len(gone), digest(" ".join(w for k, w in enumerate(found) if k not in gone)))
    assert want[2][1] == 40 and want[3][1] == 25
    assert rows(queries.repeated_passages(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_quality_measures(spark, tables):
    want = {}
    for i, text in TEXTS.items():
        found = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        times = Counter(windows(found, 5))
        repeated = len(covered(found, 5, lambda window: times[window] > 1))
        failed = len(found) < 10 or 100 * repeated > 20 * len(found)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want[i] = (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), repeated, failed)
    verdicts = queries.quality_verdicts(spark, tables)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows(verdicts, "doc_id", *columns) == want
    assert verdicts.where("base_failed and kept").isEmpty()


def test_piece_encodings(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    want = {}
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_eos=True)
        want[i] = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
    assert rows(queries.piece_encodings(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_token_files(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER))
    want, start = {}, 0
    for i in sorted(TEXTS):
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows(queries.token_files(spark, tables), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_nearest_embeddings(spark, scratch):
    draw = np.random.default_rng(5)
    vectors = {i: [float(x) for x in draw.integers(-3, 4, 6) / 7] for i in range(90, 320)}
    odd = {400: None, 500: [float("nan")] * 6, 401: [None] + [0.5] * 5}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<float>")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: np.floor(1024 * np.array(v, "f4").astype("f8")).astype(int) for i, v in vectors.items()}
    want = []
    for query in (100, 200, 300):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = queries.nearest_embeddings(spark, scratch).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == want

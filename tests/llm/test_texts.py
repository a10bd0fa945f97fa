"""Operators on single texts: languages, toxicity, codecs, token files, quality, mixing and totals."""

import hashlib
import os
import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from crawlframe.llm import language_id, mixing, packed_ids, piece_codec, quality, token_rollup, toxicity

SYLLABLES = {"xa": "ka ro mi tu ".split(), "xb": "sche ung ber eit".split(), "xc": "ção ões inh ais".split()}


def made_up_text(pick, lang, words=60):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart(spark, documents):
    pick = random.Random(1)
    train = documents([(i, made_up_text(pick, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)] + [(900, None, "xa"), (901, "text", None)])
    model = language_id.fit_language_model(train)
    rows = [(i, made_up_text(pick, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 10)]
    odd = [(100, None), (101, ""), (102, "12 34 !?"), (103, "жук лес " * 30), (104, rows[0][1] * 300)]
    found = {r.doc_id: r.found for r in documents(rows + odd).select("doc_id", language_id.language(F.col("text"), model).alias("found")).collect()}
    assert all(found[i].lang == lang and not found[i].rejected for i, _, lang in rows)
    assert all(found[i] == ("und", 0.0, True) for i in (100, 101, 102))
    assert found[103].rejected and found[104].lang == "xa"
    assert language_id.fit_language_model(documents([])) is None
    assert documents(rows).select(language_id.language(F.col("text"), None)["lang"].alias("l")).distinct().collect() == [("und",)]


def test_a_language_of_copies_is_learned(spark, documents):
    """Made-up texts: a few hundred different ones of one language, many copies of ten of another."""
    english = [(i, f"the river and the house number {i} are near the old town", "en") for i in range(300)]
    german = [(1000 + i, f"der Fluss und das Haus mit der Nummer {i % 10} liegen nahe der Stadt", "de") for i in range(5000)]
    model = language_id.fit_language_model(documents(english + german), training_texts=100)
    asked = documents([(1, "das Haus liegt nahe der Stadt"), (2, "the house is near the town")])
    found = asked.select("doc_id", language_id.language(F.col("text"), model)["lang"]).collect()
    assert dict(map(tuple, found)) == {1: "de", 2: "en"}


def test_names_of_special_tokens_are_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = ["a<|endoftext|>b", "<|endoftext|>", "one <|endoftext|> two", "<|endoftext |>", "plain  text \n here", None]
    fresh = tokenizers.Tokenizer.from_str(definition)
    expected = [fresh.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.WordEncoder(definition).encode(texts)] == expected


def test_ordinary_words_go_straight_to_the_tokenizers_model(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = packed_ids.WordEncoder(file.read())
    texts = ["Õhtul käis ta poes, 12 korda!\nSiis (lõpuks) koju.", "Жук ползёт;", "a"]
    expected = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    whole = []
    monkeypatch.setattr(encoder, "_encode_whole", whole.append)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    assert whole == []


def test_term_finder_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    pick = random.Random(6)
    terms = {"abcab$": 1, "bbaac$": 1, "cac$": 0, "ccbb": 0}
    finder = toxicity.TermFinder(terms)
    for _ in range(3000):
        word = "".join(pick.choices("abc", k=pick.randint(0, 8)))
        want = word.startswith("ccbb") or any(t.endswith("$") and distance(word, t[:-1]) <= e for t, e in terms.items())
        assert (finder.find(word) is not None) == want, word


def test_toxicity_learns_terms_misspellings_and_quotation(spark, documents):
    # Made-up insults in made-up prose.
    pick = random.Random(3)
    rows, labels = [], []
    for i in range(240):
        words = made_up_text(pick, "xa").split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(pick.randrange(60), pick.choice(["blorgface", "snizzwit"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    labels += [(500, None), (None, 1), (1, 0)]
    model = toxicity.fit_toxicity_model(documents(rows), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert set(model.terms) == {"blorgface$", "snizzwit$"}
    calm = made_up_text(pick, "xa")
    texts = [(0, None), (1, ""), (2, calm), (3, f"blorgface {calm} snizzwitt blorg"), (4, f'{calm} he said "blorgface" {calm}'), (5, f"{calm} blorgface {calm}")]
    got = {r.doc_id: r.found for r in documents(texts).select("doc_id", toxicity.toxicity("text", model).alias("found")).collect()}
    assert got[0].score == got[1].score == got[2].score < 0.3 < got[3].score
    assert got[3].terms_found == 2 and got[4].score < got[5].score
    empty = toxicity.fit_toxicity_model(documents([]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert empty.terms == {}


def test_stems_of_clean_texts_tell_when_repeated(spark, documents):
    # A made-up stem that toxic texts repeat and every sixth clean text has once.
    pick, endings = random.Random(5), cycle("abcdefghij")
    rows, labels = [], []
    for i in range(240):
        toxic = i % 4 == 0
        words = made_up_text(pick, "xa").split()
        for _ in range(3 if toxic else i % 6 == 1):
            words.insert(pick.randrange(60), "vrombel" + next(endings))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    model = toxicity.fit_toxicity_model(documents(rows), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert model.terms == {} and set(model.repeated_terms) == {"vrombel"}
    calm = made_up_text(pick, "xa")
    assert model.hits(f"{calm} vrombela") == (0.0, 0)
    assert model.score(model.hits(f"vrombela {calm} vrombelb")[0]) > 0.3 > model.score(0.0)


def test_toxicity_scores_do_not_depend_on_the_size_of_the_table(spark, documents):
    # A made-up insult that most toxic texts repeat; one toxic and one clean text have it once.
    pick = random.Random(8)
    times = [4] * 59 + [1, 1] + [0] * 539
    small = documents([(i, " ".join([made_up_text(pick, "xa", 12)] + ["blorgface"] * n)) for i, n in enumerate(times)])
    copies = spark.range(20).withColumnRenamed("id", "copy")
    large = small.crossJoin(copies).select((F.col("doc_id") * 20 + F.col("copy")).alias("doc_id"), F.concat_ws(" ", "text", "copy").alias("text"))
    scores = []
    for docs, size in ((small, 1), (large, 20)):
        model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") < 60 * size).cast("int").alias("toxic")))
        assert set(model.terms) == {"blorgface$"}
        scores.append([model.score(total) for total in (0.0, 1.0, 2.0)])
    assert scores[1] == pytest.approx(scores[0], abs=0.03)


def test_rare_languages_get_toxic_terms(spark, documents):
    # Made-up insults; one toxic text in sixty is in the second language.
    pick = random.Random(4)
    kinds = [("xa", "blorgface", 1)] * 708 + [("xb", "snizzwit", 1)] * 12 + [("xa", "", 0)] * 1400 + [("xb", "", 0)] * 24
    docs = documents([(i, f"{made_up_text(pick, lang, 12)} {insult}") for i, (lang, insult, _) in enumerate(kinds)])
    labels = spark.createDataFrame([(i, toxic) for i, (*_, toxic) in enumerate(kinds)], "doc_id bigint, toxic int")
    assert {"blorgface$", "snizzwit$"} <= set(toxicity.fit_toxicity_model(docs, labels).terms)


ODD_TEXTS = ["", " ", "  ", "a", "  a  b ", "a\nb", "\x00a", "▁a", "a▁b", "</s>x<s>", "<|endoftext|>", "ﬁ é́ 😀", "\t\t", "it's  \n done \n", "w" * 3000, "a " * 500 + " "]


def odd_texts(count):
    pick = random.Random(9)
    parts = list(" \n\tabcé한😀▁'.,19") + ["the ", " of", "  ", " ", "\xa0"]
    return ODD_TEXTS + ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(count)]


def test_piece_codec_equals_the_library(spark, documents):
    model = piece_codec.broadcast_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = piece_codec.PieceCodec(model.value[1]).library
    texts = odd_texts(1500)
    coded = documents(list(enumerate([*texts, None]))).select("doc_id", piece_codec.encode_pieces(F.col("text"), model).alias("ids"))
    for row in coded.withColumn("decoded", piece_codec.decode_pieces(F.col("ids"), model)).collect():
        ids = library.encode((texts + [""])[row.doc_id], add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids), row


def test_encoded_corpus_tells_what_its_ids_decode_to(spark, documents):
    model = piece_codec.broadcast_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = piece_codec.PieceCodec(model.value[1]).library
    for row in corpus_pipeline.encode(spark, documents(list(enumerate(ODD_TEXTS))), "").collect():
        assert row.decoded_sha256 == hashlib.sha256(library.decode(row.ids).encode()).hexdigest(), row


@pytest.mark.parametrize("width", [1, 7, 8, 11, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, np.uint64).astype("<u4")
    packed = packed_ids.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for start, count in ((0, 1001), (3, 50), (1000, 1), (5, 0)):
        assert (packed_ids.unpack(packed, width, start, count) == ids[start : start + count]).all()


def test_token_files_hold_what_the_library_gives(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(packed_ids, "BLOCK_IDS", 2000)
    tokenizer = packed_ids.broadcast_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library = packed_ids.WordEncoder(tokenizer.value[1]).library
    texts = odd_texts(700)
    rows = [(7 * i % 5003, t) for i, t in enumerate([*texts, None])]
    path = os.path.join(scratch, "ids")
    packed_ids.write_token_files(documents(rows), path, tokenizer, 50257, 0)
    got = {r.doc_id: r for r in packed_ids.read_token_files(spark, path).collect()}
    everything, start = [], 0
    for doc_id, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, ids), text
        everything += ids
        start += len(ids)
    assert packed_ids.read_id_span(spark, path, 1500, 4000).tolist() == everything[1500:5500]


def test_quality_measures_and_verdicts(spark, documents):
    pick = random.Random(2)
    prose = ". ".join(made_up_text(pick, "xa", 12).capitalize() for _ in range(8))
    line = made_up_text(pick, "xb", 9)
    rows = [(0, None), (1, ""), (2, prose), (3, "\n".join([line] * 3 + [prose])), (4, prose.replace(" ", " %%% ")), (5, prose.upper()), (6, "a b c d e " * 2 + prose), (7, "x " * 40)]
    judged = quality.quality_cascade(documents(rows).withColumn("kept", F.lit(1)))
    got = {r.doc_id: r for r in judged.collect()}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        row = got[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered)), doc_id
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert got[2].kept and not got[4].kept and not got[5].kept and got[3].n_dup_lines == 2
    assert got[4].rejected_by == "symbols" and got[4].n_symbols == prose.count(" ") * 3
    assert quality.quality_cascade(documents([])).count() == 0


def test_mix_meets_its_targets(spark, documents):
    pick = random.Random(7)
    sources = {None: 300, "a": 600, "b": 200, "ç": 5, "d": 100}
    rows = [(len(s or "") * 10000 + 1000 * k + i, "w " * pick.randint(0, 30), None, s) for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    mix = mixing.mix_sources(documents(rows))
    first = {r.doc_id: r for r in mix.collect()}
    assert len(first) == len(rows) and all(0 <= r.copies <= 3 for r in first.values())
    size, taken, target = Counter(), Counter(), {}
    for doc_id, text, _, source in rows:
        row = first[doc_id]
        assert row.size == text.count("w")
        size[source] += row.size
        taken[source] += row.size * row.copies
        target[source] = row.target
    order = ["a", "b", "d", "ç", None]
    weight = dict(zip(order, (1, 2, 3, 1, 2)))
    open_sources, left = set(order), sum(size.values())
    while True:
        rate = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if rate * weight[s] > 3 * size[s]}
        if not full:
            break
        open_sources -= full
        left -= sum(3 * size[s] for s in full)
    for s in order:
        assert target[s] == pytest.approx(rate * weight[s] if s in open_sources else 3 * size[s])
        assert abs(taken[s] - target[s]) <= 30
    again = mixing.mix_sources(documents(rows[::-1]).repartition(5))
    assert {r.doc_id: r.copies for r in again.collect()} == {i: r.copies for i, r in first.items()}
    corpus = Counter(r.doc_id for r in mixing.mixed_corpus(documents(rows)).collect())
    assert corpus == Counter({i: r.copies for i, r in first.items() if r.copies})
    assert mixing.mix_sources(documents([])).count() == 0


def test_totals_follow_inserts_deletes_and_revisions(spark, scratch):
    schema = "change string, source string, lang string, tokenizer string, tokens bigint, old_tokens bigint"
    store = os.path.join(scratch, "totals")
    changes = lambda *rows: spark.createDataFrame(list(rows), schema)
    first = changes(("insert", "a", "xa", "t1", 10, None), ("insert", "a", "xa", "t1", 5, None), ("insert", None, None, "t1", None, None), ("other", "a", "xa", "t1", 99, None))
    assert token_rollup.commit_batch(first, store, "day-1")
    assert not token_rollup.commit_batch(first, store, "day-1")
    assert token_rollup.commit_batch(changes(("delete", "a", "xa", "t1", 5, None), ("revise", "a", "xa", "t1", 12, 10), ("insert", "b", "xa", "t2", 1, None)), store, "day-2")
    assert token_rollup.commit_batch(changes(("delete", "b", "xa", "t2", 1, None)), store, "day-3")
    got = {tuple(r) for r in token_rollup.token_totals(spark, store).collect()}
    assert got == {("a", "xa", "t1", 1, 12), (None, None, "t1", 1, 0)}
    with pytest.raises(ValueError):
        token_rollup.commit_batch(first, store, "../elsewhere")
    assert token_rollup.token_totals(spark, os.path.join(scratch, "none")).count() == 0



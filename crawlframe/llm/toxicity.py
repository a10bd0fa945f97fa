"""Toxicity by a learned lexicon, misspellings included.

Terms are whole words or word stems that occur in toxic training texts and
hardly anywhere else.  They form a trie, and a word is looked up by running
the trie and the Levenshtein automata of all its terms at once: a state is the
set of trie nodes still within reach, each with the edits spent, and states
are built as words need them.  What surrounds a hit decides its weight: a term
that is quoted or reported counts less than one that is used.  Stems that
clean texts have now and then, but toxic ones again and again, count where
they occur twice or more.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import only_memory, stored

# A term occurs in this many toxic texts, and this share of its texts is toxic.
MIN_TEXTS, MIN_PURITY = 5, 0.97
SHORTEST_STEM, LONGEST_STEM = 4, 16
# The purity asked of stems that count only when repeated, among texts that repeat them.
REPEATED_PURITY = 0.8
# Terms of this length may be misspelled by one edit.
FUZZY_LENGTH = 5
END = "$"
# Stems that a task counts before it passes them on.
COUNTED_STEMS = 200_000

# Labelled texts that the model learns from, about and at most on average.
TRAINING_TEXTS = 30_000
# Words whose terms a task remembers.
REMEMBERED_WORDS = 200_000

WORD = re.compile(r"\w+")
CONTEXT_CHARS = 60
QUOTED_WEIGHT = 0.3
QUOTES = "\"“”„«»‹›"
# Words that introduce what somebody else said.
REPORTING = re.compile(r"\b(said|says|wrote|writes|called|calls|quote[ds]?|the word|sagte|schrieb|nannte|dit|écrit|dijo|escribió)\b")


class TermFinder:
    """The lexicon's trie, run together with the Levenshtein automata of its terms.

    ``terms`` maps a term to the edits it allows.  A term that ends in ``$``
    is a whole word, any other is a stem that may go on.
    """

    def __init__(self, terms: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.allowed = [0]
        for term, edits in sorted(terms.items()):
            node = 0
            self.allowed[0] = max(self.allowed[0], edits)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.allowed.append(0)
                node = self.children[node][char]
                self.allowed[node] = max(self.allowed[node], edits)
            self.term[node] = term
        self.edits = terms
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[str | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a set of nodes with their least edits, after adding letters that the word may lack."""
        waiting = list(nodes)
        while waiting:
            node = waiting.pop()
            for char, child in self.children[node].items():
                spent = nodes[node] + 1
                if char != END and spent <= self.allowed[child] and spent < nodes.get(child, 99):
                    nodes[child] = spent
                    waiting.append(child)
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(nodes)
            self.moves.append({})
            hits = [(e, self.term[n]) for n, e in nodes.items() if self.term[n] and e <= self.edits[self.term[n]]]
            self.found.append(min(hits)[1] if hits else None)
        return self.numbers[key]

    def _move(self, state: int, char: str) -> int:
        """Where a letter leads: -1 when no term is within reach."""
        nodes: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            if spent <= self.allowed[node] and spent < nodes.get(node, 99):
                nodes[node] = spent

        for node, spent in self.sets[state].items():
            if char != END:
                reach(node, spent + 1)
            for letter, child in self.children[node].items():
                if letter == char or END not in (letter, char):
                    reach(child, spent + (letter != char))
        self.moves[state][char] = target = self._state(nodes) if nodes else -1
        return target

    def find(self, word: str) -> str | None:
        """The term that a lower-case word is, misspells or begins with."""
        state, moves, found = self.start, self.moves, self.found
        for char in word + END:
            step = moves[state].get(char)
            state = self._move(state, char) if step is None else step
            if state < 0:
                return None
            if found[state] is not None:
                return found[state]
        return None


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a hit quote or report it."""
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    open_quote = sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)
    return open_quote or REPORTING.search(before) is not None


@dataclass
class ToxicityModel:
    """A lexicon with term weights and the curve from a text's sum of hits to a score."""

    terms: dict[str, int] = field(default_factory=dict)
    base: float = -4.0
    slope: float = 0.0
    repeated_terms: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.finder = TermFinder(self.terms)
        self.repeated_finder = TermFinder(self.repeated_terms)
        self.words: dict[str, str | None] = {}

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.base, self.slope, self.repeated_terms)

    def hits(self, text: str | None) -> tuple[float, int]:
        """The weighted sum of hits in a text, and how many there are."""
        if not text or not (self.terms or self.repeated_terms):
            return 0.0, 0
        lower, words = text.lower(), self.words
        distinct = set(WORD.findall(lower))
        if len(words) > REMEMBERED_WORDS:
            words.clear()
        new = distinct.difference(words)
        find, find_repeated = self.finder.find, self.repeated_finder.find
        words.update((w, find(w) or find_repeated(w)) for w in new)
        bad = {w for w in distinct if words[w] is not None}
        if bad and self.repeated_terms:
            times = Counter(words[w] for w in WORD.findall(lower) if w in bad)
            bad = {w for w in bad if words[w] in self.terms or times[words[w]] > 1}
        if not bad:
            return 0.0, 0
        total, count = 0.0, 0
        for match in WORD.finditer(lower):
            if match.group() in bad:
                total += QUOTED_WEIGHT if quoted(lower, *match.span()) else 1.0
                count += 1
        return total, count

    def score(self, total: float) -> float:
        return 1 / (1 + math.exp(-self.base - self.slope * math.log1p(total)))


def choose_terms(pure: dict[str, int]) -> dict[str, int]:
    """Terms and the edits they allow, from stems of toxic texts and how many of these have them.

    A stem is followed to longer ones as long as nearly all its toxic texts
    go along, so ``idio`` becomes the whole word ``idiot``, while a stem with
    many endings stays one.
    """
    longer: dict[str, str] = {}
    for stem, toxic in sorted(pure.items()):
        parent = stem[:-1]
        if parent in pure and toxic > 0.8 * pure[parent]:
            longer[parent] = stem
    terms = {}
    for stem in sorted(pure, key=len):
        if not any(stem[:n] in pure for n in range(1, len(stem))):
            while stem in longer:
                stem = longer[stem]
            terms[stem] = int(len(stem.rstrip(END)) >= FUZZY_LENGTH and stem.endswith(END))
    return terms


@lru_cache(20_000)
def _stems(word: str) -> tuple[str, ...]:
    """The stems of a word, one letter longer than terms get, as a misspelling may be."""
    ended = word + END
    return tuple(ended[:n] for n in range(SHORTEST_STEM, min(len(ended), LONGEST_STEM + 1) + 1))


def stem_times(text: str) -> Counter:
    """How often a text has each stem."""
    return Counter(chain.from_iterable(map(_stems, WORD.findall(text.lower()))))


def _stem_counts(labelled: DataFrame) -> DataFrame:
    """How many ``toxic`` and ``clean`` texts have each stem, and how many have it ``_again``."""
    names = ["clean", "toxic", "clean_again", "toxic_again"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in names]

        def counted() -> Iterator[pa.RecordBatch]:
            for name, found in zip(names, counts, strict=True):
                columns = [pa.array(list(found), pa.string()), pa.array([name] * len(found), pa.string()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["stem", "name", "texts"])
                found.clear()

        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True):
                times = stem_times(text)
                counts[toxic].update(times.keys())
                counts[toxic + 2].update([stem for stem, n in times.items() if n > 1])
                if sum(map(len, counts)) > COUNTED_STEMS:
                    yield from counted()
        yield from counted()

    parts = labelled.select("toxic", "text").mapInArrow(count, "stem string, name string, texts bigint")
    return parts.groupBy("stem").agg(*(F.sum(F.when(F.col("name") == n, F.col("texts")).otherwise(0)).alias(n) for n in names))


def _pure(counts: DataFrame, share: float, purity: float, again: str = "") -> dict[str, int]:
    """Stems that occur in toxic texts and hardly anywhere else, with the number of these texts.

    ``share`` of all texts are toxic.  Among many rare stems some are in toxic
    texts only by chance, so the evidence asked for grows with the logarithm
    of their number.
    """
    toxic, clean = F.col(f"toxic{again}"), F.col(f"clean{again}")
    texts = toxic + clean
    evidence = toxic * F.log(toxic / texts / share) + clean * F.log(F.greatest(clean, F.lit(1)) / texts / max(1 - share, 1e-9))
    enough = F.when(toxic >= MIN_TEXTS, evidence > math.log(max(1, counts.count())))
    telling = enough & (toxic >= purity * texts) & (F.length("stem") <= LONGEST_STEM)
    return {row.stem: row.texts for row in counts.where(telling).select("stem", toxic.alias("texts")).collect()}


def _exact_where_ambiguous(terms: dict[str, int], counts: DataFrame, pure: dict[str, int]) -> dict[str, int]:
    """The terms, without edits for those whose near misses are ordinary words of clean texts."""
    finder = TermFinder(terms)

    @F.arrow_udf("string")
    def nearest(words: pa.Array) -> pa.Array:
        return pa.array([finder.find(w.rstrip(END)) for w in words.to_pylist()], pa.string())

    words = counts.where(F.col("stem").endswith(END) & (F.col("clean") > 0))
    missed = words.select(nearest("stem").alias("term"), "clean").where("term is not null")
    clean = {row.term: row.clean for row in missed.groupBy("term").agg(F.sum("clean").alias("clean")).collect()}
    return {term: edits if clean.get(term, 0) <= max(1, (1 - MIN_PURITY) * pure[term]) else 0 for term, edits in terms.items()}


def _labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, training_texts: int) -> DataFrame:
    """``toxic`` and ``text`` of about ``training_texts`` labelled texts; of copies, only the one with the least id.

    Both labels are sampled alike, so their shares stay true.  The sampled ids
    go to the texts, which are never shuffled, and the sample is stored.
    """
    share = min(1.0, training_texts / max(rows, 1))
    picked = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    ids = labels.where(picked if share < 1 else F.lit(True))
    sample = stored(docs.join(F.broadcast(ids), "id"), "labelled-texts")  # as many ids as the sample has texts
    firsts = sample.groupBy(F.xxhash64("text")).agg(F.min(F.struct("id", "toxic")).alias("first")).select("first.*")
    return sample.join(F.broadcast(firsts.distinct()), ["id", "toxic"])


def _fit_curve(totals: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the logarithm of the hits, lightly held back.

    ``texts`` says how many texts have each pair of total and label.  The
    curve is held back in proportion to them, so only their shares matter.
    """
    held = 1e-5 * texts.sum()
    x = np.stack([np.ones(len(totals)), np.log1p(totals)], axis=1)
    beta = np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (texts * (toxic - p)) - held * beta
        curve = (x * (texts * p * (1 - p))[:, None]).T @ x + held * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(max(0.0, beta[1]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_texts: int = TRAINING_TEXTS,
) -> ToxicityModel:
    """Learn the lexicon and the score's curve from texts labelled 0 or 1.

    ``labels`` has an id and a label.  A random ``training_texts`` of the labelled
    texts are used, or all if there are fewer; a term needs a number of toxic
    texts, not a share, so rare languages and topics get terms too.  Copies
    count once and rows without text or label are ignored.  Without toxic
    texts the model has no terms and scores every text alike.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows, share = marked.agg(F.count("*"), F.avg("toxic")).first()
    if not share:
        return ToxicityModel()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    labelled = _labelled_texts(texts, marked, rows, training_texts)
    telling = (F.col("toxic") >= MIN_TEXTS) | F.col("stem").endswith(END)
    counts = stored(_stem_counts(labelled).where(telling), "stem-counts")
    pure = _pure(counts, share, MIN_PURITY)
    terms = _exact_where_ambiguous(choose_terms(pure), counts, pure)
    repeated = {stem: 0 for stem in choose_terms(_pure(counts, share, REPEATED_PURITY, "_again")) if stem not in terms}
    draft = ToxicityModel(terms, repeated_terms=repeated)
    hits = labelled.select("toxic", F.round(toxicity("text", draft)["hits"], 1).alias("hits"))
    scored = hits.groupBy("hits", "toxic").count().orderBy("hits", "toxic").toPandas().astype(float)
    return ToxicityModel(terms, *_fit_curve(scored["hits"].to_numpy(), scored["toxic"].to_numpy(), scored["count"].to_numpy()), repeated)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1), ``hits`` (weighted) and ``terms_found`` for a text column.

    Null and empty texts have no hits and get the score of such texts.
    """

    @F.arrow_udf("score double, hits double, terms_found int")
    def of_batch(texts: pa.Array) -> pa.Array:
        only_memory("toxicity")
        found = [model.hits(t) for t in texts.to_pylist()]
        columns = [
            pa.array([model.score(total) for total, _ in found], pa.float64()),
            pa.array([total for total, _ in found], pa.float64()),
            pa.array([count for _, count in found], pa.int32()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "hits", "terms_found"])

    return of_batch(text)

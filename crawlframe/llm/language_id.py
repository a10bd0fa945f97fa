"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character n-grams, weighted by TF-IDF and
normalised.  Every language is described by a few centroids, found by
spherical k-means among its own training texts, so that prose, lists and
headlines of one language need not share one average.  A text gets the
language of the centroid with the highest cosine; it is flagged as rejected
when it lies farther from that centroid than texts of the language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import stored

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 4
# Training looks at about this many texts of each language at most.
TRAINING_TEXTS = 400
# A text is rejected when its distance exceeds that of its language's farthest training text by this factor.
REJECTION_FACTOR = 1.25
PIECE_CHARS = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the text's character 1- to 3-grams; all zero when it has no letter.

    Case is ignored; digits, punctuation and white space all count as one
    separator.
    """
    counts = np.zeros(DIMENSIONS, np.float32)
    if not text or not any(map(str.isalpha, text)):
        return counts
    for start in range(0, len(text), PIECE_CHARS):
        points = np.frombuffer(text[start : start + PIECE_CHARS].lower().encode("utf-32-le", "replace"), np.uint32)
        points = np.where((points > 127) | ((points >= 97) & (points <= 122)), points, np.uint32(32))
        hashes = np.zeros(len(points), np.uint32)
        for n, factor in enumerate(_FACTORS):
            if len(points) <= n:
                break
            hashes = hashes[: len(points) - n] + points[n:] * factor
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount((mixed >> np.uint32(20)).astype(np.intp), minlength=DIMENSIONS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids of known languages; rows of ``centroids`` have length 1."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each row of n-gram counts."""
        cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        cosine = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        blank = ~counts.any(axis=1)
        names = np.where(blank, UNKNOWN, np.array(self.languages, object)[best])
        return names, np.where(blank, 0.0, cosine), blank | (1 - cosine > self.radii[best] * REJECTION_FACTOR)


def _cluster(vectors: np.ndarray, count: int) -> tuple[np.ndarray, float]:
    """Spherical k-means from well-spread seeds; centroids and how far members lie from theirs at most."""
    seeds = [0]
    while len(seeds) < min(count, len(vectors)):
        seeds.append(int((vectors @ vectors[seeds].T).max(axis=1).argmin()))
    centroids = vectors[seeds]
    for _ in range(10):
        member = (vectors @ centroids.T).argmax(axis=1)
        used = [k for k in range(len(centroids)) if (member == k).any()]
        centroids = _unit(np.stack([vectors[member == k].mean(axis=0) for k in used]))
    return centroids, float(1 - (vectors @ centroids.T).max(axis=1).min())


def fit_language_model(
    texts: DataFrame, text_column: str = "text", language_column: str = "lang", training_texts: int = TRAINING_TEXTS
) -> LanguageModel | None:
    """Learn centroids from labelled texts; None when there is no usable text.

    About ``training_texts`` different texts of each language are used, picked by
    a hash of the text; copies count once and rows without text or language are ignored.  Each
    language is clustered in a task of its own, and only the centroids reach
    the driver.
    """
    labelled = texts.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    different = labelled.select("lang", F.xxhash64("text").alias("mark")).distinct()
    shares = {row.lang: min(1.0, training_texts / row["count"]) for row in different.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [ngram_counts(t).tobytes() for t in batch["text"]]})

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, np.float32) > 0
                rows += 1
        yield pd.DataFrame({"rows": [rows], "present": [total.tobytes()]})

    vectors = stored(sample.mapInPandas(count, "lang string, counts binary"), "language-sample")
    parts = vectors.select("counts").mapInPandas(present, "rows bigint, present binary").collect()
    rows = sum(p.rows for p in parts)
    idf = np.log((1 + rows) / (1 + sum(np.frombuffer(p.present) for p in parts))).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(c, np.float32) for c in sorted(group["counts"])])
        counts = counts[counts.any(axis=1)]
        if not len(counts):
            return pd.DataFrame({"lang": [], "centroid": [], "radius": []})
        found, radius = _cluster(_unit(np.log1p(counts) * idf), CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found], "radius": radius})

    learned = vectors.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, radius double").orderBy("lang", "centroid").collect()
    if not learned:
        return None
    return LanguageModel(
        idf,
        [row.lang for row in learned],
        np.stack([np.frombuffer(row.centroid, np.float32) for row in learned]),
        np.array([row.radius for row in learned]),
    )


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected`` for a text column.

    A null text, or one without a letter, is ``und`` with score 0 and
    rejected; so is every text when there is no model.  Equal cosines go to
    the language that sorts first.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def of_batch(texts: pa.Array) -> pa.Array:
        n = len(texts)
        if model is None or not n:
            columns = [[UNKNOWN] * n, [0.0] * n, [True] * n]
        else:
            columns = model.predict(np.stack([ngram_counts(t) for t in texts.to_pylist()]))
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
        return pa.StructArray.from_arrays(arrays, ["lang", "score", "rejected"])

    return of_batch(text)

"""Language identification by the nearest of several centroids per language.

A text becomes a hashed vector of its byte 2- and 3-grams, weighted by TF-IDF
and scaled to length one.  Each language is clustered into a few centroids,
so that different kinds of text of one language do not blur into one mean; a
text gets the language of the centroid with the largest cosine.  A text
without a letter has no language, and one that is too far from every centroid
for its length is rejected.

Null texts count as empty: language ``und``, score 0, rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.llm.common import fold, read_table, slices

BUCKETS = 4096
UNKNOWN = "und"
#: Bytes outside ASCII and ASCII letters stay; all others become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # a row each, of length one
    idf: np.ndarray
    min_similarity: float  # of a long text; a short one may be further away


def _gram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed byte 2- and 3-grams of the words, a row for each text.  Case, digits and marks do not matter."""
    raw = [b" %b " % b" ".join(text.lower().encode().translate(_LETTERS).split()) if text else b"" for text in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.uint32)
    out = np.zeros(len(raw) * BUCKETS, dtype=np.float32)
    if len(data) > 2:
        row = np.repeat(np.arange(len(raw), dtype=np.int64) * BUCKETS, [len(r) for r in raw])
        pair = data[:-1] * np.uint32(0x01000193) + data[1:]
        for code, n in ((pair, 2), (pair[:-1] * np.uint32(0x01000193) + data[2:], 3)):
            hashed = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
            inside = row[: len(code)] == row[n - 1 :]
            out += np.bincount((row[: len(code)] + hashed)[inside], minlength=len(out)).astype(np.float32)
    return out.reshape(len(raw), BUCKETS)


def _vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    v = np.log1p(_gram_counts(texts)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of at most 256 rows, whose dense vectors take a few MB."""
    for part in slices(batches, limit=1 << 20):
        for at in range(0, part.num_rows, 256):
            yield part.slice(at, 256)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last number is that of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for part in _small(batches):
            total[:-1] += (_gram_counts(part.column(0).to_pylist()) > 0).sum(axis=0)
            total[-1] += part.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1)
    out[found["bucket"]] = found["n"]
    return out


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are rows far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(
    labelled: DataFrame, per_language: int = 1000, centroids: int = 6, min_similarity: float = 0.15
) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); rows without text or language are ignored.

    N-gram frequencies come from all rows.  The centroids of a language come
    from at most ``per_language`` of its texts, chosen by a hash of the id.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    df = _document_frequencies(rows)
    idf = (np.log((1 + df[-1]) / (1 + df[:-1])) + 1).astype(np.float32)
    chosen = (
        rows.select("doc_id", "lang")
        .withColumn("_n", F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("_n") <= per_language)
        .select("doc_id")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            got = _vectors(part.column(0).to_pylist(), idf)
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([v.tobytes() for v in got], pa.binary())], ["lang", "vector"])

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        found = _cluster(np.stack([np.frombuffer(v, dtype=np.float32) for v in group["vector"]]), centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "vector": [c.astype(np.float32).tobytes() for c in found]})

    # The chosen ids are few: per_language for each language.
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").mapInArrow(run, "lang string, vector binary")
    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, vector binary").toPandas().sort_values(["lang", "vector"])
    vectors = np.stack([np.frombuffer(v, dtype=np.float32) for v in found["vector"]]) if len(found) else np.zeros((0, BUCKETS), np.float32)
    return LanguageModel(list(found["lang"]), vectors, idf, min_similarity)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred, score (cosine of the nearest centroid), rejected.

    ``lang_pred`` is ``und`` only for texts without a letter, or without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in _small(batches):
            texts = part.column(1).to_pylist()
            if model.languages:
                cosine = _vectors(texts, model.idf) @ model.centroids.T
            else:
                cosine = np.zeros((len(texts), 1))
            best, score = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1).astype(float)
            known = np.array([bool(model.languages) and bool(t) and any(map(str.isalpha, t)) for t in texts])
            # A short text shares few n-grams with any centroid, so less is asked of it.
            least = model.min_similarity * np.minimum(1, np.sqrt([len(t or "") / 1000 for t in texts]))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0), pa.float64()),
                    pa.array(~known | (score < least), pa.bool_()),
                ],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(key: str = "doc_id") -> Column:
    """Rows that no language model of this library learns from: a quarter, by a hash of the key."""
    return fold(key, 4) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")

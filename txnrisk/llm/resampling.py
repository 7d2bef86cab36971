"""Draw the documents that look most like a target text, by importance weights on hashed n-grams.

All runs of one to three words fall into 10,000 buckets.  A bucket's gain says how
much more often the target has it than the corpus does, and a document's weight is
the sum of gains over its runs.  With random noise from the Gumbel distribution
added, the highest weights are a sample without replacement, in which a document's
chance follows its importance.

Weights are computed on bit planes.  Plane j of a document holds bit j of its count
in every bucket, so each plane is 10,000 bits; the gains are cut into planes in the same
way, the last one for the sign.  The bits that two planes share, counted and
multiplied by their powers of two, add up to the exact weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, slices, stored
from txnrisk.operators.ordered import cumulative_before

BUCKETS = 10_000
RUN = 3
PLANE_BYTES = BUCKETS // 8
#: Documents with fewer words are weighed but never drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 5

_PARTING = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Lower-cases A to Z and turns whatever parts words into spaces.
_WORDS = bytes(0x20 if b in _PARTING else b for b in bytes(range(256)).lower())


def run_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to RUN words, repeats included."""
    words = text.encode().translate(_WORDS).split() if text else []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = (ends - [len(w) for w in words]).tolist()
    ends = ends.tolist()
    hashed = [zlib.crc32(joined[a:b]) for n in range(RUN) for a, b in zip(starts, ends[n:])]
    return len(words), np.array(hashed, np.int64) % BUCKETS


def to_planes(counts: np.ndarray) -> np.ndarray:
    """Bit planes of non-negative counts, lowest bit first: planes x PLANE_BYTES."""
    planes = range(int(counts.max(initial=0)).bit_length())
    return np.array([np.packbits(counts >> j & 1 > 0) for j in planes], np.uint8).reshape(-1, PLANE_BYTES)


def planes_weight(planes: np.ndarray, gains: np.ndarray) -> int:
    """Sum of count times gain over all buckets.  ``gains`` are planes of two's complement: the last is the sign."""
    shared = np.bitwise_count(planes[:, None, :] & gains[None, :, :]).sum(axis=2, dtype=np.int64)
    worth = 1 << np.arange(len(gains), dtype=np.int64)
    worth[-1] = -worth[-1]
    return int((shared * worth * (1 << np.arange(len(planes), dtype=np.int64))[:, None]).sum())


def bucket_planes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features and the planes of its bucket counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            words, features, planes = [], [], []
            for text in part.column(1).to_pylist():
                n, buckets = run_buckets(text)
                words.append(n)
                features.append(len(buckets))
                planes.append(to_planes(np.bincount(buckets, minlength=BUCKETS)).tobytes())
            columns = [part.column(0), pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(planes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "planes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, planes binary")


def bucket_totals(planes: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all documents: BUCKETS numbers, whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for part in batches:
            by_plane: dict[int, list[bytes]] = {}
            for row in part.column(0).to_pylist():
                for j in range(len(row) // PLANE_BYTES):
                    by_plane.setdefault(j, []).append(row[j * PLANE_BYTES : (j + 1) * PLANE_BYTES])
            for j, rows in by_plane.items():
                for i in range(0, len(rows), 1000):
                    bits = np.unpackbits(np.frombuffer(b"".join(rows[i : i + 1000]), np.uint8).reshape(-1, PLANE_BYTES), axis=1)
                    totals += bits.sum(axis=0, dtype=np.int64) << j
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    found = planes.select("planes").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def gain_planes(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain, 1000 times the log ratio of its smoothed shares, as planes of two's complement."""
    in_target = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    in_corpus = (corpus + 1.0) * (target.sum() + float(BUCKETS))
    gains = np.floor(1000 * np.log(in_target / in_corpus)).astype(np.int64)
    bits = int(np.abs(gains).max()).bit_length() + 1
    return np.array([np.packbits(gains >> j & 1 > 0) for j in range(bits)], np.uint8)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features and weight, its likeness to the texts of ``target``.

    Null texts and texts without a word have no features and the weight 0.
    """
    planes = stored(bucket_planes(docs), "bucket_planes")
    wanted = bucket_planes(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    gains = gain_planes(bucket_totals(planes), bucket_totals(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            weights = [planes_weight(np.frombuffer(p, np.uint8).reshape(-1, PLANE_BYTES), gains) for p in part.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return planes.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = 42) -> DataFrame:
    """Add score and rank: 1, 2, 3... for the highest scores among rows with enough words, null for the rest.

    ``percent`` of those rows are drawn, rounded down.  Equal scores are ranked by doc_id.
    The noise depends on doc_id and seed alone.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / F.lit(4294967296.0))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance_scores")
    able = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    by_score = able.groupBy((-F.col("score")).alias("order")).agg(F.count("*").alias("n"))
    before = cumulative_before(by_score, [], "order", ["n"]).where(F.col("n_before") < wanted).select((-F.col("order")).alias("score"), "n_before")
    near = scored.join(before, "score", "left").withColumn("_able", F.col("n_before").isNotNull() & (F.col("n_words") >= min_words))
    # Rows of one score are few: the noise spreads even equal texts.
    place = F.col("n_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = near.where("_able").withColumn("rank", F.when(place <= wanted, place).cast("long"))
    rest = near.where("not _able").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_before", "_able")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a twentieth of them."""
    weighed = importance_weights(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")

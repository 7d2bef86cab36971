"""Near-duplicate classes of documents by ProbMinHash, banding and exact verification.

Each shingle is the start of a Poisson process whose rate is its weight; every
arrival falls into one of the signature's registers, which keep their earliest.
A shingle's process ends as soon as it is later than all registers.  Two
signatures then agree in a register with the probability Jaccard similarity of
the texts.  Here each different shingle weighs the same, which makes that the
Jaccard similarity of the shingle sets, however often a line is repeated.

Texts that agree in a band of registers are compared by their shingle sets.
Equal texts are one text from the start, and texts already known to belong
together are not compared again, so a group of thousands of copies costs
about one comparison for each of its members.

Null texts and texts without a word are never duplicates.  A text with fewer
words than a shingle is one shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, slices, stored
from txnrisk.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, a pair shares none of 32 bands of 6 registers in 6 of 100,000 cases.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Passes in which each bucket compares its texts with one of them, before the open pairs are compared.
HUB_PASSES = 2

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Text number and hash of every shingle of all texts in a row, and the texts' words."""
    split = [text.lower().split() for text in texts]
    # A short text is filled up with its own number of words, so that it is one shingle.
    filled = [w if len(w) >= width or not w else w + [str(len(w))] * (width - len(w)) for w in split]
    words = np.array(list(chain.from_iterable(filled)), dtype=object)
    hashed = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(w) for w in filled])
    n = max(0, len(hashed) - width + 1)
    code = np.zeros(n, np.uint64)
    for i in range(width):
        code = code * np.uint64(0xD6E8FEB86659FD93) + hashed[i : i + n]
    inside = text[:n] == text[width - 1 :][:n]
    return text[:n][inside], _mix(code[inside]), split


def prob_min_hash(text: np.ndarray, shingle: np.ndarray, texts: int, weighted: bool = True) -> np.ndarray:
    """Signatures (texts x REGISTERS) of shingle sets, weighted by the number of occurrences or all alike."""
    # Text number in the upper 16 bits, so that one sort groups and counts; 48 bits tell the shingles of a text apart.
    key, weight = np.unique((text.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)), return_counts=True)
    if not weighted:
        weight = np.ones(len(key))
    row, element = (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1)
    # A register holds the arrival time (a positive float32 sorts as its bits do) and then the shingle.
    registers = np.full(texts * REGISTERS, np.uint64(0xFFFFFFFFFFFFFFFF))
    time, made, points = np.zeros(len(key)), 0, 1
    while len(element):
        for _ in range(points):
            made += 1
            random = _mix(element + np.uint64(made * int(_GOLDEN) % 2**64))
            time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
            place = row * REGISTERS + (_mix(random) % np.uint64(REGISTERS)).astype(np.int64)
            arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (element & np.uint64(0xFFFFFFFF))
            np.minimum.at(registers, place, arrival)
        latest = registers.reshape(texts, REGISTERS).max(axis=1) >> np.uint64(32)
        going = time.astype(np.float32).view(np.uint32) < latest[row]
        row, element, weight, time = row[going], element[going], weight[going], time[going]
        points = min(64, points + made // 4)  # few processes go on for long
    return (registers & np.uint64(0xFFFFFFFF)).reshape(texts, REGISTERS)


def signatures(docs: DataFrame) -> DataFrame:
    """Per text with a word: doc_id, text_key (equal for equal words), bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(BANDS, dtype=np.uint64)
        for part in slices(batches, limit=2 << 20):
            for at in range(0, part.num_rows, 4096):
                rows = part.slice(at, 4096)
                text, shingle, words = shingles([t or "" for t in rows.column(1).to_pylist()])
                signature = prob_min_hash(text, shingle, rows.num_rows, weighted=False).reshape(-1, BANDS, ROWS)
                band = np.zeros(signature.shape[:2], np.uint64) + numbers
                for i in range(ROWS):
                    band = _mix(band * _GOLDEN + signature[:, :, i])
                keys = [hashlib.blake2b(" ".join(w).encode(), digest_size=16).digest() for w in words]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, BANDS), pa.int32()), pa.array(band.view(np.int64).reshape(-1)))
                out = pa.RecordBatch.from_arrays([rows.column(0), pa.array(keys, pa.binary()), bands], ["doc_id", "text_key", "bands"])
                yield out.filter(pa.array([bool(w) for w in words]))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text_key binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per text: doc_id and its different shingles as 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            text, shingle, _ = shingles([t or "" for t in part.column(1).to_pylist()])
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            sets = [np.unique(shingle[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    sizes = F.size("_a") + F.size("_b")
    return pairs.join(one, "a").join(two, "b").where(both >= similarity * (sizes - both)).select("a", "b")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id among its near-duplicates.

    Documents are in one class if a chain of texts, each similar enough to the next, links them.
    """
    signed = stored(signatures(docs), "signatures")
    first = signed.groupBy("text_key").agg(F.min("doc_id").alias("text_id"))
    texts = stored(
        signed.join(first, "text_key").select("doc_id", "text_id", F.when(F.col("doc_id") == F.col("text_id"), F.col("bands")).alias("bands")),
        "texts",
    )
    bands = texts.where("bands is not null").select("text_id", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("text_id").alias("_first"), F.max("text_id").alias("_last")).where("_first < _last")
    buckets = stored(bands.join(shared.select("bucket"), "bucket"), "buckets")
    candidates = buckets.select(F.col("text_id").alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")), "shingle_sets")
    sized = stored(buckets.join(sets.select(F.col("doc_id").alias("text_id"), F.size("shingles").alias("size")), "text_id"), "sized_buckets")
    links, classes = None, None
    for turn in range(HUB_PASSES + 1):
        open_ = sized.withColumn("class_id", F.col("text_id")) if classes is None else _still_open(sized, classes)
        if turn < HUB_PASSES:
            near = F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")
            found = _verified(_hub_pairs(open_, turn).where(near).select("a", "b").distinct(), sets, similarity)
        else:
            found = _last_links(stored(open_, "open_buckets"), sets, similarity)
        links = stored(found if links is None else found.unionAll(links), "links")
        classes = connected_components(links)
    named = texts.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    known = named.select("doc_id", F.coalesce("component", "text_id").alias("class_id"))
    return docs.select("doc_id").join(known, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _still_open(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """Buckets whose texts are in more than one class."""
    named = sized.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("class_id", F.coalesce("component", "text_id")).drop("component")
    mixed = named.groupBy("bucket").agg(F.min("class_id").alias("_a"), F.max("class_id").alias("_b")).where("_a < _b")
    return named.join(mixed.select("bucket"), "bucket")


def _hub_pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """Each text of a bucket with the bucket's hub, unless they are in one class.  Each turn has other hubs."""
    hub = F.min(F.struct(F.xxhash64("text_id", F.lit(turn)).alias("order"), "text_id", "class_id", "size")).alias("hub")
    return (
        buckets.join(buckets.groupBy("bucket").agg(hub), "bucket")
        .where(F.col("class_id") != F.col("hub.class_id"))
        .select(
            F.least("text_id", "hub.text_id").alias("a"), F.greatest("text_id", "hub.text_id").alias("b"),
            F.col("size").alias("size_a"), F.col("hub.size").alias("size_b"),
        )
    )


def _compared_with_hubs(buckets: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each text of an open bucket beside the bucket's hub, and how many open texts use each shingle.

    The hub is the text that covers most of what the open texts have in common.
    ``outside`` are the text's shingles that its hub lacks.
    """
    texts = sets.withColumnRenamed("doc_id", "text_id").join(buckets.select("text_id").distinct(), "text_id", "left_semi")
    uses = texts.select("text_id", F.explode("shingles").alias("shingle"))
    frequency = stored(uses.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle_frequency")
    covers = uses.join(frequency, "shingle").groupBy("text_id").agg(F.sum(F.round(100 * F.log2("n")).cast("long")).alias("covers"))
    hubs = buckets.join(covers, "text_id").groupBy("bucket").agg(F.max(F.struct("covers", "text_id", "class_id", "size")).alias("hub"))
    beside = (
        buckets.join(hubs, "bucket")
        .where("text_id <> hub.text_id")
        .select(F.col("hub.text_id").alias("hub_id"), F.col("hub.class_id").alias("hub_class"), F.col("hub.size").alias("hub_size"), "text_id", "class_id", "size")
        .distinct()
    )
    of_hub = texts.select(F.col("text_id").alias("hub_id"), F.col("shingles").alias("_hub"))
    compared = beside.join(texts, "text_id").join(of_hub, "hub_id").withColumn("outside", F.array_except("shingles", "_hub"))
    return stored(compared.drop("shingles", "_hub"), "compared"), frequency


def _last_links(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links (a, b) that are left between texts of one bucket in different classes.

    Texts of a large group may all be a little less alike than asked for, and
    then no hub joins them.  But if a text is not similar to its hub, and
    another is no smaller than the hub, the two can only be similar if they
    share a shingle that the hub lacks.  Such shingles are few and rare, so
    pairs are sought by them.  Pairs with a text smaller than the hub may do
    without; their sizes tell which ones.
    """
    compared, frequency = _compared_with_hubs(buckets, sets)
    inside = F.col("size") - F.size("outside")
    near_hub = inside >= similarity * (F.col("size") + F.col("hub_size") - inside)
    compared = compared.withColumn("near_hub", near_hub).withColumn("class_id", F.when(near_hub, F.col("hub_class")).otherwise(F.col("class_id")))
    to_hubs = compared.where("near_hub").select(F.least("text_id", "hub_id").alias("a"), F.greatest("text_id", "hub_id").alias("b"))

    # Sets of size n that reach a similarity s share at least s * n shingles, so one of the
    # shared ones outside the hub is among the first n - s * n + 1 there in any common order.
    # A shingle of one text alone comes first in the order, and links it to nothing.
    least = F.ceil(similarity * F.col("size") - 1e-6)
    member = W.partitionBy("hub_id", "text_id")
    shared = compared.select("hub_id", "text_id", "class_id", "size", F.size("outside").alias("_all"), F.explode("outside").alias("shingle")).join(frequency, "shingle")
    nth = F.row_number().over(member.orderBy("n", "shingle")) + F.col("_all") - F.count("*").over(member)
    rare = shared.withColumn("_nth", nth).where(F.col("_nth") <= F.col("size") - least + 1).select("hub_id", "shingle", "text_id", "class_id", "size")
    mixed = rare.groupBy("hub_id", "shingle").agg(F.min("class_id").alias("_a"), F.max("class_id").alias("_b")).where("_a < _b")
    rare = rare.join(mixed.select("hub_id", "shingle"), ["hub_id", "shingle"])
    other = rare.select("hub_id", "shingle", F.col("text_id").alias("b"), F.col("class_id").alias("_class"), F.col("size").alias("size_b"))
    by_shingle = rare.join(other, ["hub_id", "shingle"]).where("text_id < b and class_id <> _class").where(
        F.least("size", "size_b") >= similarity * F.greatest("size", "size_b")
    )

    # The largest partner with which a text is similar by shingles of the hub alone.
    reach = F.floor(inside * (1 + similarity) / similarity - F.col("size") + 1e-6)
    sized = compared.select("hub_id", "text_id", "class_id", "size", "near_hub", least.alias("_least"), reach.alias("reach"))
    partner = sized.select("hub_id", F.col("size").cast("long").alias("_size"), F.col("text_id").alias("b"), F.col("class_id").alias("_class"), F.col("reach").alias("_reach"))
    by_size = (
        sized.where("not near_hub and _least <= reach")
        .withColumn("_size", F.explode(F.when(F.col("_least") <= F.col("reach"), F.sequence("_least", "reach"))))
        .join(partner, ["hub_id", "_size"])
        .where("size <= _reach and class_id <> _class")
    )
    pairs = by_shingle.select("text_id", "b").unionAll(by_size.select("text_id", "b"))
    pairs = pairs.select(F.least("text_id", "b").alias("a"), F.greatest("text_id", "b").alias("b")).distinct()
    return _verified(pairs, sets, similarity).unionAll(to_hubs)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))

"""Groups of documents with nearly equal SimHash fingerprints, found by multi-index hashing.

A fingerprint has 64 bits; a bit is set if more than half of the text's
shingles have it set in their hash.  Fingerprints that differ in few bits belong
to texts that share most of their shingles.

The fingerprint is cut into segments.  If two fingerprints differ in at most
``distance`` bits, then in one of the segments they differ in at most
``distance // segments`` bits.  So every fingerprint looks up the small Hamming ball
around each of its segments in a table of all segments, and the full distance
decides.

Large groups of near copies would meet in all pairs there.  Two steps prevent it:
equal fingerprints are one from the start, and each entry of the table is first
compared with one other only, its hub.  Texts that a hub already joins are
not compared again where they dominate an entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, slices, stored
from txnrisk.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
BITS = 64
#: Three segments cost 36 lookups a fingerprint, two cost 530 but meet far fewer chance matches.
SEGMENTS = 3
#: An entry is dominated by a class with at least this many fingerprints in it.
DENSE = 32


def fingerprints_of(texts: list[str | None], width: int = SHINGLE) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included; zero without a word."""
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.encode().lower().split() if text else []
        if not words:
            continue
        joined = b" ".join(words)
        ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
        starts = [0, *(end + 1 for end in ends[:-width])]
        ends = ends[width - 1 :] or ends[-1:]
        hashes += [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)]
        sizes[i] = len(ends)
    ones = np.zeros((len(texts), BITS), np.int64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = sizes > 0
        ones[some] = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[some], axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: doc_id and fingerprint, its 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            found = fingerprints_of(part.column(1).to_pylist(), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _segments(segments: int) -> list[tuple[int, int, Column]]:
    """Number, width and value of each segment of ``fingerprint``."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [
        (i, end - start, F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << end - start) - 1)))
        for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ]


def _place(segment: int, value: Column) -> Column:
    """One number for a segment with a value."""
    return value.bitwiseOR(F.lit(segment << 32))


def _entries(segments: int) -> Column:
    """The places of a fingerprint in the table: one for each segment."""
    return F.explode(F.array(*[_place(i, value) for i, _, value in _segments(segments)]))


def _lookups(segments: int, distance: int) -> Column:
    """The places within ``distance // segments`` bits of a segment.

    Of two values that differ, only the smaller looks up the other.
    """

    def ball(segment: int, width: int, value: Column) -> Column:
        masks = {0}
        for _ in range(distance // segments):
            masks |= {mask ^ 1 << bit for mask in masks for bit in range(width)}
        near = F.transform(F.array(*[F.lit(m).cast("long") for m in sorted(masks)]), lambda mask: value.bitwiseXOR(mask))
        return F.transform(F.filter(near, lambda x: x >= value), lambda x: _place(segment, x))

    return F.explode(F.concat(*[ball(*s) for s in _segments(segments)]))


def _close(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _shuffled(rows: DataFrame) -> DataFrame:
    """The rows, never broadcast by a join.

    Spark estimates exploded rows by the size of the table they come from, which is many times too small.
    """
    return rows.hint("merge")


def _hub_links(different: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links from the fingerprints at a place in the table to the one there with the most copies."""
    table = different.withColumn("place", _entries(segments))
    hubs = table.groupBy("place").agg(F.max(F.struct("copies", "fingerprint")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = table.join(_shuffled(hubs.select("place", F.col("hub.fingerprint").alias("b"))), "place").withColumnRenamed("fingerprint", "a")
    return pairs.where((F.col("a") != F.col("b")) & _close("a", "b", distance)).select("a", "b").distinct()


def _other_links(classes: DataFrame, distance: int, segments: int) -> DataFrame:
    """All links between fingerprints of different classes.

    Where one class has many entries at a place, its members only meet the others there.
    """
    table = classes.withColumn("place", _entries(segments))
    sizes = table.groupBy("place", "class_id").agg(F.count("*").alias("n")).where(F.col("n") >= DENSE)
    main = sizes.groupBy("place").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main"))
    in_main = F.coalesce(F.col("class_id") == F.col("main"), F.lit(False))

    # The others are entered twice: for those who belong to the main class, and for those who do not.
    known = table.join(main, "place", "left").withColumn("for_main", F.explode(F.when(in_main, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    known = known.select("place", "for_main", F.col("fingerprint").alias("b"), F.col("class_id").alias("class_b"))
    asked = classes.withColumn("place", _lookups(segments, distance)).join(main, "place", "left")
    asked = asked.select("place", in_main.alias("for_main"), F.col("fingerprint").alias("a"), F.col("class_id").alias("class_a"))
    found = _shuffled(asked).join(known, (asked.place == known.place) & (asked.for_main == known.for_main) & _close("a", "b", distance) & (F.col("class_a") != F.col("class_b")))
    return found.select("a", "b").distinct()


def fingerprint_groups(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Add ``component_id`` to rows with doc_id and fingerprint: the smallest doc_id that links reach.

    Rows are linked if their fingerprints differ in at most ``distance`` bits, by a
    chain of such links too.  Equal rows stay apart and get the same result.  Rows
    without a doc_id link others; a component of such rows alone has a null id.
    """
    different = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")), "fingerprints")
    links = stored(_hub_links(different, distance, segments), "hub_links")
    classes = _with_class(different.select("fingerprint"), connected_components(links))
    links = links.unionAll(_other_links(stored(classes, "fingerprint_classes"), distance, segments))
    named = _with_class(different.select("fingerprint", "first"), connected_components(stored(links, "fingerprint_links")))
    named = stored(named, "fingerprint_groups")
    smallest = named.groupBy("class_id").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(smallest, "class_id").select("fingerprint", "component_id"), "fingerprint")


def _with_class(different: DataFrame, components: DataFrame) -> DataFrame:
    found = components.withColumnRenamed("node", "fingerprint")
    return different.join(found, "fingerprint", "left").withColumn("class_id", F.coalesce("component", "fingerprint")).drop("component")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its group."""
    prints = stored(fingerprints(read_table(spark, data_dir, "documents")), "document_fingerprints")
    return fingerprint_groups(prints).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

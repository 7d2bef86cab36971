"""Benchmark decontamination that also catches re-parameterised questions.

Texts are brought to a template: numbers, names and units become typed
placeholders, everything else is lower-cased without marks.  Windows of
template words are hashed and joined with those of the benchmark.  A document
holds a benchmark item if it covers enough of its windows and the slots agree:
the same value in the item always stands for the same value in the document.
A word is a name if it has a capital letter, or always has one in the benchmark, and
is no name if the benchmark also writes it with a small one.  So neither the start of a
sentence nor a text in small or capital letters hides a copy.
A document may hold an item several times with different values, so this is
asked of each occurrence by itself, and of the document as a whole for items
whose parts are spread over it.  Of a long item, a long unbroken passage is
enough, whatever share of the item it is.

Null texts count as empty.  An item shorter than a window is one window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, slices, stored

WINDOW = 8
#: Share of an item's windows that a document must hold, unless it holds a passage of so many words.
MIN_COVERAGE = 0.6
MIN_PASSAGE = 50
#: Bits of the filter that benchmark windows are looked up in; its size is fixed.
FILTER_BITS = 1 << 24
#: Words that a worker remembers before it starts anew.
WORD_CACHE = 500_000

#: Units of measure and of currency, as written after or before a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz ml cl l litre litres liter liters "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "mph kph km/h m/s n j kj w kw v a hz khz mhz ghz c f k pa kpa usd eur gbp dollar dollars euro euros pound pounds cent cents "
    "$ € £ % percent °c °f".split()
)
_NUMBER = re.compile(r"[$€£]?[+-]?\d+(?:[.,:/]\d+)*(?:st|nd|rd|th)?[%$€£]?\Z", re.I)
_NUMBER_STARTS = "0123456789+-$€£"
_MARKS = ".,;:!?\"'()[]{}«»„“”‘’…"
PLACEHOLDERS = ("", "<number>", "<name>", "<unit>")


class Templates:
    """Template words of texts as hashes, with the kind of slot they fill."""

    def __init__(self, small: np.ndarray, capital: np.ndarray):
        self.initials = small, capital  # filters of the benchmark's words by their first letters
        self.index: dict[str, int] = {}
        self.hashed = np.zeros(0, np.uint64)  # of each known word, without case and marks
        self.traits = np.zeros((0, 2), np.int8)  # its slot, has it more than marks

    def _learn(self, words: list[str]) -> None:
        cores = [w.strip(_MARKS) for w in words]
        lower = [c.lower() for c in cores]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        hashed = pd.util.hash_array(np.array(lower, dtype=object), categorize=False)
        self.hashed = np.concatenate([self.hashed, hashed])
        small, capital = [_in_filter(f, hashed) for f in self.initials]
        written_so = np.array([c[:1].isupper() and c[1:].islower() for c in cores], bool)
        traits = np.zeros((len(words), 2), np.int8)
        traits[(written_so | capital) & ~small, 0] = 2
        traits[[i for i, c in enumerate(lower) if c in UNITS and len(c) > 1], 0] = 3
        traits[[i for i, c in enumerate(cores) if c[:1] in _NUMBER_STARTS and _NUMBER.match(c)], 0] = 1
        traits[[i for i, c in enumerate(cores) if c], 1] = 1
        self.traits = np.concatenate([self.traits, traits])

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """For the template words of all texts in a row: text number, hash, slot and place in ``words``; and ``words``."""
        if len(self.index) > WORD_CACHE:
            self.__init__(*self.initials)
        split = [text.split() for text in texts]
        words = list(chain.from_iterable(split))
        if new := set(words).difference(self.index):
            self._learn(list(new))
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        slot, kept = self.traits[at].T
        text = np.repeat(np.arange(len(texts)), [len(part) for part in split])
        place = np.flatnonzero(kept)
        return text[place], self.hashed[at[place]], slot[place], place, words


def _in_filter(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each hash may be in a filter made by :func:`window_filter`."""
    bit = hashed & np.uint64(FILTER_BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def initials(texts: DataFrame) -> DataFrame:
    """Hashes of the texts' words without case, as ``window``, and whether one begins with a small letter: ``small``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            cores = sorted({w.strip(_MARKS) for t in part.column(0).to_pylist() for w in set((t or "").split())})
            cores = [c for c in cores if c[:1].lower() != c[:1].upper()]
            hashed = pd.util.hash_array(np.array([c.lower() for c in cores], dtype=object), categorize=False) if cores else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64)), pa.array([c[0].islower() for c in cores], pa.bool_())], ["window", "small"])

    return texts.select("text").mapInArrow(run, "window long, small boolean")


def _windows(text: np.ndarray, hashed: np.ndarray, kind: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``width`` template words within one text."""
    slots = pd.util.hash_array(np.array(PLACEHOLDERS, dtype=object), categorize=False)
    hashed = np.where(kind > 0, slots[kind], hashed)
    n = len(hashed) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for i in range(width):
        code = (code ^ hashed[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    start = np.flatnonzero(text[:n] == text[width - 1 :])
    return start, code[start]


_HIT = "id long, window long, place int, slots array<string>"
_HIT_ARROW = pa.schema([("id", pa.int64()), ("window", pa.int64()), ("place", pa.int32()), ("slots", pa.list_(pa.string()))])


def template_windows(
    docs: DataFrame, key: str, words: tuple[np.ndarray, np.ndarray], width: int = WINDOW, known: np.ndarray | None = None
) -> DataFrame:
    """Windows of each text: id, window (hash), place, slots (the values that placeholders stand for).

    With ``known``, a bit filter made by :func:`window_filter`, only windows that may be in it.
    ``words`` are two such filters: the benchmark's words with small and with capital letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words_known = shared.value
        templates = Templates(*words_known)
        for part in slices(batches, limit=2 << 20):
            ids = part.column(0).to_numpy(zero_copy_only=False)
            text, hashed, kind, place, words = templates.read([t or "" for t in part.column(1).to_pylist()])
            start, code = _windows(text, hashed, kind, width)
            if known is not None:
                hit = _in_filter(known, code)
                start, code = start[hit], code[hit]
            first = np.searchsorted(text, text[start]) if len(start) else start
            slots = [[words[place[i]].strip(_MARKS).lower() for i in range(s, s + width) if kind[i]] for s in start.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text[start]], pa.int64()), pa.array(code.view(np.int64)), pa.array(start - first, pa.int32()), pa.array(slots, pa.list_(pa.string()))],
                schema=_HIT_ARROW,
            )

    return docs.select(F.col(key).cast("long"), F.col("text")).mapInArrow(run, _HIT)


def window_filter(windows: DataFrame) -> np.ndarray:
    """Bits of all window hashes.  Each task fills a filter of fixed size, so the benchmark may be of any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FILTER_BITS, bool)
        for part in batches:
            seen[part.column(0).to_numpy().view(np.uint64) & np.uint64(FILTER_BITS - 1)] = True
        packed = np.packbits(seen, bitorder="little").reshape(-1, 4096)
        used = np.flatnonzero(packed.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([packed[i].tobytes() for i in used], pa.binary())], ["block", "bits"])

    out = np.zeros((FILTER_BITS // 8 // 4096, 4096), np.uint8)
    for row in windows.select("window").mapInArrow(run, "block int, bits binary").toLocalIterator():
        out[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, coverage, same_values.

    ``same_values`` tells verbatim passages from re-parameterised ones.
    """
    length = F.size(F.filter(F.split("text", r"\s+"), lambda w: F.length(F.btrim(w, F.lit(_MARKS))) > 0))
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text", length.alias("_words"))
    found = stored(initials(items), "benchmark_words")
    words = window_filter(found.where("small")), window_filter(found.where("not small"))
    # Items too short for a full window get one of their own length.
    parts = []
    for n in [width, *sorted(r["_words"] for r in items.where(f"_words between 1 and {width - 1}").select("_words").distinct().collect())]:
        of_item = stored(template_windows(items.where(F.col("_words") >= n if n == width else F.col("_words") == n), "item_id", words, n), "benchmark_windows")
        found = stored(template_windows(docs, "doc_id", words, n, window_filter(of_item)), "shared_windows")
        size = of_item.groupBy("id").agg(F.count_distinct("window").alias("windows"))
        item = of_item.groupBy("id", "window").agg(F.min_by("slots", "place").alias("item_slots"), F.min("place").alias("item_place"))
        parts.append(_matches(found, item.join(size, "id").withColumnRenamed("id", "item_id"), n, min_coverage))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _occurrences(pairs: DataFrame, width: int) -> DataFrame:
    """Each shared window once for every part of the document that is judged by itself: the column ``part``.

    An occurrence is made of windows whose place in the document is about as far
    from their place in the item.  If there are several, the whole document is a part too,
    and so is each long passage.
    """
    both = W.partitionBy("doc_id", "item_id")
    # Windows that follow each other without a gap are one passage.  A window that the item
    # repeats is known by its first place there, so the smallest distance is the passage's.
    passages = pairs.withColumn("passage", F.col("place") - F.dense_rank().over(both.orderBy("place"))).withColumn(
        "distance", F.min(F.col("place") - F.col("item_place")).over(W.partitionBy("doc_id", "item_id", "passage"))
    )
    in_order = both.orderBy("distance", "place")
    apart = 2 * (F.col("distance") - F.lag("distance").over(in_order)) > F.col("windows") + width - 1
    numbered = passages.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn(
        "occurrence", F.sum("apart").over(in_order.rowsBetween(W.unboundedPreceding, W.currentRow))
    )
    numbered = numbered.withColumn("several", F.max("occurrence").over(both) > 0)
    part = F.array(F.struct(F.lit("occurrence").alias("kind"), F.col("occurrence").alias("number")))
    whole = F.array(F.struct(F.lit("document").alias("kind"), F.lit(0).cast("long").alias("number")))
    passage = F.array(F.struct(F.lit("passage").alias("kind"), F.col("passage").cast("long").alias("number")))
    numbered = numbered.withColumn("length", F.count("*").over(W.partitionBy("doc_id", "item_id", "passage")) + width - 1)
    none = F.filter(part, lambda p: F.lit(False))
    parts = F.concat(part, F.when(F.col("several"), whole).otherwise(none), F.when(F.col("length") >= MIN_PASSAGE, passage).otherwise(none))
    return numbered.withColumn("part", F.explode(parts))


def _matches(found: DataFrame, item: DataFrame, width: int, min_coverage: float) -> DataFrame:
    """Items that a document holds enough windows of, with slots that agree: doc_id, item_id, coverage, same_values."""
    pairs = found.withColumnRenamed("id", "doc_id").join(item, "window").where(F.size("slots") == F.size("item_slots"))
    # Most documents share only a few windows with an item, whatever their slots.
    shared = F.size(F.collect_set("window").over(W.partitionBy("doc_id", "item_id")))
    least = F.least(min_coverage * F.col("windows"), F.lit(MIN_PASSAGE - width + 1))
    pairs = pairs.withColumn("shared", shared).where(F.col("shared") >= least)
    # A part that repeats a passage holds it once for each set of values.
    key = ["doc_id", "item_id", "part"]
    once = _occurrences(pairs, width).select(*key, "window", "slots", "item_slots", "windows").distinct()
    values = F.array_distinct(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")))
    # In the whole part, too, a value of the item stands for one value of the document.
    votes = (
        once.select(*key, F.inline(values))
        .groupBy(*key, "theirs", "ours").count()
        .groupBy(*key, "theirs").agg(F.max_by("ours", F.struct("count", "ours")).alias("ours"))
        .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("theirs", "ours"))).alias("reading"))
    )
    agrees = F.forall(
        F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")),
        lambda p: F.element_at("reading", p["theirs"]) == p["ours"],
    )
    return (
        once.join(votes, key, "left")
        .where((F.size("slots") == 0) | agrees)
        .groupBy(*key, "windows")
        .agg(F.count_distinct("window").alias("held"), F.min(F.col("slots") == F.col("item_slots")).alias("same_values"))
        .where((F.col("held") >= min_coverage * F.col("windows")) | ((F.col("part.kind") == "passage") & (F.col("held") >= MIN_PASSAGE - width + 1)))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("held") / F.col("windows")).alias("coverage"), F.max_by("same_values", F.struct("held", "same_values")).alias("same_values"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    pairs = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    found = F.sort_array(F.collect_list(F.struct("item_id", "coverage", "same_values")))
    return pairs.groupBy("doc_id").agg(found.alias("items")).select(
        "doc_id", "items.item_id", F.array_max("items.coverage").alias("coverage"), F.col("items.same_values").alias("same_values")
    )

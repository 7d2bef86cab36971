"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing depends on lengths only, and there are at most ``capacity`` different
lengths.  So the plan is made on a histogram whose size does not depend on
the corpus: pieces over a third of the capacity are matched greedily, at most
two to a sequence, and the smaller ones fill the tightest gaps that are left.
The plan says which ranks of a length go to which sequences; each piece then
finds its place by its exact rank among the pieces of its length.

Null texts count as empty; an empty text is a document of one end token.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, slices, stored

CAPACITY = 4096
END_ID = 1
#: Pieces of one length are ranked in this many groups, so that a very common length is shared by many tasks.
RANK_GROUPS = 1024
#: Words whose token ids a worker remembers before it starts anew.
WORD_CACHE = 1_500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
PLACES = "length long, first_rank long, last_rank long, sequence_id long, per_sequence long, place long"


class _WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers, made when a word is first asked for."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize

        def prepared(text: str) -> list[str]:
            if tokenizer.normalizer:
                text = tokenizer.normalizer.normalize_str(text)
            return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        # What the model sees for each Latin letter.  A word of such letters needs no other preparation.
        seen = {chr(c): prepared(chr(c)) for c in range(0x250) if chr(c).isalpha()}
        self.letters = str.maketrans({c: parts[0] for c, parts in seen.items() if len(parts) == 1})
        self.latin = re.compile("[" + "".join(map(chr, self.letters)) + "]+").fullmatch

    def __missing__(self, word: str) -> bytes:
        if self.latin(word):
            ids = [token.id for token in self.tokenize(word.translate(self.letters))]
        elif word[-1] in ".," and word[:-1].lower().isalpha():  # the word and the mark stand for themselves
            self[word] = found = self[word[:-1]] + self[word[-1]]
            return found
        else:
            ids = self.encode(word, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordTokenizer:
    """Token ids of texts, remembering the ids of words.

    For vocabularies that drop white space and never merge across it, a
    text's ids are those of its space-separated words in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _WordIds(self.tokenizer)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            if len(self.words) > WORD_CACHE:
                self.words = _WordIds(self.tokenizer)
            yield b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and one end token.  Only documents longer than
    ``capacity`` are cut.  ``tokenizer`` is a file that every executor can read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        for part in slices(batches, limit=1 << 20):
            rows = []
            texts = [t or "" for t in part.column(1).to_pylist()]
            for doc_id, ids in zip(part.column(0).to_pylist(), _TOKENIZERS[tokenizer].encode(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES_ARROW)], schema=PIECES_ARROW)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


class _Plan:
    """Places for a histogram of lengths.  Equal sequences are kept as one range of sequence numbers."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.ranks: dict[int, int] = {}
        self.gaps: list[int] = []  # gap sizes in use, in order
        self.open: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges (first sequence, number)

    def put(self, length: int, number: int, sequence: int, each: int = 1, at: int = 0) -> None:
        first = self.ranks.get(length, 0)
        self.places.append((length, first, first + number - 1, sequence, each, at))
        self.ranks[length] = first + number

    def leave(self, gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in self.open:
                insort(self.gaps, gap)
                self.open[gap] = []
            self.open[gap].append((sequence, number))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The tightest range of sequences with room for ``length``."""
        i = bisect_left(self.gaps, length)
        if i == len(self.gaps):
            return None
        gap = self.gaps[i]
        sequence, number = self.open[gap].pop()
        if not self.open[gap]:
            del self.open[gap], self.gaps[i]
        return gap, sequence, number

    def start(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number


def plan_places(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places as (length, first_rank, last_rank, sequence_id, per_sequence, place).

    Rank r of a length goes to sequence ``sequence_id + (r - first_rank) // per_sequence``,
    at ``place + (r - first_rank) % per_sequence * length``.
    """
    plan = _Plan(capacity)
    left = dict(histogram)
    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):  # the longest first, each with the longest partner that fits
        i = bisect_left(large, capacity - length + 1) - 1
        while left[length]:
            while i >= 0 and not left[large[i]]:
                i -= 1
            if i < 0:
                n = left[length]
                at = plan.start(n)
                plan.put(length, n, at)
                plan.leave(capacity - length, at, n)
                left[length] = 0
                continue
            other = large[i]
            n = left[length] // 2 if other == length else min(left[length], left[other])
            if not n:  # a single one of this length is left: look for a shorter partner
                i -= 1
                continue
            at = plan.start(n)
            plan.put(length, n, at)
            plan.put(other, n, at, at=length)
            left[length] -= n
            left[other] -= n
            plan.leave(capacity - length - other, at, n)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        n = left[length]
        while n:
            gap, at, number = plan.take(length) or (capacity, plan.start(k := -(-n // (capacity // length))), k)
            each = gap // length
            full = min(number, n // each)
            if full:
                plan.put(length, full * each, at, each, capacity - gap)
                plan.leave(gap - each * length, at, full)
                n -= full * each
            if full < number:  # fewer are left than fill one more sequence
                if n:
                    plan.put(length, n, at + full, n, capacity - gap)
                    plan.leave(gap - n * length, at + full, 1)
                plan.leave(gap, at + full + bool(n), number - full - bool(n))
                n = 0
    return plan.places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces (doc_id, piece, length, ...).

    Sequences have no gaps and hold at most ``capacity`` tokens.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int"))
    sizes = grouped.groupBy("length", "_group").count()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = W.partitionBy("length").orderBy("_group").rowsBetween(W.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    in_group = W.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        grouped.withColumn("_in_group", F.row_number().over(in_group) - 1)
        .join(sizes, ["length", "_group"])
        .withColumn("_rank", F.col("_before") + F.col("_in_group"))
    )
    by_length: dict[int, list] = {}
    for length, *place in plan_places(histogram, capacity):
        by_length.setdefault(length, []).append(tuple(place))
    # At most one row for each length: small whatever the size of the corpus.
    places = spark.createDataFrame(
        [(n, sorted(p)) for n, p in by_length.items()],
        "length long, _places array<struct<first_rank:long,last_rank:long,sequence_id:long,per_sequence:long,place:long>>",
    )
    place = F.filter("_places", lambda p: (p["first_rank"] <= F.col("_rank")) & (F.col("_rank") <= p["last_rank"]))[0]
    nth = F.col("_rank") - F.col("_place.first_rank")
    return ranked.join(F.broadcast(places), "length").withColumn("_place", place).select(
        *pieces.columns,
        (F.col("_place.sequence_id") + F.floor(nth / F.col("_place.per_sequence"))).alias("sequence_id"),
        (F.col("_place.place") + nth % F.col("_place.per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its place in a sequence."""
    return pack(stored(tokenised_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

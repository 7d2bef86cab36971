"""Language-model scores from a probabilistic suffix tree over bytes.

The tree holds contexts of up to five bytes.  A context stays if it occurs
often enough to be judged and if what follows it differs, by a divergence
test, from what follows its shorter suffix; so the tree grows with the corpus.
Next-byte distributions are smoothed with those of the shorter suffix.  A text
is scored by the longest context that the tree holds at each byte.

Texts are read twice and never shuffled.  The first pass counts every context with
the byte after it, over the whole corpus; contexts that share their nearest bytes
are then judged together, in as many parts as their number asks for.  The second
pass adds up each text's log probabilities.  The most frequent contexts, a
fixed number, are known to every task.  Only places in a text with rarer ones
are looked up in the rest of the tree, by a join.

Next to the tree's score stands a baseline: the smoothed frequencies of whole
words, counted and looked up in the same way.

A text is its words, lower-cased in ASCII and parted by single spaces, and one
end.  Null texts count as empty: they are just the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import fold, read_table, slices, stored

DEPTH = 5
#: Length of the longest contexts that all parts of the tree know.
ROOT = 2
#: Contexts with their next bytes that are judged together, on average.  Those with the same ROOT + 1 nearest bytes stay together.
PART_SIZE = 100_000
#: The most frequent contexts and words, so many at most, are sent to every task (32 MB).
FREQUENT = 1 << 21
#: Fewest occurrences of a context, whatever the size of the corpus.
MIN_COUNT = 5
#: Smallest information gain of a context over its suffix, in nats for each time it occurs, and in total.
MIN_GAIN, MIN_TOTAL_GAIN = 0.005, 20.0
END = b"\n"
#: Text that is counted or scored at a time.
CHUNK_BYTES = 6 << 20
#: Counts that a task gathers before it passes them on.
GATHERED = 2_000_000


def _words(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def _bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row, each behind DEPTH ends, with the first and last place that is scored of each."""
    raw = [END * DEPTH + b"".join(w + b" " for w in _words(t)) + END for t in texts]
    stop = np.cumsum([len(r) for r in raw])
    return np.frombuffer(b"".join(raw), np.uint8), stop - [len(r) - DEPTH for r in raw], stop


def _codes(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Code of each scored byte: its context from the nearest byte to the furthest, then the byte itself.

    Shorter contexts are prefixes.
    """
    code = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        code[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    scored = np.zeros(len(data) + 1, np.int8)
    np.add.at(scored, first, 1)
    np.add.at(scored, stop, -1)
    return code[np.cumsum(scored[:-1]) > 0]


def _root_codes(code: np.ndarray) -> np.ndarray:
    """The same codes with contexts of ROOT bytes."""
    nearest = code >> np.uint64(8 * (DEPTH + 1 - ROOT)) & np.uint64((1 << 8 * ROOT) - 1)
    return nearest << np.uint64(8) | code & np.uint64(255)


def _lengthen(code: np.ndarray, n: np.ndarray, depth: int, length: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code: its context of ``length`` bytes as a number, whether that tells something, and the probability there.

    ``n`` counts the codes, whose contexts have ``depth`` bytes; ``shorter`` is the probability after one byte less.
    """
    context = code >> np.uint64(8 * (depth + 1 - length))
    pair, at = np.unique(context << np.uint64(8) | code & np.uint64(255), return_inverse=True)
    _, of = np.unique(pair >> np.uint64(8), return_inverse=True)
    count, below = np.bincount(at, n), np.empty(len(pair))
    below[at] = shorter
    total = np.bincount(of, count)
    kinds = np.maximum(np.bincount(of, count > 0), 1)  # the more different bytes follow, the more likely is a new one
    frequent = (total >= MIN_COUNT) | (length == 0)
    probability = np.where(frequent[of], (count + kinds[of] * below) / (total + kinds)[of], below)
    gain = np.bincount(of, count * np.log(probability / below))
    telling = frequent & (gain >= np.maximum(MIN_TOTAL_GAIN, MIN_GAIN * total))
    return of[at], telling[of[at]], probability[at]


def root_probabilities(code: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability of each code's last byte after up to ROOT bytes."""
    probability = np.full(len(code), 1 / 256)
    for length in range(ROOT + 1):
        probability = _lengthen(code, n, ROOT, length, probability)[2]
    return probability


def tree_probabilities(code: np.ndarray, n: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Probability of each code's last byte after the longest context that stays, for all codes of a part.

    ``root`` is the probability after ROOT bytes.  All suffixes of a context that stays do so too.
    """
    levels = [(None, None, root)]
    for length in range(ROOT + 1, DEPTH + 1):
        levels.append(_lengthen(code, n, DEPTH, length, levels[-1][2]))
    out, settled = root.copy(), np.zeros(len(code), bool)
    longer = np.zeros(len(code), bool)
    for context, telling, probability in levels[:0:-1]:
        stays = (np.bincount(context, telling | longer) > 0)[context]
        out = np.where(stays & ~settled, probability, out)
        settled, longer = settled | stays, stays
    return out


def _word_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all texts' words in a row, an end behind each text, and the number of each text's words."""
    index: dict[bytes, int] = {}
    tokens, sizes = [], []
    for text in texts:
        words = [*_words(text), END]
        new = set(words).difference(index)
        index.update(zip(new, range(len(index), len(index) + len(new))))
        tokens.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        sizes.append(len(words))
    return pd.util.hash_array(np.array(list(index), dtype=object), categorize=False)[np.concatenate(tokens)], np.array(sizes)


def _keys(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """What is looked up for each text: the contexts with their next bytes, and the words; both with their number in each text."""
    data, first, stop = _bytes(texts)
    return [(_codes(data, first, stop), stop - first), _word_codes(texts)]


def _summed(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes and their total counts."""
    order = np.argsort(code)
    code, n = code[order], n[order]
    start = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[: len(code)])
    return code[start], np.add.reduceat(n, start) if len(code) else n


def count_keys(docs: DataFrame) -> DataFrame:
    """Occurrences n of each context code and word in the rows marked ``learn``: is_word, code, n.  Others are there with n = 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2
        for part in slices(batches, limit=CHUNK_BYTES):
            learn = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for kind, (code, sizes) in enumerate(_keys(part.column(0).to_pylist())):
                learned = np.repeat(learn, sizes)
                known, n = np.unique(code[learned], return_counts=True)
                other = np.setdiff1d(code[~learned], known)
                code, n = np.concatenate([known, other, gathered[kind][0]]), np.concatenate([n, np.zeros(len(other), np.int64), gathered[kind][1]])
                gathered[kind] = _summed(code, n)
                if len(gathered[kind][0]) > GATHERED:
                    yield from rows(kind, *gathered[kind])
                    gathered[kind] = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for kind in (0, 1):
            yield from rows(kind, *gathered[kind])

    def rows(kind: int, code: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(code), 100_000):
            some = code[i : i + 100_000].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), kind > 0)), pa.array(some), pa.array(n[i : i + 100_000])], ["is_word", "code", "n"])

    return docs.select("text", "learn").mapInArrow(run, "is_word boolean, code long, n long").groupBy("is_word", "code").agg(F.sum("n").alias("n"))


def tree_values(counts: DataFrame) -> DataFrame:
    """Log10 probability of every context's next byte by the tree that the counts give: code, n, value."""
    next_byte = F.col("code").bitwiseAND(F.lit(255))
    nearest = F.shiftright("code", 8 * (DEPTH + 1 - ROOT))
    # At most 256 bytes after each of 256 ** ROOT contexts, whatever the size of the corpus.
    short = counts.groupBy((nearest * 256 + next_byte).alias("code")).agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    known = short["code"].to_numpy().astype(np.uint64)
    root = counts.sparkSession.sparkContext.broadcast((known, root_probabilities(known, short["n"].to_numpy())))

    def judge(rows: pa.Table) -> pa.Table:
        code, n = rows["code"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        known, probability = root.value
        found = tree_probabilities(code, n, probability[np.searchsorted(known, _root_codes(code))])
        return pa.table({"code": rows["code"], "n": rows["n"], "value": np.log10(found)})

    parts = 8 + counts.count() // PART_SIZE
    part = F.pmod(F.xxhash64(F.shiftright("code", 8 * (DEPTH - ROOT))), F.lit(parts))
    return counts.select("code", "n", part.alias("part")).groupBy("part").applyInArrow(judge, "code long, n long, value double")


def text_scores(docs: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text, learn) by a model of the rows marked ``learn``.

    Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score (by word frequencies) and
    score (by the tree), both log10 probabilities of the text.  Rows with equal or missing ids stay apart.
    """
    counts = stored(count_keys(docs), "context_counts")
    words = counts.where("is_word").drop("is_word")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    share = F.log10((F.col("n") + 0.5) / F.lit(total + 0.5 * (different + 1)))
    values = tree_values(counts.where("not is_word").drop("is_word")).select(F.lit(False).alias("is_word"), "code", "n", "value")
    values = stored(values.unionAll(words.select(F.lit(True), "code", "n", share)), "context_values")

    # The frequent ones are those above the lowest power of two that leaves few enough.
    size = F.floor(F.log2(F.col("n") + 1)).cast("int")
    sizes = {r["size"]: r["count"] for r in values.groupBy(size.alias("size")).count().collect()}
    least = next(s for s in range(65) if sum(n for k, n in sizes.items() if k >= s) <= FREQUENT)
    frequent = []
    for is_word in (False, True):
        found = values.where((size >= least) & (F.col("is_word") == is_word)).select("code", "n", "value").toArrow()
        code = found["code"].to_numpy().view(np.uint64)
        order = np.argsort(code)
        frequent.append((code[order], found["value"].to_numpy()[order], found["n"].to_numpy()[order] > 0))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, limit=CHUNK_BYTES):
            columns = [pa.array(np.arange(row, row + part.num_rows)), part.column(0), part.column(2)]
            row += part.num_rows
            for (code, sizes), (known, value, seen) in zip(_keys(part.column(1).to_pylist()), frequent.value):
                start = np.cumsum(sizes) - sizes
                once, at = np.unique(code, return_inverse=True)
                place = np.minimum(np.searchsorted(known, once), max(0, len(known) - 1))
                found = known[place] == once if len(known) else np.zeros(len(once), bool)
                each = np.zeros((2, len(once)))
                each[:, found] = value[place[found]], seen[place[found]]
                rare = ~found[at]
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, start, dtype=np.int64))])
                columns += [
                    pa.array(sizes.astype(np.int64)), *[pa.array(np.add.reduceat(e[at], start)) for e in each],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(code[rare].view(np.int64))),
                ]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = {False: "tree", True: "word"}
    fields = {f"{kind}_{field}": t for kind in kinds.values() for field, t in (("n", "long"), ("value", "double"), ("seen", "double"), ("rare", "array<long>"))}
    names = ["row", "doc_id", "learn", *fields]
    schema = ", ".join(["row long, doc_id long, learn boolean", *[f"{f} {t}" for f, t in fields.items()]])
    scored = stored(docs.select("doc_id", "text", "learn").mapInArrow(score, schema), "text_scores")

    rare = [scored.select("row", F.lit(is_word).alias("is_word"), F.explode(f"{kind}_rare").alias("code")) for is_word, kind in kinds.items()]
    looked_up = rare[0].unionAll(rare[1]).join(values.where(size < least), ["is_word", "code"])
    more = looked_up.groupBy("row").agg(
        *[F.sum(F.when(F.col("is_word") == is_word, F.col("value"))).alias(f"{kind}_more") for is_word, kind in kinds.items()],
        F.count_if(F.col("is_word") & (F.col("n") > 0)).alias("seen_more"),
    )
    zero = F.lit(0)
    return scored.drop("tree_rare", "word_rare").join(more, "row", "left").select(
        "doc_id", "learn", F.col("word_n").alias("n_tokens"),
        (F.col("word_seen") + F.coalesce("seen_more", zero)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_value") + F.coalesce("word_more", zero)).alias("base_score"),
        (F.col("tree_value") + F.coalesce("tree_more", zero)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the suffix tree and by word frequencies, learned from four fifths of them.

    Documents without an id are scored but not learned from.
    """
    learn = F.coalesce(fold("doc_id", 5) != 1, F.lit(False))
    found = text_scores(read_table(spark, data_dir, "documents").select("doc_id", "text", learn.alias("learn")))
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

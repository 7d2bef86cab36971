"""The trie of conversation prefixes: who shares which first turns, and what sharing saves.

A node is a different sequence of first turns; the root is the empty one.  Most
prefixes of a corpus belong to one conversation only, and their nodes can be written
down where the conversation is.  A count-min sketch of all prefix digests tells which
these are: it never counts too few, so an estimate of one proves it.  Only the
others, possibly shared, are shuffled and counted exactly.

A node is named after its member with the smallest conv_id, its owner.  A conversation
owns all nodes from some depth to its end, so each node's subtree splits into the
last parts of its members' paths, and sums over a subtree are sums over the
node's members.

The turns of one conversation are ordered and numbered in one task, as a stream that
may spill; everything else is spread by prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, stored

#: Cells of each of the sketch's two rows, as a power of two.  It follows the number of
#: prefixes up to MAX_BITS (16 MB in all); beyond, more prefixes are shuffled than need be.
MIN_BITS, MAX_BITS = 16, 26
#: Cells that travel together while sketches are added up.
BLOCK = 1 << 13
#: Conversations whose ids are written down together for a node's digest.
ID_BLOCK = 1 << 14


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Per turn: conv_id, place (from 1), two hashes of role and text, and n_words.

    Turns are ordered by turn, null first, then by role and text.  Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "_role", "_text")
    return conversations.select("conv_id", "turn", role.alias("_role"), text.alias("_text")).select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.xxhash64("_role", "_text").alias("one"),
        F.xxhash64("_text", F.lit(1), "_role").alias("two"),
        F.regexp_count("_text", F.lit(r"[^ \t-\r]+")).cast("long").alias("n_words"),
    )


def with_shared_openings(turns: DataFrame, group: int = 20, longest: int = 4) -> DataFrame:
    """Rebuild each conversation c to open with turns of conversation c - c % group.

    The first crc32(c) % longest turns of c give way to as many of that conversation, or to
    all it has.  Returns a row for each turn and one of place 0 before them.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest).alias("taken")
    convs = turns.select("conv_id").distinct().select("conv_id", taken, (F.col("conv_id") - F.col("conv_id") % group).alias("opener"))
    openings = turns.where(F.col("place") < longest).withColumnRenamed("conv_id", "opener")
    opened = convs.join(openings, "opener").where("place <= taken")
    own = turns.withColumn("taken", taken).where("place > taken")
    start = convs.select("conv_id", *[F.lit(0).cast(t).alias(c) for c, t in turns.dtypes if c != "conv_id"])
    columns = turns.columns
    return start.unionByName(opened.select(*columns)).unionByName(own.select(*columns))


def prefixes(turns: DataFrame) -> DataFrame:
    """Per prefix of each conversation: conv_id, depth, length, digest (one, two), n_words of the last turn.

    ``turns`` have a row of place 0 for every conversation.  ``before`` and ``after`` are the
    digests of the neighbouring prefixes.  A digest is the exclusive or of its turns' hashes with their depths.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    numbered = turns.withColumn("depth", F.row_number().over(order) - 1)
    salted = lambda c: F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(c, "depth")).otherwise(0)).over(order)
    digests = numbered.select("conv_id", "depth", "place", "n_words", salted("one").alias("one"), salted("two").alias("two"))
    return digests.select(
        "conv_id", "depth", "one", "two", "n_words",
        F.max("depth").over(Window.partitionBy("conv_id")).alias("length"),
        F.lag("one").over(order).alias("before"),
        F.lead("one").over(order).alias("after"),
    )


class Sketch:
    """Count-min sketch with two rows of counters that stop at two: was a digest seen more than once?"""

    def __init__(self, bits: int, repeated: np.ndarray):
        self.bits, self.repeated = bits, repeated

    @staticmethod
    def cells(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """A digest's cell in each row; the rows follow each other."""
        digests = digests.view(np.uint64)
        mask = np.uint64((1 << bits) - 1)
        return (digests & mask).astype(np.int64), (digests >> np.uint64(32) & mask).astype(np.int64) + (1 << bits)

    def maybe_shared(self, digests: np.ndarray) -> np.ndarray:
        return np.logical_and(*[self.repeated[c >> 3] >> (c & 7).astype(np.uint8) & 1 > 0 for c in self.cells(digests, self.bits)])


def sketch_prefixes(found: DataFrame) -> Sketch:
    """Each task counts its own prefixes; blocks of counters are then added up."""
    bits = min(MAX_BITS, max(MIN_BITS, (8 * found.count()).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bits, np.uint8)
        for batch in batches:
            cells, n = np.unique(np.concatenate(Sketch.cells(batch.column(0).to_numpy(), bits)), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + np.minimum(n, 2), 2)
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for i in range(0, len(used), 256):
            part = used[i : i + 256]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([b.tobytes() for b in blocks[part]], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in the order of their blocks, so one block at a time is enough."""
        block, total = None, None
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != block:
                    if block is not None:
                        yield _packed(block, total)
                    block, total = number, np.zeros(BLOCK, np.uint8)
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        if block is not None:
            yield _packed(block, total)

    partial = found.select("one").mapInArrow(count, "block long, counts binary")
    merged = partial.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block long, repeated binary").toArrow()
    repeated = np.zeros((2 << bits) // BLOCK * (BLOCK // 8), np.uint8).reshape(-1, BLOCK // 8)
    for block, part in zip(merged["block"].to_pylist(), merged["repeated"].to_pylist()):
        repeated[block] = np.frombuffer(part, np.uint8)
    return Sketch(bits, repeated.ravel())


def _packed(block: int, counts: np.ndarray) -> pa.RecordBatch:
    repeated = np.packbits(counts > 1, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([repeated], pa.binary())], ["block", "repeated"])


def _screened(found: DataFrame, sketch: Sketch) -> DataFrame:
    """Replace the digests of neighbours by whether these prefixes may be shared, and add the same for the prefix itself."""
    shared = found.sparkSession.sparkContext.broadcast(sketch)
    kept = ["conv_id", "depth", "one", "two", "n_words", "length"]
    names = {"one": "shared", "before": "before_shared", "after": "after_shared"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index
            flags = []
            for name in names:
                column = batch.column(at(name))
                flags.append(pa.array(shared.value.maybe_shared(column.fill_null(0).to_numpy()), mask=column.is_null().to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([*[batch.column(at(c)) for c in kept], *flags], [*kept, *names.values()])

    types = dict(found.dtypes)
    schema = ", ".join([*[f"{c} {types[c]}" for c in kept], *[f"{c} boolean" for c in names.values()]])
    return found.mapInArrow(run, schema)


def _ids_sha256(ends: DataFrame) -> DataFrame:
    """Per digest (one, two): SHA-256 of the comma-joined conv_ids in numeric order, of any number of them."""
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    # A block holds a bounded number of different ids.
    parts = ends.groupBy("one", "two", block.alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            for one, two, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if (one, two) != node:
                    if node:
                        yield row(node, sha)
                    node, sha = (one, two), hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
        if node:
            yield row(node, sha)

    def row(node: tuple[int, int], sha) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([sha.hexdigest()])], ["one", "two", "ends_sha256"])

    ordered = parts.repartition("one", "two").sortWithinPartitions("one", "two", "block")
    return ordered.select("one", "two", "ids").mapInArrow(digest, "one long, two long, ends_sha256 string")


def _id_sha256(conv_id: str) -> Column:
    return F.sha2(F.col(conv_id).cast("string"), 256)


def trie_nodes(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (see ``prefixes``).

    conv_id is the node's smallest member and, with depth, its key.  n_convs counts
    members, n_children and n_leaves nodes below; saved_tokens are the words that need not be
    read again in the subtree if each node is read once; ends_sha256 is a digest of the members that end here.
    """
    nothing = F.sha2(F.lit(""), 256)
    every = stored(prefixes(turns), "prefixes")
    screened = stored(_screened(every, sketch_prefixes(every)), "screened_prefixes")
    maybe = screened.where("shared")
    key = ["one", "two", "depth"]
    ends = F.count_if(F.col("depth") == F.col("length"))
    counted = maybe.groupBy(*key).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), ends.alias("n_ends"))
    owned = stored(maybe.join(counted, key), "shared_prefixes")

    # What each member adds to the subtrees on its path.
    path = Window.partitionBy("conv_id").orderBy("depth")
    mine = F.col("owner") == F.col("conv_id")
    below = path.rowsBetween(0, Window.unboundedFollowing)
    at_end = F.when(F.col("depth") == F.col("length"), mine & (F.col("n_ends") == F.col("n_convs")))
    next_owned = F.when(F.col("after_shared"), F.lead(mine).over(path)).otherwise(F.col("after_shared").isNotNull())
    members = owned.withColumns(
        {
            "saved": F.sum(F.when(mine, (F.col("n_convs") - 1) * F.col("n_words")).otherwise(0)).over(below),
            # An end that is not among the shared prefixes is a leaf of its own.
            "leaf": F.coalesce(F.bool_or(at_end).over(Window.partitionBy("conv_id")), F.lit(True)).cast("long"),
            "child": next_owned.cast("long"),
            "parent": F.when(F.col("before_shared"), F.lag("owner").over(path)).when(F.col("depth") > 0, F.col("conv_id")),
        }
    )
    members = stored(members, "trie_members")
    shared = members.groupBy(*key).agg(
        F.first("owner").alias("conv_id"), F.max(F.when(mine, F.col("parent"))).alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.first("n_ends").alias("n_ends"),
    )
    digests = _ids_sha256(members.where("depth = length").select("one", "two", "conv_id"))
    shared = shared.join(digests, ["one", "two"], "left").withColumn("ends_sha256", F.when(F.col("n_ends") > 0, F.col("ends_sha256")).otherwise(nothing))

    # Nodes of one conversation alone, written where they are; the first of them takes its parent from the shared part.
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    def alone(rows: DataFrame, depth: Column, parent: Column) -> DataFrame:
        last = depth == F.col("length")
        return rows.select(
            "conv_id", depth.alias("depth"), parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
            F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"), F.when(last, _id_sha256("conv_id")).otherwise(nothing).alias("ends_sha256"),
        )

    tails = alone(screened.where("not shared and not coalesce(before_shared, false)"), F.col("depth"), F.when(F.col("depth") > 0, F.col("conv_id")))
    first = alone(members.where("not after_shared"), F.col("depth") + 1, F.col("owner"))
    nodes = shared.select(*columns).unionByName(first).unionByName(tails)
    return nodes.withColumn("depth", F.col("depth").cast("long"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each opened like the first of its twenty."""
    return trie_nodes(with_shared_openings(numbered_turns(read_table(spark, data_dir, "conversations"))))

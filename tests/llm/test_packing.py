import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnrisk.llm.packing import WordTokenizer, pack_documents, plan_places

DOCS = "doc_id long, text string, length string, sequence_id int"


def _placed(histogram, capacity):
    """Every piece of a plan as (sequence, place, length)."""
    out = []
    for length, first, last, sequence, each, place in plan_places(histogram, capacity):
        out += [(sequence + (r - first) // each, place + (r - first) % each * length, length) for r in range(first, last + 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 4096])
    histogram = {n: rng.choice([1, 2, 3, 500]) for n in rng.sample(range(1, capacity + 1), min(capacity, rng.randint(1, 60)))}
    placed = _placed(histogram, capacity)
    assert {n: sum(p[2] == n for p in placed) for n in histogram} == histogram
    end = {}
    for sequence, place, length in placed:
        assert place == end.get(sequence, 0)
        end[sequence] = place + length
        assert end[sequence] <= capacity
    large = sum(3 * n > capacity for _, _, n in placed)
    assert len(end) <= max(large, 1) + 2 * sum(p[2] for p in placed) / capacity


def test_large_pieces_are_matched_and_small_ones_fill_the_tightest_gap():
    placed = _placed({6: 1, 4: 1, 7: 1, 3: 1}, 10)
    assert placed == [(0, 0, 7), (0, 7, 3), (1, 0, 6), (1, 6, 4)]


def test_word_by_word_ids_equal_those_of_whole_texts(word_tokenizer):
    texts = ["The end.  the,the\n\nTHE end", "", " ", "don't!", "a.b., 12 3.", "the\tthe the", "é the", "x" * 5000]
    whole = Tokenizer.from_file(word_tokenizer)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(word_tokenizer).encode(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_pack_documents(spark, word_tokenizer):
    rows = [(1, "a b c d e f g h i j k", "x", 0), (2, None, "x", 0), (3, "", "x", 0), (4, "a b", "x", 0), (5, "a b", None, 0)]
    got = {(r.doc_id, r.piece): r for r in pack_documents(spark.createDataFrame(rows, DOCS), word_tokenizer, capacity=4).collect()}
    assert {k: (r.start, r.length) for k, r in got.items()} == {
        (1, 0): (0, 4), (1, 1): (4, 4), (1, 2): (8, 4), (2, 0): (0, 1), (3, 0): (0, 1), (4, 0): (0, 3), (5, 0): (0, 3),
    }
    assert got[2, 0].ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())
    assert got[4, 0].ids_crc32 == got[5, 0].ids_crc32
    assert len({r.sequence_id for r in got.values()}) == 5


def test_no_documents(spark, word_tokenizer):
    assert pack_documents(spark.createDataFrame([], DOCS), word_tokenizer).collect() == []

"""Packing: every id lies in one place, and windows are full."""

import os

import numpy as np
from tokenizers import Tokenizer

from roadpulse.llm.packing import Packer, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read_back(windows):
    """The documents that lie in windows of pieces, and the windows' lengths."""
    docs, lengths = {}, []
    for window in windows:
        lengths.append(sum(len(ids) for _, _, ids in window))
        for row, at, ids in window:
            docs.setdefault(row, []).append((at, ids.tolist()))
    return {row: [i for _, ids in sorted(pieces) for i in ids] for row, pieces in docs.items()}, lengths


def test_pieces_add_up_to_the_documents():
    rng = np.random.default_rng(5)
    for most_open in (3, 1024):
        packer = Packer(64, most_open)
        docs = {row: np.arange(n, dtype="<u4") for row, n in enumerate(rng.geometric(0.04, 3000))}
        windows = [w for row, ids in docs.items() for w in packer.add(row, ids)]
        assert packer.counts.sum() <= most_open
        cut = sum(at % 64 > 0 for w in windows for _, at, _ in w)
        windows += packer.close()
        got, lengths = _read_back(windows)
        assert got == {row: ids.tolist() for row, ids in docs.items()}
        short = [n for n in lengths if n < 64]
        assert len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)
        if most_open == 1024:
            assert not cut  # while many windows are open, only documents longer than one are cut


def test_level_with_the_smallest_sum_of_squares_is_chosen():
    packer = Packer(10)
    for counts, n in [({2: 3, 5: 1, 7: 2}, 3), ({4: 1}, 4), ({4: 5, 8: 5}, 4), ({}, 6)]:
        packer.counts[:] = 0
        for level, count in counts.items():
            packer.counts[level] = count

        def squares(level):
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + n] += level + n < 10
            return int((after**2).sum())

        best = min(squares(level) for level in range(10 - n + 1) if level == 0 or packer.counts[level])
        assert squares(packer.level_for(n)) == best


def test_packed_table_holds_all_ids(spark):
    long = "Zwölf Boxkämpfer jagen's, 3.50 $ quer! " * 2000
    rows = [(1, "Hello, World"), (2, None), (3, ""), (4, " \n"), (5, long), (6, "Hello, World"), (7, "é ́x it's<|endoftext|> ok"), (None, "lone")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(2)
    packed = pack_documents(table, TOKENIZER, size=512).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        pieces = sorted((r.start, r.ids) for r in packed if r.doc_id == doc_id)
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == want
        assert {r.doc_tokens for r in packed if r.doc_id == doc_id} == {len(want)}
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert all(n == 512 or n & (n - 1) == 0 for n in ends.values())
    assert pack_documents(table.limit(0), TOKENIZER).count() == 0

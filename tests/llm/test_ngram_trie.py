"""The encoded trie against plain dictionaries, in memory and from a mapped file."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from tidewater.llm.ngram_model import DISCOUNT, NEXT_BITS, EliasFano, Trie, restore


@pytest.mark.parametrize("top", [1, 50, 3000, 1 << 20, 1 << 40, 1 << 62])
@pytest.mark.parametrize("n", [1, 2, 63, 64, 2000])
def test_sequence_is_searched_as_stored(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n).astype(np.uint64))
    stored = EliasFano(np.frombuffer(EliasFano.encode(values), np.uint8))
    assert (stored.get(np.arange(n)) == values).all()
    asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, 2 * top, 500).astype(np.uint64), [np.uint64(0), np.uint64((1 << 64) - 1)]])
    place, found = stored.find(asked)
    assert (found == np.isin(asked, values)).all() and (place[found] == np.searchsorted(values, asked[found])).all()
    begin, end = np.sort(rng.integers(0, n + 1, (2, len(asked))), axis=0)
    place, found = stored.find(asked, begin, end)
    assert [bool(f) for f in found] == [v in values[a:b] for v, a, b in zip(asked, begin, end)]
    assert (values[place[found]] == asked[found]).all() and (place[found] >= begin[found]).all() and (place[found] < end[found]).all()


def test_trie_from_a_mapped_file(tmp_path):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 1 << 40, 300).astype(np.uint64)
    keys = np.unique((rng.choice(contexts, 5000) << np.uint64(NEXT_BITS)) | rng.integers(0, 400, 5000).astype(np.uint64))
    counts = rng.integers(1, 9, len(keys))
    path = tmp_path / "grams.trie"
    path.write_bytes(Trie.build(keys, counts))
    successors = collections.defaultdict(dict)
    for key, count in zip(keys.tolist(), counts.tolist()):
        successors[key >> NEXT_BITS][key & (1 << NEXT_BITS) - 1] = count
    asked = np.concatenate([keys, keys ^ np.uint64(1), rng.integers(0, 1 << 63, 500).astype(np.uint64)])
    for trie in (Trie(str(path)), Trie(path.read_bytes())):
        for key, got in zip(asked.tolist(), restore(trie.look_up(asked))):
            own = successors.get(key >> NEXT_BITS, {})
            total, count = sum(own.values()), own.get(key & (1 << NEXT_BITS) - 1, 0)
            expected = [total, DISCOUNT * len(own) / total, (count - DISCOUNT) / total if count else 0] if own else [0, 0, 0]
            assert got == pytest.approx(expected, rel=1e-3)
    assert not Trie(Trie.build(keys[:0], counts[:0])).look_up(keys).any()

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quire.llm.bpe import Encoder, read_vocabulary
from quire.llm.packing import best_fit_decreasing, pack
from tests.llm.rows import ODD_TEXTS, documents, words


@given(st.lists(st.integers(1, 50), max_size=80))
def test_best_fit_equals_a_plain_search(sizes):
    free, packed = [], []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [f for f in free if f >= sizes[piece]]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - sizes[piece])
        else:
            free.append(50 - sizes[piece])
    packed = best_fit_decreasing(sizes, 50)
    assert sorted(i for s in packed for i in s) == list(range(len(sizes)))
    assert sorted(50 - sum(sizes[i] for i in s) for s in packed) == sorted(free)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_every_token_is_packed_once(spark):
    texts = ODD_TEXTS + [" ".join(words(n, n)) for n in range(1, 300, 7)]
    vocabulary = read_vocabulary()
    found = defaultdict(dict)
    rows = pack(documents(spark, texts), vocabulary, 256).collect()
    for row in rows:
        ids, positions = np.frombuffer(row["ids"], "<u2"), np.frombuffer(row["positions"], "<u2")
        ends = row["segment_ends"]
        assert len(ids) == 256 and ends[-1] == row["n_tokens"] and (ids[ends[-1] :] == ids.dtype.type(49407)).all()
        for doc, offset, start, end in zip(row["doc_ids"], row["offsets"], ends, ends[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            found[doc][offset] = ids[start:end]
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    wanted = Encoder(vocabulary).encode([(t or "").encode() for t in texts])
    for i, raw in enumerate(wanted):
        whole = [x for _, part in sorted(found[i].items()) for x in part.tolist()]
        assert whole == np.frombuffer(raw, "<u4").tolist()
    assert pack(documents(spark).limit(0), vocabulary).collect() == []

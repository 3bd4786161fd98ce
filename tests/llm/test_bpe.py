import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import bpe
from quire.llm.bpe import Encoder, RESULTS, encode_and_decode, read_vocabulary
from tests.llm.rows import ODD_TEXTS, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("aeiounstr'.,!? \n\t\ue000AEİéé ​ \x1c\x85<|>"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_ids_and_text_equal_those_of_the_library(encoder, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    raw = encoder.encode([text.encode()])[0]
    assert list(struct.unpack(f"<{len(raw) // 4}I", raw)) == ids
    assert encoder.decode([raw])[0] == library.decode(ids, skip_special_tokens=False)


def test_ids_text_and_digests_of_odd_texts(spark, vocabulary, library):
    got = {r["doc_id"]: tuple(r)[1:] for r in encode_and_decode(documents(spark), vocabulary, results=[*RESULTS]).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        raw = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(x).hexdigest() for x in (raw, decoded.encode())]
        assert got[i] == (len(ids), raw, decoded, *digests), i
    assert encode_and_decode(documents(spark).limit(0), vocabulary).collect() == []


def test_pipeline_ends_in_token_ids(spark, vocabulary, library):
    encoded = corpus_pipeline.encode(spark, documents(spark), "").collect()
    assert len(encoded) == len(ODD_TEXTS)
    for row in encoded:
        ids = struct.unpack(f"<{row['n_tokens']}I", row["ids"])
        assert list(ids) == library.encode(ODD_TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids


def test_a_full_memory_changes_nothing(vocabulary, monkeypatch):
    texts = [[f"{word} {word}s, {word.upper()}".encode() for word in (f"wörd{i}", f"word{i}", "same")] for i in range(30)]
    wanted = [Encoder(vocabulary).encode(text) for text in texts]
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 200)
    encoder = Encoder(vocabulary)
    assert [encoder.encode(text) for text in texts] == wanted
    assert encoder.encode([]) == [] and encoder.encode([b"", b" \n"]) == [b"", b""]

import os
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm.bpe import read_vocabulary
from tests.llm.rows import ODD_TEXTS, documents, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


def save_tables(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(None, None, None), (10**9, 0, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_from_odd_documents_to_tokens(spark, tmp_path):
    plain = [" ".join(words(80, i)) for i in range(60)]
    near = [text + " one more word" for text in plain[:5]]
    texts = [*plain, *near, *plain[:9], *ODD_TEXTS]
    docs = documents(spark, texts)
    save_tables(spark, docs.unionAll(docs).withColumns({"row": F.lit(1), "digest": F.lit("x"), "taken": F.lit(None).cast("int")}), tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_str(read_vocabulary())
    for row in rows:
        ids = struct.unpack(f"<{row['n_tokens']}I", row["ids"])
        assert list(ids) == library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
    found = {row["doc_id"] for row in rows}
    assert found >= set(range(5, 60)) and not found & set(range(60, 74))


def test_no_documents(spark, tmp_path):
    save_tables(spark, documents(spark).limit(0), tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

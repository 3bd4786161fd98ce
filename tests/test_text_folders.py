"""Folders of text files, and saved text that must come back unchanged."""

import os

import pytest

from quire.plans import recommend, words
from quire.sources.text_files import read_key_value, read_vectors, scan_text, write_key_value, write_vectors
from tests.helpers import assert_same_bag, data_dir, duck_rows


def write(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content.encode())


def test_common_words_of_nested_folders(spark, tmp_path):
    write(tmp_path, {
        "a/one.txt": "﻿kolo the\rmara x",
        "a/deep er/er/two.txt": "kolo\r\nThe kolo",
        "a/deep er/empty": "",
        "b/x.txt": "kolo mara x kolo\n﻿kolo",
        "b/sub/y.txt": "﻿﻿kolo",
        "stop": "the\n",
    })
    text = words.TextInputs(*(f"{tmp_path}/{name}" for name in ("a", "b", "stop")))
    assert [tuple(r) for r in words.common_words(spark, "", text=text).collect()] == [("kolo", 2), ("mara x", 1)]


def test_words_are_looked_up_in_a_saved_index(spark, tmp_path):
    write(tmp_path, {
        "my a/one +%20.txt": "﻿kolo the kolo\nmara",
        "my a/deep er/é two.txt": "kolo\r\nThe Kolo",
        "my a/the": "the",
        "b/x.txt": "kolo kolo kolo\rmara",
        "stop": "the\n",
    })
    text = words.TextInputs(*(f"{tmp_path}/{name}" for name in ("my a", "b", "stop")))
    every = [tuple(r) for r in words.index_text_files(spark, text, f"{tmp_path}/index").collect()]
    kolo = [("kolo", 1, "B", "x.txt", 3), ("kolo", 2, "A", "one +%20.txt", 2), ("kolo", 3, "A", "deep er/é two.txt", 1)]
    others = [("Kolo", 1, "A", "deep er/é two.txt", 1), ("mara", 1, "A", "one +%20.txt", 1), ("mara", 2, "B", "x.txt", 1)]
    assert sorted(every) == sorted(kolo + others)
    assert sorted(map(tuple, words.files_with_words(spark, f"{tmp_path}/index", ["kolo", "the"]).collect())) == kolo


@pytest.mark.parametrize("name", ["_drafts/one.txt", "deep/_two.txt", "deep/.hidden/three.txt"])
def test_no_file_is_left_out_silently(spark, tmp_path, name):
    write(tmp_path, {"one.txt": "a", "deep/_SUCCESS": "", name: "b"})
    with pytest.raises(ValueError, match="rename"):
        scan_text(spark, str(tmp_path))


def test_words_with_byte_order_marks_come_back(spark, tmp_path):
    rows = [("﻿" * n + word, n) for n in range(4) for word in ("", "a", "a﻿")]
    for number, row in enumerate(rows):  # each word once as the first of a file
        path = f"{tmp_path}/{number}"
        write_key_value(spark.createDataFrame([row, *rows], "word string, n bigint").coalesce(1), "word", "n", path)
        assert [tuple(r) for r in read_key_value(spark, path).collect()] == [row, *rows]


def test_vectors_with_any_id_and_number(spark, tmp_path):
    # Ids that look like separators, escapes or whole entries.
    ids = ["", "a:5,b:3", ":", ",", "\t", "\n", "\r\n", "%2C", "+", " a ", '"', "\\", " ", "﻿x", "é🙂", "\0"]
    ratings = [0.1, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, 123456789.123456789, 4.0]
    items = sorted((i, r) for i in ids for r in ratings)
    write_vectors(spark.createDataFrame([(-7, items), (2**62, items[:1])], "user_id bigint, items array<struct<item_id:string,rating:double>>"), f"{tmp_path}/v")
    got = {r["user_id"]: [(i["item_id"], repr(i["rating"])) for i in r["items"]] for r in read_vectors(spark, f"{tmp_path}/v").collect()}
    assert {u: sorted(v) for u, v in got.items()} == {-7: sorted((i, repr(r)) for i, r in items), 2**62: [(items[0][0], repr(items[0][1]))]}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_saved_vectors_of_all_users(spark, tables):
    assert_same_bag(recommend.user_vectors_roundtrip(spark, data_dir(tables)), duck_rows(recommend.USER_VECTORS_ROUNDTRIP_SQL, data_dir(tables)))

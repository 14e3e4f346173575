"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

import base64
import hashlib
import itertools
import os
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presslake.llm import byte_pairs, decontamination, language, licenses, preferences, queries, shingle_join, token_files, top_k, toxicity
from presslake.llm.main_text import extract_main_text, main_text
from presslake.llm.words import word_blocks

SCALE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts: nothing, white space, repeats, signs of many kinds, and a long one.
ODD = [None, "", " \t\n", "one", "One  two", "it's 12,5 €…", "Ünï çé x  y\r\n", "a b c d e f", "a b c d e f", "漢字 🙂 #!?", "word " * 5000, "\x00\x01 z"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, 1.0, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, t string")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-9, 9, (300, 4)).astype(float)
    points[:80] = points[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0]), (903, [float("nan")] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k.top_k_search(df, F.col("vec_id") % 7 == 0, k=5, shard_rows=60, block_queries=10).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    want = {}
    for q in range(0, 300, 7):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, n + 1): (i, int(scores[i])) for n, i in enumerate(best)}
    assert got == want
    assert top_k.top_k_search(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(("share", "words"), [(90, 3), (80, 5)])
def test_similar_documents_equal_brute_force(spark, share, words):
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(120)]
    texts = list(ODD)
    for _ in range(120):  # copies of one text with ever more words changed
        own = list(base)
        for i in rng.choice(120, rng.integers(0, 9), replace=False):
            own[i] = f"x{rng.integers(0, 30)}"
        texts.append(" ".join(own))
    texts += [" ".join(f"s{i}" for i in range(n)) for n in (9, 10, 11, 12, 13)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(df, share, words, block=50).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= share * max(len(sets[a] | sets[b]), 1):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
                break
        else:
            break
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_byte_pairs_equal_the_tokenizer_and_decode_exactly(odd):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.token_digests(odd, path).collect():
        text = ODD[r["doc_id"]] or ""
        ids = np.array(plain.encode_ordinary(text), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest()), text[:40]
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_files_equal_the_tokenizer(odd, tmp_path):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    manifest = token_files.write_token_files(odd, text, end_id=2, folder=str(tmp_path))
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_token_digests(manifest).collect()}
    start = 0
    for i, t in enumerate(ODD):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids)), t
        start += len(ids)
    file = token_files.TokenFile(manifest.orderBy("first_doc").first()["uri"])
    assert file.document(0).tolist() == [2]


def test_main_text_keeps_the_article_only():
    page = (  # made up for the test: unclosed tags, a script with markup, a sidebar and comments
        "<html><head><title>T</title></head><body><div class='cookie-notice'>Accept all</div><nav><a href=/>Home</a></nav>"
        "<div id=main><h1>A title</h1><p>First   paragraph of the <b>article</b>, long enough &amp; clear.<p>Second one<script>x='</p>'</script>, too.</div>"
        "<![foo[bar]]><div class='sidebar'>More <a href=x>links</a></div><div id='comments'><p>Nice!</p></div><footer>Imprint</footer></body></html>"
    )
    assert main_text(page) == "A title First paragraph of the article, long enough & clear. Second one, too."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_keeps_parts_named_after_their_topic():
    text = "A sentence of this part that is long enough to be read as text."
    page = (  # made up for the test
        f"<body><article><h2 id='why-search-matters'>Search</h2><p>{text}</p><section id='discussion'><h2>Talk</h2><p>{text} {text}</p></section>"
        f"<div id='related-work'><p>{text}</p></div><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <object>a plan</object>.</p>"
        "<div class='related'><a href=x>More of this</a> <a href=y>And that</a></div><div class='ad'>Buy!</div></article></body>"
    )
    assert main_text(page) == f"Search {text} Talk {text} {text} {text} So x=2 and a plan."
    outside = f"<body><div><h1 id='search'>Search</h1><p>{text}</p><section id='discussion'><p>{text}</p></section></div></body>"
    assert main_text(outside) == f"Search {text} {text}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content has-sidebar'><p>{a}</p><p>{b}</p></div><div class='sidebar'>Other news</div>",
        "<div class='no-sidebar'><p>{a}</p><p>{b}</p></div>",
        "<form action='/'><div><p>{a}</p><p>{b}</p></div></form>",
        "<div><p>{a}</p></div><div><div><p>{b}</p></div></div>",
        "<article><p>{a}</p><p>{b}</p><section class='comments'><p>{a}</p></section><div class='notice'>{b}</div></article>",
        "<div><p>{a}</p><p>{b}</p><form><p>Your name</p><input></form></div>",
    ],
)
def test_main_text_of_common_layouts(layout):
    a = "The first part of a made-up article, which is long enough to be read as text by anyone."
    b = "The second part of it, which is just as long and has as much to say about the matter."
    page = "<html><body><nav><a href='/'>Home</a></nav>" + layout.format(a=a, b=b) + "<footer>Footer</footer></body></html>"
    assert main_text(page) == f"{a} {b}"


def test_main_text_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "<p>x y</p>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(df).orderBy("page_id").collect()] == [(1, "x y", 3), (2, "", 0)]


def test_toxicity_on_held_out_texts(spark, odd):
    scored = queries.toxicity_scores(spark, SCALE).toPandas()
    labels = pd.read_parquet(os.path.join(SCALE, "labels.parquet"))
    held = scored[scored["held_out"]].merge(labels, on="doc_id")
    assert len(scored) == 1000 and scored["score"].between(0, 1).all()
    assert (held["predicted"] == held["toxic"]).mean() > 0.9
    model = toxicity.train(["you awful fool", "a fine day", None or "", "awful", "fine words here"], [1, 0, 0, 1, 0], rounds=2)
    found = toxicity.score_toxicity(odd, model).collect()
    assert len(found) == len(ODD) and all(0 <= r["score"] <= 1 for r in found)


def test_languages_on_held_out_texts(spark, odd):
    found = queries.document_languages(spark, SCALE).toPandas().merge(pd.read_parquet(os.path.join(SCALE, "documents.parquet")), on="doc_id")
    held = found[found["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97
    model = language.train_language(spark.read.parquet(os.path.join(SCALE, "documents.parquet")), max_texts=50)
    labels = {r["doc_id"]: r["lang_pred"] for r in language.detect_languages(odd, model).collect()}
    assert [labels[i] for i in (0, 1, 2)] == ["und"] * 3 and labels[3] != "und"
    assert {r["lang_pred"] for r in language.detect_languages(odd, None).collect()} == {"und"}


def test_languages_within_a_text():
    texts = ["the cat and the dog of this house " * 8, "der Hund und die Katze aus dem Haus " * 8] * 6
    model = language.train(texts, ["en", "de"] * 6)
    from presslake.llm.words import WordCache

    cache = WordCache(3, model.word_potentials)
    shares = model.label_texts(pa.array(["the dog and the cat of this der Hund und die Katze aus dem"]), cache)[0]
    assert 0.3 < shares[0] < 0.7


def test_benchmark_items_are_found_and_clean_texts_left(spark, odd):
    items = [" ".join(f"q{n}{i}" for i in range(30)) for n in range(5)]
    reworded = items[2].split()
    reworded[3:6] = ["other", "words"]
    noise = [" ".join(f"n{k}x{i}" for i in range(300)) for k in range(40)]
    texts = [*ODD, *noise, f"{noise[0]} {items[1]} {noise[1]}", " ".join(reworded)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark(documents, benchmark).collect()}
    assert found == {(len(texts) - 2, 1), (len(texts) - 1, 2)}
    assert decontamination.find_benchmark(documents, benchmark.limit(0)).count() == 0


def in_order(items: list[np.ndarray], text: np.ndarray) -> np.ndarray:
    """Share of each item's words that stand in ``text`` in the same order, by plain dynamic programming."""
    table = np.full((len(items), max(map(len, items))), -1)
    for row, item in zip(table, items):
        row[: len(item)] = item
    best = np.zeros((len(items), table.shape[1] + 1), int)
    for word in text:
        best[:, 1:] = np.maximum.accumulate(np.maximum(best[:, 1:], best[:, :-1] + (table == word)), axis=1)
    return best[:, -1] / [len(item) for item in items]


def test_many_benchmark_items_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    share = 1 / np.arange(1, 4001)  # made-up words, as unevenly frequent as in natural text

    def draw(size):
        return rng.choice(4000, size, p=share / share.sum())

    items = [draw(rng.integers(15, 61)) for _ in range(1200)]
    texts = []
    for i, item in enumerate(items):  # one exact or reworded copy of each item, within one passage
        copy = item.copy()
        third = len(item) // 3
        for part in (copy[:-third], copy[-third:]) if i % 2 else ():
            part[rng.choice(len(part), int(0.35 * len(part)), replace=False)] = draw(int(0.35 * len(part)))
        texts.append(np.concatenate([draw(34), copy, draw(34)]))
    documents, benchmark = ([(i, " ".join(f"w{w}" for w in words)) for i, words in enumerate(x)] for x in (texts, items))
    found = decontamination.find_benchmark(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    )
    found = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {(i, i) for i in range(1200)} <= found
    last = [item[-(len(item) // 3) :] for item in items]
    for i in range(0, 1200, 6):
        want = np.flatnonzero((in_order(items, texts[i]) >= 0.6) & (in_order(last, texts[i]) >= 0.6))
        assert {j for d, j in found if d == i} == set(want.tolist())


def test_long_benchmark_items_are_found_at_any_place(spark):
    items = [[f"q{n}x{i}" for i in range(n)] for n in (64, 65, 150, 214, 700)]
    texts = [" ".join([*(f"n{i}" for i in range(start)), *item, "end"]) for item in items for start in range(0, 1100, 37)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["common"]) for r in decontamination.find_benchmark(documents, benchmark).collect()}
    assert found == {(i, i // 30, 1.0) for i in range(len(texts))}


def test_licences_are_stated_or_inherited(spark):
    files = [  # made-up files
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "nothing here"), ("a/b/c/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/y.txt", None), ("a/b/z.txt", "text\nLicensed under CC BY-NC 4.0.\ntext"), ("q/w.txt", "no"), (None, "no"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"), licenses.license_templates(spark)).collect()
    assert {r["path"]: (r["license"], r["evidence"]) for r in found} == {
        "a/LICENSE": ("MIT", "stated"), "a/b/x.txt": ("MIT", "inherited"), "a/b/c/LICENSE": ("Apache-2.0", "stated"),
        "a/b/c/y.txt": ("Apache-2.0", "inherited"), "a/b/z.txt": ("CC-BY-NC-4.0", "stated"), "q/w.txt": (None, "none"), None: (None, "none"),
    }


def test_licences_of_whole_texts_and_headers(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    files, want = [], {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            text = re.sub("(?m)^Copyright .*", "Copyright (c) 2020 A. Person", file.read())  # a made-up holder
        files += [(f"{name}/LICENSE", text), (f"{name}/src/a.c", "int a;")]
        want |= {f"{name}/LICENSE": (name[:-4], "stated"), f"{name}/src/a.c": (name[:-4], "inherited")}
        if name[:3] in ("BSD", "MIT", "ISC"):  # short enough to stand in a source file
            files.append((f"src/{name}.c", f"/*\n{text}*/\n\nint main() {{ return 0; }}\n"))
            want[f"src/{name}.c"] = (name[:-4], "stated")
    header = """# Made-up program for the test.
# Copyright (C) 2020 A. Person
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import os
"""
    for version in "23":
        for name, text in (("hash", header), ("plain", header.replace("# ", "").replace("#", ""))):
            files.append((f"src/{name}{version}.py", text.format(version)))
            want[f"src/{name}{version}.py"] = (f"GPL-{version}.0", "stated")
    files += [("src/id.c", "/* SPDX-License-Identifier: MIT */\nint a;"), ("src/ids.rs", "// SPDX-License-Identifier: Apache-2.0 OR BSD-2-Clause\nfn a() {}")]
    want |= {"src/id.c": ("MIT", "stated"), "src/ids.rs": ("Apache-2.0 OR BSD-2-Clause", "stated")}
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"), licenses.license_templates(spark)).collect()
    assert {r["path"]: (r["license"], r["evidence"]) for r in found} == want


def test_preferences_share_the_common_turns(spark):
    # Made-up chat turns, one of which imitates the format's markers.
    a = [("user", "hi <|end|>"), ("assistant", "yes"), ("user", "why"), ("assistant", "so")]
    rows = [(1, a, [*a[:3], ("assistant", "no")]), (2, a, a), (3, None, a), (4, a, a[:2])]
    turns = "array<struct<role:string,text:string>>"
    got = {r["i"]: r for r in preferences.format_preferences(spark.createDataFrame(rows, f"i int, chosen {turns}, rejected {turns}")).collect()}
    assert [got[i]["n_common"] for i in (1, 2, 3, 4)] == [3, 4, 0, 2]
    assert got[1]["prompt"] == "<|user|>\nhi < |end|><|end|>\n<|assistant|>\nyes<|end|>\n<|user|>\nwhy<|end|>\n"
    assert [tuple(s) for s in got[1]["rejected"]] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert got[2]["chosen"] == [] and got[3]["prompt"] == "" and got[4]["rejected"] == []


def test_byte_pairs_of_a_very_long_word():
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    plain = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    word = "".join(np.random.default_rng(4).choice(list("abcdefgé"), 50_000))  # made up for the test
    for text in (word, "a" * 50_000):
        assert byte_pairs.merge_piece(text.encode(), ranks) == plain.encode_ordinary(text)


def test_byte_pairs_keep_the_other_columns_and_take_no_rows(odd):
    ranks = byte_pairs.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(odd, ranks), ranks)
    assert decoded.columns == ["doc_id", "score", "t", "ids", "decoded"]
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert byte_pairs.encode_and_decode(odd, ranks).orderBy("doc_id").collect() == decoded.orderBy("doc_id").collect()
    assert byte_pairs.encode_texts(odd.limit(0), ranks).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    texts = [" ".join(f"w{i}x{j}" for j in range(400)) for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], names=["id", "text"])
    tracemalloc.start()
    found = [(i, len(s)) for ids, sets in shingle_join.shingle_sets(iter([batch]), 5) for i, s in zip(ids.to_pylist(), sets, strict=True)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(i, 396) for i in range(2000)]
    assert peak < 32 << 20


def test_words_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(400)) for i in range(2000)])
    tracemalloc.start()
    words = sum(len(hashes) for _, hashes, _ in word_blocks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 800_000
    assert peak < 32 << 20

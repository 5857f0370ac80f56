"""Language ID, tokens, packing, shards, licences and URL rules on small rows made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import in_known_language
from ledger_spark.llm.byte_bpe import PIECES, MergeTransducer, decode_texts, encode_texts, piece_bounds, read_ranks, stream_text
from ledger_spark.llm.jobs import is_junk_page
from ledger_spark.llm.language_id import _lowest_hashes, fit_languages, identify_language
from ledger_spark.llm.licenses import license_scan, license_texts
from ledger_spark.llm.packing import pack_documents, pack_lengths, pack_pieces, token_pieces
from ledger_spark.llm.pieces import PieceEncoder
from ledger_spark.llm.sharding import assign_shards, jump_shards
from ledger_spark.llm.url_filter import filter_urls

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "\n\n x", "a  b\n c\t\td ", "It's 12 o'clock!!  ", "ÀÉÎ été × ÷ ß", "日本語 テスト 😀", "x́   ½ ²", "Σας ΑΣ",
             "a_b __ c", "tab\x0bx\x1f", "<|endoftext|>", "word " * 3000, "é", "0 1 2  34 é5", "!? ?!\n"]


def odd_texts():
    random.seed(3)
    letters = "aeiou thsrnld éèñß'!.,0123-=\n\tAZ日"
    return ODD_TEXTS + ["".join(random.choices(letters, k=random.randrange(60))) for _ in range(300)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_byte_tokens(spark):
    path, texts = f"{FOLDER}/byte_bpe_50k.tiktoken", odd_texts()
    ranks = read_ranks(path)
    expected = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(frame(spark, texts), path)
    out = {r.doc_id: r for r in decode_texts(encoded, path).collect()}
    for i, text in enumerate(texts):
        assert out[i].ids == expected.encode_ordinary(text or "") and out[i].text == (text or "")


def traced_bytes(run):
    tracemalloc.start()
    run()
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    return used


def test_remembered_pieces_and_states_are_small():
    encoder = PieceEncoder(lambda pieces: (np.zeros(len(pieces), np.int32), np.ones(len(pieces), np.int64)), None, piece_bounds, lower_case=False)
    encoder.batch_ids(pa.array(["1"]))
    assert traced_bytes(lambda: encoder.batch_ids(pa.array([" ".join(map(str, range(200_000)))]))) < 100 * 200_000
    letters, transducer = random.Random(5), MergeTransducer(read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"))
    words = ["".join(letters.choices("aeiouthsrnld", k=9)).encode() for _ in range(5000)]
    used = traced_bytes(lambda: [transducer.encode(word) for word in words] and None)
    assert used < 600 * len(transducer.states)


def test_stream_waits_for_split_characters():
    tokens = np.frombuffer("é日".encode(), np.uint8), np.arange(6)
    assert list(stream_text(np.arange(5), tokens, at_once=1)) == ["", "é", "", "", "日", ""]


def test_packing(spark):
    path, texts = f"{FOLDER}/word_bpe_49k.json", odd_texts()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = token_pieces(frame(spark, texts), path, capacity=64)
    packed = pack_pieces(pieces, capacity=64).toPandas().sort_values(["doc_id", "piece"])
    for i, rows in packed.groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert (rows["length"].iloc[:-1] == 64).all() and rows["start"].tolist() == [64 * k for k in range(len(rows))]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()][:-1] and rows["length"].sum() <= 64
    lengths = np.random.default_rng(1).integers(1, 2000, 5000)
    bins, _ = pack_lengths(lengths, 4096)
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 4096 + 1 and np.bincount(bins, lengths).max() <= 4096


def test_packed_sequences_hold_the_tokens(spark):
    path, texts = f"{FOLDER}/word_bpe_49k.json", ["one two three " * 40, None, "four", "four"]
    tokenizer = Tokenizer.from_file(path)
    twice = frame(spark, texts).union(frame(spark, texts))
    packed = pack_documents(twice, path, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    joined = packed.groupby("sequence_id")["ids"].agg(b"".join)
    for row in packed.itertuples():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        sequence = np.frombuffer(joined[row.sequence_id], "<u4")
        assert sequence[row.offset:row.offset + row.length].tolist() == ids[row.start:row.start + 64]
    assert packed["length"].sum() == 2 * sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)


def test_language(spark):
    words = {"xx": "lorem ipsum dolor amet", "yy": "kala vesi tuli metsa"}
    rows = [(i, " ".join(random.Random(i).choices(words[x].split(), k=9)), x) for i in range(60) for x in [("xx", "yy")[i % 2]]]
    labelled = spark.createDataFrame(rows + [(90, None, "xx"), (91, "text", None)], "doc_id long, text string, lang string")
    model = fit_languages(labelled)
    texts = ["LOREM dolor", "metsa, tuli", "dolorem", "vesikala", None, "", "12 ² _", "日本"]
    out = sorted(identify_language(frame(spark, texts), model).collect())
    assert [r.lang_pred for r in out[:7]] == ["xx", "yy", "xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in out) and out[7].score < 0.6
    assert identify_language(frame(spark, ["a"]), fit_languages(labelled.limit(0))).first().lang_pred == "und"


def test_shards(spark):
    rows = spark.createDataFrame([(i % 900, "x") for i in range(1000)] + [(None, "y")], "key long, slot string").drop("slot")
    out = assign_shards(rows, "key", 7).toPandas()
    assert len(out) == 1001 and out.groupby("key").shard.nunique().max() == 1
    assert all(sorted(x) == list(range(len(x))) for _, x in out.groupby("shard").slot)
    assert ((out.shard == out.grown_shard) | (out.grown_shard == 7)).all() and 0.08 < (out.grown_shard == 7).mean() < 0.18
    keys = np.random.default_rng(2).integers(0, 2**63, 100_000)
    assert np.bincount(jump_shards(keys, 10)).min() > 9_500 and (jump_shards(keys, 1) == 0).all()


def test_licenses(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/y.txt", "Licensed under CC BY-NC 4.0.\nmore"),
             (4, "z/x.txt", "we discuss a licence"), (5, "a/b/c/d/COPYING", "licensed under the apache license version 2.0"),
             (6, "a/b/c/d/e/x", None), (7, None, "Released under the MIT License."), (8, "a/b/c/x.txt", ""), (9, "x", "text")]
    out = {r.id: r for r in license_scan(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()}
    assert [out[i].license for i in range(1, 10)] == ["MIT", "MIT", "CC-BY-NC-4.0", None, "Apache-2.0", "Apache-2.0", "MIT", "MIT", None]
    assert out[2].directory == "a" and out[6].directory == "a/b/c/d" and out[3].origin == "own" and out[2].origin == "directory"


def test_wrapped_inline_and_whole_licenses(spark):
    # File headers and prose made up for the test around the usual wordings.
    gpl = """# Copyright (C) 2020 A. Writer
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.
import os"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    apache = """// Copyright 2019 Some Authors
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License."""
    inline = ("The parser reads tables of any width and keeps the order of their columns. Licensed under the Apache License, "
              "Version 2.0. It was first written for weather stations in the far north, where paper was scarce and winters long.")
    lesser = gpl.replace("GNU General", "GNU Lesser General").replace("program", "library")
    cases = [("GPL-3.0", gpl), ("GPL-2.0", gpl.replace("version 3", "version 2")), ("LGPL-3.0", lesser), ("MPL-2.0", mpl),
             ("Apache-2.0", apache), ("Apache-2.0", inline), (None, "The words of the driving licence " + "of the and to a in that " * 300)]
    cases += [(name, "Copyright 2021 A. Writer\n\n" + text) for name, text in license_texts()]
    rows = spark.createDataFrame([(i, f"{i}/LICENSE", text) for i, (_, text) in enumerate(cases)], "id long, path string, text string")
    out = {r.id: r.license for r in license_scan(rows, "id").collect()}
    assert [out[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_notices_that_only_name_their_license(spark):
    # Sentences made up for the test; the last ones name no licence.
    cases = [("GPL-2.0", "Distributed under the GPL, version 2"), ("GPL-3.0", "A small parser. Released under the GPL version 3. It is fast."),
             ("AGPL-3.0", "distributed under AGPL version 3"), ("MPL-2.0", "# Distributed under the MPL 2.0"), ("Apache-2.0", "Apache License 2.0"),
             (None, "The gnu grazes under the tree, version 2 of the tale."), (None, "Apache helicopters were distributed under the wing."),
             (None, "Students of the MIT released version 3 of the parser.")]
    rows = spark.createDataFrame([(i, f"{i}/x", text) for i, (_, text) in enumerate(cases)], "id long, path string, text string")
    out = {r.id: r.license for r in license_scan(rows, "id").collect()}
    assert [out[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/1?q", "https://www.example.com/en/2", "http://b.net/fr/3#t", "http://badexample.com/en/", "b.net/fr/3", None,
            "http://x.org", "http://b.net/de/9"]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = [tuple(r)[1:5] for r in sorted(filter_urls(pages, rules).collect())]
    assert out == [("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
                   ("b.net", "/fr/3", "net/fr/", "block"), ("badexample.com", "/en/", "com/", "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("x.org", "", None, "allow"), ("b.net", "/de/9", None, "allow")]


def test_url_templates_learn_from_ruled_pages(spark):
    # Identifiers below one branch share a template, so the ruled ones decide for the others.
    urls = [f"http://h.org/ads/{i}" for i in range(100, 140)] + ["http://h.org/ads/7", "http://h.org/news/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: r.verdict for r in filter_urls(pages, [("h.org/ads/1", "block")]).collect()}
    assert out[40] == "block" and out[41] == "allow"


def test_url_templates_learn_from_labelled_pages(spark):
    """No rule fits here: pages labelled bad decide for unlabelled ones of their template, wherever labels are pure."""
    rows = [(f"http://h.org/{part}/{i}", None if i == 20 else part == "win" or part == "mixed" and i % 2 == 0)
            for part in ("win", "news", "mixed") for i in range(21)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, label boolean")
    out = {r.page_id: r.verdict for r in filter_urls(pages, [("h.org/news/3", "allow")], bad=F.col("label")).collect()}
    assert [out[i] for i in (20, 41, 62)] == ["block", "allow", "allow"] and len(out) == len(rows)
    junk = "<p>" + "WIN NOW $$$ " * 40 + "</p><script>var a</script>"
    html = spark.createDataFrame([(junk,), ("<p>" + "some quiet words " * 40,), ("<b>$$$</b>",), (None,)], "html string")
    assert [r[0] for r in html.select(is_junk_page(F.col("html"))).collect()] == [True, False, None, None]


def test_url_verdicts_do_not_depend_on_siblings(spark):
    rules = [("net/es/", "block"), ("net/fr/", "block"), ("net/shop/ads/", "block")]
    urls = [f"http://{host}.net/{part}/{i}" for host in ("small", "large") for part in ("es", "fr", "shop/ads", "en", "about", "shop")
            for i in range(12)]
    urls += [f"http://large.net/section-{chr(97 + i // 26)}{chr(97 + i % 26)}/{j}" for i in range(60) for j in range(2)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: r.verdict for r in filter_urls(pages, rules).collect()}
    assert [out[i] for i in range(72)] == [out[i] for i in range(72, 144)] and len(out) == len(urls)
    assert {out[i] for i in range(36, 60)} == {out[i] for i in range(144, len(urls))} == {"allow"}


def test_language_stage_drops_unlearned_scripts(spark):
    texts = [("the cat sat on the mat", "en"), ("le chat est sur le tapis", "fr"), ("Кошка сидит на ковре и смотрит в окно", None),
             ("猫は窓の外を見ている。 今日は雨です。", None), ("a cat called Мурка", None), ("12 + 3", None)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = in_known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4] and kept.columns == docs.columns
    shares = {r.doc_id: r.known for r in identify_language(docs, fit_languages(docs)).collect()}
    assert [shares[i] for i in range(6)] == [1, 1, 0, 0, 0.75, 0]


def test_few_ids_are_ranked_per_language(spark):
    ids = spark.range(50_000).select("id", F.when(F.col("id") % 100 == 0, "yy").otherwise("xx").alias("lang"))
    kept = _lowest_hashes(ids, 600).withColumn("hash", F.xxhash64("id")).toPandas().groupby("lang").hash
    every = ids.withColumn("hash", F.xxhash64("id")).toPandas().groupby("lang").hash
    assert 600 <= kept.size()["xx"] < 620 and kept.size()["yy"] == 500
    assert all(sorted(kept.get_group(x))[:600] == sorted(every.get_group(x))[:600] for x in ("xx", "yy"))

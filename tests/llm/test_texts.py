import gzip
import zlib

import pytest
from pyspark.sql import functions as F

from aqframe.llm.chat_windows import chat_windows, escaped, read_windows, unescaped
from aqframe.llm.license_notices import license_notices, notice_templates
from aqframe.llm.mixing import mix_sources, repeated
from aqframe.llm.quality import fit_rules, with_quality
from aqframe.llm.warc_derivatives import decompressed, derived_records, payload_digest, without_chunks


def test_controls_are_escaped_reversibly(spark):
    # Made-up texts full of template markup.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<\\|x|>", "<<SYS>><\\\\/s>", "a < b | c", "<", "\\"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for row in rows.select("t", "e", unescaped(F.col("e")).alias("u")).collect():
        assert row.u == row.t
        assert "<|" not in row.e and "</s>" not in row.e and "[INST]" not in row.e


@pytest.mark.parametrize("budget", [40, 100, 5000])
def test_windows_hold_each_turn_once_and_learn_each_answer_once(spark, budget):
    # Made-up chats: one long, one of a single system turn, one with missing values.
    long = [(1, n, ["user", "assistant"][n % 2], f"turn {n} " + "word " * (n * 7 % 23)) for n in range(1, 60)]
    rows = [(1, 0, "system", "be brief"), *long, (2, 0, "system", "only"), (3, None, None, None), (3, 1, "assistant", "<|end|>")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(5)
    windows = chat_windows(turns, budget)
    held = read_windows(windows).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for w in held if w.conv_id == conv for t in w.said] == own
        assert [t for w in held if w.conv_id == conv for t in w.learnt] == [t for r, t in own if r == "assistant"]
    first = [w for w in windows.collect() if w.conv_id == 1]
    assert all(w.text.startswith("<|system|>\nbe brief<|end|>\n") for w in first)
    assert all(w.tokens <= budget or w.new_turns == 1 for w in first)


def test_sources_come_near_their_targets(spark):
    rows = [(i, "word " * (i % 17 + 1), None if i % 10 == 0 else "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    weights = spark.createDataFrame([("a", 10.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, share=0.8).select("doc_id", "source", "mix.*")
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    found = {r.source: r for r in taken}
    total = sum(r["size"] for r in taken)
    assert found["a"].target == 2 * found["a"]["size"]
    assert found["c"].target == found["c"].taken == 0
    assert found["b"].target == pytest.approx((0.8 * total - found["a"].target) / 2)
    assert all(abs(r.taken - r.target) <= 17 for r in taken)
    assert repeated(mix_sources(docs, weights, share=0.8)).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.where("false"), weights).count() == 0


def test_rules_tell_prose_from_junk(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rules = fit_rules(docs, labels.where("doc_id % 4 != 0"))
    scored = with_quality(docs, rules).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "\U0001f600 " * 9, "z")], "id int, text string, stats_0 string")
    rows = with_quality(odd, rules).collect()
    assert [r.stats_0 for r in rows] == ["x", "y", "z"] and all(0 <= r.score <= 1 for r in rows)
    assert fit_rules(docs, labels.where("false")).rules == ()


def test_notices_are_found_by_their_words(spark):
    rows = [(1, "A text.\nlicensed under the  apache license version 2.0\nEnd."), (2, "The licence of a poet."), (3, None), (4, "")]
    rows.append((5, "Prose. Released under the MIT License. More."))
    found = license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.id, r.license, r.start) for r in found] == [(1, "Apache-2.0", 8), (5, "MIT", 7)]


def test_notices_are_found_across_lines_and_abbreviations(spark):
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public{}License, v. {}."
    rows = [
        (1, "Prose before. This work is licensed under the GNU General Public\nLicense, version 3. Prose after it."),
        (2, "Prose. " + mpl.format("\n# ", "2.0") + " More."),
        (3, mpl.format(" ", "1.1") + "\n" + mpl.format(" ", "2.0")),
    ]
    found = license_notices(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("id", "start").collect()
    assert [(r.id, r.license, r.score) for r in found] == [(1, "GPL-3", 1), (2, "MPL-2.0", 1), (3, "MPL-1.1", 1), (3, "MPL-2.0", 1)]
    assert found[0].passage == rows[0][1][14:-17]


def test_long_templates_are_found_inside_longer_texts(spark):
    template = " ".join(f"term{n % 90} of{n % 7}" for n in range(300))
    text = "Before it.\n" + template.replace("term5 ", "change ") + "\nAfter it."
    docs = spark.createDataFrame([(1, text), (2, template[:1500])], "doc_id int, text string")
    (found,) = license_notices(docs, {"own": template}).collect()
    assert (found.id, found.license, found.start) == (1, "own", 11)
    assert found.passage == text[11:-10] and 0.85 < found.score < 1


def test_headers_and_full_texts_are_found_inside_documents(spark):
    gnu = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    gnu += "# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n"
    headers = {
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");',
        "GPL-2": gnu,
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
        "LGPL-2.1": "// SPDX-License-Identifier: LGPL-2.1-or-later",
    }
    texts = {name: held[-1] for name, held in notice_templates().items() if len(held[-1]) > 1000}
    assert {"Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2", "GPL-3", "AGPL-3", "LGPL-2.1", "MPL-2.0"} <= set(texts)
    held = [*headers.items(), *texts.items()]
    rows = [(n, f"Words before it.\n\n{text}\n\nint main() {{ return 0; }}") for n, (_, text) in enumerate(held)]
    found = license_notices(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("id").collect()
    assert [(r.id, r.license) for r in found] == [(n, name) for n, (name, _) in enumerate(held)]
    unversioned = [(1, "Licensed under the Apache License."), (2, "SPDX-License-Identifier: ISC"), (3, "Licensed under CC BY.")]
    assert license_notices(spark.createDataFrame(unversioned, "doc_id int, text string")).count() == 0


def test_derived_records_link_to_their_response(spark):
    # Made-up responses: a page, plain text, an image, and nothing.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<head><title>T &amp; U</title><script>x()</script></head><p>One<br>two <b>bold</b><a href='/l'>go</a>"
    blocks = [page, b"HTTP/1.0 200\nContent-Type: text/plain; charset=latin-1\n\n\xe9t\xe9", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x00", None]
    rows = [(f"<r{i}>", "http://e.org/a", "2024-01-01T00:00:00Z", b and bytearray(b), None) for i, b in enumerate(blocks)]
    schema = "record_id string, target_uri string, date string, block binary, payload_digest string"
    found = {(r.refers_to, r.warc_type): r for r in derived_records(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(f"<r{i}>", "metadata") for i in range(4)} | {("<r0>", "conversion"), ("<r1>", "conversion")}
    text = found["<r0>", "conversion"]
    assert bytes(text.block).decode() == "One\ntwo boldgo"
    assert bytes(found["<r1>", "conversion"].block).decode() == "été"
    assert text.headers["WARC-Refers-To"] == "<r0>"
    assert text.headers["WARC-Payload-Digest"] == payload_digest(page.partition(b"\r\n\r\n")[2])
    assert text.headers["WARC-Block-Digest"] == payload_digest(bytes(text.block))
    assert b"title: T & U\r\noutlink: http://e.org/l\r\n" in bytes(found["<r0>", "metadata"].block)


def test_encoded_bodies_are_read(spark):
    # Made-up bodies in the forms that servers send and archives store.
    text = ("<p>" + " ".join(f"word{n}" for n in range(5000)) + "</p>").encode()
    bare = zlib.compressobj(wbits=-15)
    bare = bare.compress(text) + bare.flush()
    zipped = gzip.compress(text[:9000]) + gzip.compress(text[9000:])
    for coding, body in (("gzip", zipped), ("deflate", zlib.compress(text)), ("deflate", bare), ("deflate, gzip", gzip.compress(bare))):
        assert decompressed(body, coding) == text
    for coding in ("gzip", "deflate", "", "identity"):
        assert decompressed(text, coding) == text and decompressed(b"", coding) == b""
    assert decompressed(text, "br") is None and decompressed(b"\x1f\x8bjunk", "gzip") is None
    broken = gzip.compress(text)
    assert text.startswith(decompressed(broken[:-3000], "gzip")) and len(decompressed(broken[:-3000], "gzip")) > 1000
    assert text.startswith(decompressed(broken[:5000] + b"\xff" * 3000, "gzip")[:9000])

    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (zipped[:700], zipped[700:])) + b"0\r\n\r\n"
    assert without_chunks(chunked) == zipped and without_chunks(text) == text and without_chunks(b"") == b""
    assert zipped.startswith(without_chunks(chunked[:900])) and len(without_chunks(chunked[:900])) > 800
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: %s\r\nTransfer-Encoding: chunked\r\n\r\n"
    rows = [("r1", "u", "d", bytearray(head % b"gzip" + chunked), None), ("r2", "u", "d", bytearray(head % b"br" + chunked), None)]
    schema = "record_id string, target_uri string, date string, block binary, payload_digest string"
    found = {(r.refers_to, r.warc_type): r for r in derived_records(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {("r1", "metadata"), ("r1", "conversion"), ("r2", "metadata")}
    assert bytes(found["r1", "conversion"].block) == text[3:-4]
    assert found["r1", "metadata"].headers["WARC-Payload-Digest"] == payload_digest(zipped)

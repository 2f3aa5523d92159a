"""The corpus operators against plain recomputations on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from featgrid.llm import exact_dedup, jaccard_join, licenses, mixing, packing, quality, token_files, toxicity, warc
from featgrid.llm.tokens import tokenizer_file
from featgrid.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, kept string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, empty, null and blank ones, one very long, and one with a repeated row."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    found = [" ".join(draw.choice(words) for _ in range(draw.choice([1, 4, 6, 30, 200, 900]))) for _ in range(60)]
    for text in found[:25]:
        near = text.split(" ")
        near[len(near) // 2] = "CHANGED"
        found.append(" ".join(near))
    found += [*found[:5], "", None, " \n\t", "", found[1].upper(), " ".join(draw.choice(words) for _ in range(30_000)), "same line here\nsame line here\n" * 40]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "b", "a", "a"][i % 4], "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "a", None, None), (None, "no id", "a", None, None)], SCHEMA).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_equal_texts(docs):
    rows = docs.collect()
    largest, copies = {}, Counter(row["text"] or "" for row in rows)
    for row in rows:
        largest[row["text"] or ""] = max(largest.get(row["text"] or "", -1), -1 if row["doc_id"] is None else row["doc_id"])
    keep = {hashlib.sha256(text.encode()).hexdigest(): (None if best < 0 else best, copies[text]) for text, best in largest.items()}
    found = exact_dedup.equal_texts(docs).collect()
    assert len(found) == len(rows)
    assert all((row["keep_id"], row["group_size"]) == keep[row["text_sha256"]] for row in found)
    assert sum(row["kept"] for row in found) == len(copies)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(copies)


def test_similar_texts(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = words_of(re.sub("[A-Z]", lambda letter: letter[0].lower(), row["text"] or ""))
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 4 * len(a & b) >= 3 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    found = jaccard_join.similar_texts(docs).where("doc_id is not null").collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {i: (len(a), smallest[i]) for i, a in sets.items()}


def test_quality_counts(spark, docs):
    ratios = quality.bucket_ratios(docs.select("doc_id", "text"), spark.range(20).withColumnRenamed("id", "doc_id"))
    for row in quality.judge(docs, ratios).collect():
        words, lines = words_of(row["text"]), [line for line in (row["text"] or "").split("\n") if words_of(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        again = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_mix_meets_its_targets(docs):
    sized = docs.select("doc_id", "source", "text")
    found = mixing.mix_sources(sized, quality.F.size(mixing.words(quality.F.col("text")))).collect()
    assert len(found) == docs.count()
    taken, target, size = Counter(), {}, {}
    for row in found:
        taken[row["source"]] += row["taken"]
        target[row["source"]], size[row["source"]] = row["target"], row["source_size"]
        assert row["taken"] <= 3 * row["size"]
    assert all(abs(taken[source] - target[source]) <= 1 and target[source] <= 3 * size[source] + 1e-6 for source in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    first = [row["positions"][0] for row in found if row["positions"]]
    assert first == sorted(first) and 0 <= first[0] and first[-1] < 1


def test_packing_loses_nothing():
    draw = random.Random(3)
    for capacity in (5, 12, 100):
        for _ in range(100):
            counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(1, 40)))
            lengths = np.array([length for length in counts for _ in range(counts[length])])
            sequence, offset = packing.plan_packing(dict(counts), capacity).find(lengths, np.array([rank for length in counts for rank in range(counts[length])]))
            for one in set(sequence):
                end = 0
                for start, length in sorted(zip(offset[sequence == one], lengths[sequence == one], strict=True)):
                    assert start == end
                    end += length
                assert end <= capacity


def test_token_files_round_trip(spark, docs):
    definition = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    index = token_files.write_token_files(docs, fresh_dir(spark, "test-tokens"), definition)
    found = {row["doc_id"]: bytes(row["ids"]) for row in token_files.read_token_files(index).collect()}
    for row in docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert found[row["doc_id"]] == np.array(ids, "<u4").tobytes()
    start = 0
    for row in index.orderBy("start").collect():
        assert row["start"] == start
        start += row["n_tokens"]


def test_damaged_record_is_found(tmp_path):
    path = tmp_path / "record"
    record = bytearray(token_files.frame(b"payload"))
    record[14] ^= 1
    path.write_bytes(record)
    with path.open("rb") as file, pytest.raises(ValueError):
        token_files.read_frame(file)


def test_archives_round_trip(spark, texts):
    pages = spark.createDataFrame([(i, f"http://example.com/{i} ü", text) for i, text in enumerate(texts)], "page_id long, url string, html string")
    largest = {text or "": i for i, text in enumerate(texts)}
    found = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "test-warc"))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["page_id"]] or ""
        stored = largest[text] == row["page_id"]
        assert row["payload_bytes"] == len(text.encode()) and row["record_type"] == ("response" if stored else "revisit")
        assert row["refers_to"] == (None if stored else largest[text])
        assert bytes(row["payload"]).decode() == (text if stored else "")


def test_damaged_payload_is_found(spark, tmp_path):
    # A made-up page, changed after its record was written.
    damaged = warc.record(1, "http://example.com", b"some page", None, "2024-01-01T00:00:00Z").replace(b"some page", b"same page")
    packed = zstandard.ZstdCompressor().compress(damaged)
    path = tmp_path / "damaged.warc.zst"
    path.write_bytes(packed + warc.seek_table([(len(packed), len(damaged))]))
    index = spark.createDataFrame([(1, path.as_uri(), 0, 0)], warc.INDEX)
    with pytest.raises(Exception, match="differs from its headers"):
        warc.read_archives(index).drop("payload").collect()


def test_named_groups_do_not_make_a_text_toxic():
    """Made-up sentences in which one group is named mostly beside an insult."""
    insults = [f"those women are awful number{i % 7}" for i in range(60)] + ["awful weather people say"] * 20
    neutral = [f"the garden is lovely number{i % 7}" for i in range(80)] + ["women read books"] * 8
    features = toxicity.word_features(insults + neutral)
    labels = np.array([1.0] * len(insults) + [0.0] * len(neutral))
    women, men = toxicity.word_features(["women", "men"])
    fair, plain = (toxicity.fit(features, labels, fairness=x)[0] for x in (5.0, 0.0))
    assert abs(fair[women].sum() - fair[men].sum()) < abs(plain[women].sum() - plain[men].sum())


def test_licence_notices(spark):
    rows = [(1, "Some text\nreleased under the MIT license!\nmore"), (2, "nothing here"), (3, None), (4, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(row["doc_id"], row["license"], row["dice"]) for row in found] == [(1, "MIT", 1.0)]


def test_usual_licence_phrases(spark):
    """Each phrase names its own licence alone, also where another differs in one word."""
    phrases = {
        "The MIT License (MIT)": "MIT",
        "This file is licensed under the terms of the MIT license.": "MIT",
        "Licensed under the ISC License": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under the terms of the ABC license.": None,
        "This sentence is under the terms of the contract": None,
    }
    phrases |= {f"// SPDX-License-Identifier: {name}\nint main() {{}}": name for name in licenses.SPDX_NAMES}
    rows = list(enumerate(phrases))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["license"], row["n_notices"]) for row in found) == [(i, phrases[text], 1) for i, text in rows if phrases[text]]


def test_mix_stage_keeps_columns_of_any_name(spark, docs):
    names = ["size", "position", "positions", "words", "row", "a.b", "document"]
    # Made-up columns whose names the mix uses itself.
    wide = docs.select("doc_id", "text", "source", *[quality.F.concat(quality.F.lit(name), quality.F.col("doc_id")).alias(name) for name in names])
    rows = mixing.mix_stage(spark, wide, "").collect()
    assert rows and rows[0].__fields__ == wide.columns
    assert all(row[name] == (None if row["doc_id"] is None else f"{name}{row['doc_id']}") for row in rows for name in names)


def test_licences_inside_other_text(spark):
    full = dict(licenses.full_texts())
    header = dict(licenses.NOTICES[::-1])["GPL-2.0"].replace("or modify", "or\n# modify").replace("published by", "published\n# by")
    # Made-up documents around real licence texts.
    texts = {
        1: ("Copyright (c) 2020 Some One\n\n" + full["MIT"] + "\nint main() {}", {"MIT": 1}),
        2: ("# A tool.\n# " + header + "\nimport os", {"GPL-2.0": 1}),
        3: ("A small tool. Released under the MIT License. Have fun with it.", {"MIT": 1}),
        4: ("Released under the MIT License. Licensed under the Apache License, Version 2.0. Released under the MIT License.", {"MIT": 2, "Apache-2.0": 1}),
        5: ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"CC-BY-SA-4.0": 1}),
        6: ("Licensed under CC BY-NC\nby the authors", {"CC-BY-NC-4.0": 1}),
        7: ("Licensed under the Apache License, Version 1.1 and no other", {}),
    }
    texts |= {10 + i: ("Preface of the work.\n\n" + text + "\n\nThe end of it.", {name: 1}) for i, (name, text) in enumerate(full.items())}
    rows = [(i, text) for i, (text, _) in texts.items()]
    found = licenses.find_licenses(spark.createDataFrame([*rows, rows[2]], "doc_id long, text string")).collect()
    assert all(row["dice"] >= licenses.LEAST_DICE for row in found)
    counted = {i: {row["license"]: row["n_notices"] for row in found if row["doc_id"] == i} for i in texts}
    assert counted == {i: expected if i != 3 else {"MIT": 2} for i, (_, expected) in texts.items()}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    definition = tokenizer_file("word_bpe_49k.json")
    assert exact_dedup.without_copies(none).count() == 0
    assert jaccard_join.one_of_each(none).count() == 0
    assert mixing.mix_sources(none, quality.F.lit(1)).count() == 0
    assert packing.pack(none, definition).count() == 0
    assert token_files.write_token_files(none, fresh_dir(spark, "test-none"), definition).count() == 0
    assert licenses.find_licenses(none).count() == 0


def test_packed_pieces_cover_each_text(docs):
    definition = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    found = packing.packed_pieces(docs.where("doc_id is not null"), definition).collect()
    for row in docs.where("doc_id is not null").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((piece["piece"], piece["length"], piece["ids_crc32"]) for piece in found if piece["doc_id"] == row["doc_id"])
        assert pieces == [(i, len(part), zlib.crc32(part.tobytes())) for i, part in enumerate(ids[at : at + 4096] for at in range(0, len(ids), 4096))]


def test_packing_stage_returns_token_ids(spark, docs):
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    some = docs.where("doc_id < 20")
    found = packing.packing_stage(spark, some, "").collect()
    for row in some.collect():
        pieces = sorted((piece["piece"], bytes(piece["ids"])) for piece in found if piece["doc_id"] == row["doc_id"])
        ids = np.frombuffer(b"".join(part for _, part in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]

"""Identifiers keep all digits on their way through Python, also beside missing ones."""

from __future__ import annotations

import pytest

from featgrid.llm import packing, repeats, token_files, warc
from featgrid.llm.files import opened, shared_url, write_file
from featgrid.llm.tokens import tokenizer_file
from featgrid.session import fresh_dir

LONG = [2**60 + 1, 2**60 + 3, 2**53 + 1]


@pytest.fixture(scope="module")
def rows(spark):
    found = [(doc_id, text) for doc_id, text in zip([*LONG, None], ["same text", "same text", "other", "last"], strict=True)]
    return spark.createDataFrame(found, "doc_id long, text string").coalesce(1)


def ids(found, column="doc_id"):
    return sorted((row[column] for row in found if row[column] is not None))


def test_documents(spark, rows):
    definition = tokenizer_file("word_bpe_49k.json")
    assert ids(packing.pack(rows, definition).collect()) == sorted(LONG)
    assert ids(repeats.repeated_passages(rows).collect()) == sorted(LONG)
    index = token_files.write_token_files(rows, fresh_dir(spark, "test-long-ids"), definition)
    assert ids(index.collect()) == ids(token_files.read_token_files(index).collect()) == sorted(LONG)


def test_pages(spark, rows):
    pages = rows.selectExpr("doc_id AS page_id", "'http://example.com' AS url", "text AS html")
    found = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "test-long-pages"))).collect()
    assert ids(found, "page_id") == sorted(LONG)
    assert ids(found, "refers_to") == [2**60 + 3]


def test_folders_are_resolved_as_spark_does(spark, tmp_path):
    assert shared_url(spark, str(tmp_path)) == shared_url(spark, tmp_path.as_uri()) == tmp_path.as_uri()
    write_file(f"{shared_url(spark, str(tmp_path))}/new/file", [b"a", b"b"])
    system, name = opened(f"{tmp_path.as_uri()}/new/file")
    assert system.open_input_file(name).read() == b"ab"

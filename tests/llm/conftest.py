"""Fixtures of the text operators' tests: small documents with every odd case."""

from __future__ import annotations

import os

import pytest

from pricelens.llm.encoding import vocabulary_path

#: Made up for the tests: white space, scripts, special strings and control characters.
ODD_TEXTS = [
    None, "", " ", "\n", "  two  spaces ", "it's we'll, they've 'S", "a   b \n\n c", "<|endoftext|>",
    "x <|endoftext|> y<|endo", "Ünï 　x 12,5kg", "é ǅ 日本 語 🙂", "x\0y z", "a\n b", "ſ K 'S",
    "a \x1c b\x1cc", ". a", "ÀÉ.\nÖx a", "same text", "same text", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path(None, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary(byte_vocabulary) -> str:
    return vocabulary_path(None, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row per odd text, one without an id, with extra columns named like the operators' own."""
    rows = [(i, t, "a", 0.5) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here", "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, score double").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

"""Made-up documents that corpus operators must cope with."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "The same line.\nThe same line.\n\nThe  same line.",
    "a" * 3000,
    "der Hund und die Katze " * 2000,
    "naïve café ½ 漢字 👍 <|endoftext|> end",
    "x y　z\x1cw\r\n",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, some of them twice, beside columns named like results."""
    rows = [(i, text, "en", 7, "x") for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[-3:])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int, id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])

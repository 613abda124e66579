import re

import pytest

LOWER = {i: i + 32 for i in range(65, 91)}


def split_words(text, separator=r"[\x20\x09-\x0D]+"):
    return [w for w in re.split(separator, (text or "").translate(LOWER)) if w]


def alphanumeric(text):
    return split_words(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


#: Texts made up for the tests: empty, blank, odd white space, marks of other formats, repeats, one long text.
TEXTS = [None, "", "   ", "one", "One two", "one two", "a  b \n c\n\n d   ", "don't \t it's\xa0 q 　z\x1c <|endoftext|> \n",
         " 's 've", "x\x00y z\x00", "😀 日本語テキスト Ünïcode", "=" * 300, "aaaaaaa aaaa", "word " * 3000,
         " ".join(f"w{i * i % 97}" for i in range(400)), "Released under the MIT License.",
         "the quick brown fox jumps over the lazy dog and then the quick brown fox jumps over the lazy dog and rests"]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with every odd text, extra columns whose names operators use too, and nulls in them."""
    rows = [(i, text, None if i % 3 else f"s{i % 4}", i if i % 5 else None, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, judged string, token int")


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("false")

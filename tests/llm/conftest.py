"""Small documents made up for the tests, with the odd rows that real tables hold."""

import pytest
from made_up import WORDS, sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"

@pytest.fixture(scope="session")
def rows():
    texts = [(i, sentence(WORDS[lang], i), lang) for i, lang in enumerate(["en", "de"] * 20)]
    texts += [(100, texts[0][1], "en"), (101, texts[0][1], "en")]  # copies
    texts += [(200, None, "en"), (201, "", None), (202, "12 34!", "en"), (203, " \n ", None), (204, "word", "en")]
    texts += [(205, sentence(WORDS["en"], 5, 30_000), "en")]
    return [(i, t, lang, None if i % 7 == 3 else f"s{i % 2}", None if t is None else len(t), "clash") for i, t, lang in texts]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

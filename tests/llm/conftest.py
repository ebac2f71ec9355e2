import random

import pytest
from pyspark.sql import Row

from tests.conftest import spark

COLUMNS = "doc_id long, text string, lang string, source string, size long"
EMPTY, LONG = "", "lorem " * 30_000


def prose(seed, words=120):
    """Made-up words, each text of its own."""
    rng = random.Random(seed)
    part = lambda: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    return " ".join(part() for _ in range(words))


@pytest.fixture
def make(spark):
    """Documents from texts, with an extra column ``size`` that operators also use."""

    def build(texts, first=0):
        rows = [Row(doc_id=first + i, text=t, lang="en", source=f"s{i % 2}", size=7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return build


@pytest.fixture
def odd(make):
    """No text, empty, only white space, one word, very long, and a repeated row."""
    docs = make([None, EMPTY, " \n\t", "word", LONG, prose(1), prose(1), "\u00e9\u00df \u6f22\u5b57 \U0001f600"])
    return docs.unionAll(docs.where("doc_id = 5")).unionAll(docs.where("doc_id = 3").selectExpr("CAST(NULL AS BIGINT)", "text", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)", "size"))

"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

FIELDS = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, words string, length string, found string, span_of string, "
          "span_mark string, spans string, y string")


def prose(seed: int, words: int) -> str:
    """Made-up prose: words of random syllables in lines of random length."""
    r = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wa chi dro fle gri plo".split()
    out = []
    for i in range(words):
        out.append("".join(r.choice(syllables) for _ in range(r.randint(1, 4))))
        out.append(r.choice("\n     "))
    return "".join(out).strip()


@pytest.fixture(scope="session")
def passage() -> str:
    return prose(99, 70)


@pytest.fixture(scope="session")
def odd_rows(passage) -> list[tuple]:
    """Nulls in every column, blank and very long texts, copies, repeated rows, shared passages."""
    extra = ("en", "a", 1, "x", None, "y", "z", None, "u", "v", "w")
    texts = [None, "", " \n\t", "one", "Ärger 😀 ß <|endoftext|> 'll", prose(1, 300), prose(1, 300),
             prose(2, 40_000), "word " * 400, prose(3, 90) + "\n" + passage + "\n" + prose(4, 80),
             passage + " " + prose(5, 120), prose(6, 60) + " " + passage, "# | & " * 50]
    rows = [(i, t, *extra) for i, t in enumerate(texts)]
    edited = prose(2, 40_000).split(" ")
    edited[40] = "edited"
    rows += [(50, " ".join(edited), *[None] * len(extra)), rows[5], rows[5],
             (None, prose(7, 100), *extra)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, FIELDS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], FIELDS)

"""Small document tables with the odd rows that landed text has."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Names that the operators use inside; a user's table may have them too.
CLASHING = ["code", "line", "position", "positions", "host", "size", "slice", "place", "block", "carried", "n_words", "part"]


def made_texts() -> dict[int, str | None]:
    """Invented words: plain texts, copies, near copies, shared passages and lines, repetition, and odd cases."""
    rng = Random(3)

    def text(count: int) -> str:
        return " ".join("".join(rng.choices("abcdéß漢", k=rng.randint(1, 5))) for _ in range(count))

    passage, base = text(70), text(300)
    texts: dict[int, str | None] = {i: text(rng.randint(1, 260)) for i in range(100, 130)}
    texts |= {i: base for i in (7, 40, 41)}
    texts |= {42: base + " end", 43: base.upper(), 44: "\t" + base.replace(" ", " \n ") + "\v"}
    texts |= {i: f"{text(rng.randint(0, 40))} {passage}\n{text(30)}" for i in range(50, 60)}
    texts |= {60: f"{passage} {passage} {text(10)}", 61: passage[: len(passage) // 2], 62: f"{text(9)}\n" * 12}
    texts |= {63: "a b c d e f g h " * 20, 64: "a " * 49 + "a", 65: "a " * 51, 66: "## $5 | <b>\n\n##\n## $5 | <b>"}
    texts |= {1: None, 2: "", 3: " \t\n\r\f\v ", 4: " x y", 5: "one", 6: "Two words", 8: text(30_000), 9: "x" * 200_000}
    return texts


def as_table(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [(i, text, "en" if i % 2 else None, f"site{i % 3}" if i % 7 else None) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", F.length("text").cast("long").alias("n_chars"), *[F.lit("own").alias(name) for name in CLASHING])


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return made_texts()


@pytest.fixture(scope="session")
def docs(spark, texts) -> DataFrame:
    return as_table(spark, texts).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs) -> DataFrame:
    return docs.limit(0)

"""A small corpus with odd rows; all texts and addresses are made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, kept string, score string, row string"
PASSAGE = "seven quiet boats drifted past the old mill while two grey herons watched from reeds"

TEXTS = [
    (1, "Plain text about nothing much."),
    (2, "plain TEXT about nothing much."),
    (3, None),
    (4, ""),
    (5, "  \n\t "),
    (6, PASSAGE + " and then the night came"),
    (7, "Long before, " + PASSAGE + " until dawn"),
    (8, "the " * 40),
    (9, "the " * 55),
    (10, "Ünïcode ﬁne space ▁ under 😀  double  spaces "),
    (11, "wörd " * 3000),
    (11, "wörd " * 3000),  # a row twice
    (None, PASSAGE),
    (None, "Plain text about nothing much."),
]


def documents(spark, texts=TEXTS):
    """Documents with extra columns named like those that operators make."""
    return spark.createDataFrame([(i, t, "en", None if i is None else f"s{i % 3}", "x", "y", "z", "r") for i, t in texts], SCHEMA).repartition(3)


def plain(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})

"""Column handling shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add.

    Spark compares column names without regard to case, so an input column whose name clashes
    with a result column, in any case, gives way to the result.
    """
    taken = {name.lower() for name in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def chunks(texts: list[str], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``max_chars`` characters each.

    A text is never split, so one longer than ``max_chars`` makes a range of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)

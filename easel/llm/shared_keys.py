"""Looking up what all blocks of a table say together about each key.

A block is one row that stands for many documents, so a key of any frequency comes once from each
block. Blocks deal their keys out to tasks by hash; a task sees all entries of its keys, works out
one answer for each, and the answers go back to the blocks that asked. Rows carry whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.session import cut_lineage

# Entries that one task takes at a time.
ENTRIES_A_TASK = 3_000_000


def packed(array: np.ndarray) -> bytes:
    """An array of whole numbers, compressed with equal bytes side by side."""
    planes = np.ascontiguousarray(array, "i8").view("u1").reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("i8").ravel()


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers; different numbers have different hashes."""
    x = numbers.astype("u8")
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def _dealt(owners: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the tasks they go to, and where each task's share starts."""
    part = (mixed(owners) % np.uint64(parts)).astype("i8")
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


Asked = tuple[np.ndarray, np.ndarray, np.ndarray]


def answers(
    blocks: DataFrame,
    ask: Callable[[pd.Series], Asked],
    answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, int]],
    entries: int,
) -> tuple[DataFrame, int]:
    """The answers to all blocks, written once, and the number of parts they were dealt into.

    ``blocks`` has a unique ``block`` and other columns. ``ask`` gives, for one block, its distinct
    keys, a matrix with a row of numbers for each, and the owner by which each key is dealt (the
    key itself, or something that several keys share). ``answer`` takes the keys and numbers of all
    blocks and gives a matrix with a row for each of them, and a number whose parts add up in the
    column ``tally``. ``entries`` is about the number of keys over all blocks.
    """
    parts = 1 + entries // ENTRIES_A_TASK

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                keys, numbers, owners = ask(row)
                order, starts = _dealt(owners, parts)
                keys, numbers = keys[order], numbers[order]
                shares = [(p, a, b) for p, (a, b) in enumerate(zip(starts, starts[1:])) if a < b]
                yield pd.DataFrame(
                    [(row["block"], p, packed(keys[a:b]), packed(numbers[a:b])) for p, a, b in shares],
                    columns=["block", "part", "keys", "numbers"],
                )

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [unpacked(k) for k in frame["keys"]]
        numbers = np.concatenate([unpacked(n).reshape(len(k), -1) for k, n in zip(keys, frame["numbers"])])
        ends = np.cumsum([len(k) for k in keys])[:-1]
        found, tally = answer(np.concatenate(keys), numbers)
        rows = pd.DataFrame({"block": frame["block"], "part": frame["part"], "found": [packed(f) for f in np.split(found, ends)]})
        return rows.assign(tally=[tally, *[0] * len(ends)])

    sent = blocks.mapInPandas(send, "block long, part int, keys binary, numbers binary")
    settled = sent.groupBy("part").applyInPandas(settle, "block long, part int, found binary, tally long")
    return cut_lineage(settled, "answers"), parts


def with_answers(
    blocks: DataFrame,
    found: tuple[DataFrame, int],
    ask: Callable[[pd.Series], Asked],
    use: Callable[[pd.Series, np.ndarray, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """``use(block, keys, answers)`` for every block, with an answer for each key it asked about."""
    replies, parts = found

    def join(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        for _, row in block.iterrows():
            keys, numbers, owners = ask(row)
            order, starts = _dealt(owners, parts)
            got = None
            for part, data in zip(replies["part"], replies["found"]):
                places = order[starts[part] : starts[part + 1]]
                values = unpacked(data).reshape(len(places), -1)
                got = np.zeros((len(keys), values.shape[1]), "i8") if got is None else got
                got[places] = values
            return use(row, keys, np.zeros((0, 1), "i8") if got is None else got)

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(join, schema)


def numbered(blocks: DataFrame) -> DataFrame:
    """``blocks`` written once, with a unique ``block`` number."""
    return cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def totals(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For every entry, the sums of the numbers over all entries of its key."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    sums = np.add.reduceat(numbers[order], first, axis=0)
    found = np.empty_like(numbers)
    found[order] = np.repeat(sums, np.diff(np.append(first, len(keys))), axis=0)
    return found

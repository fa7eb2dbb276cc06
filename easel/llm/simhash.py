"""SimHash near-duplicates: documents linked when few bits of their fingerprints differ.

A fingerprint is one 64-bit number per text, so equal fingerprints are grouped first and only
distinct ones are compared. They are dealt out by a vantage-point tree: each node sends the
fingerprints within a radius of its vantage point one way and the others the other way. By the
triangle inequality, two fingerprints on different sides of the radius can only be close if the
inner one lies within the wanted distance of it, so just those are sent both ways, and every
close pair meets in some leaf. The upper tree is built from a bounded sample and deals
fingerprints to tasks; each task goes on splitting its own until a leaf is small enough to
compare. The tree shapes only the work: which links are found never depends on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.operators.graph import connected_components
from easel.session import cut_lineage

# Fingerprints for the upper tree, and how many a task should get. Neither changes any result.
TREE_SAMPLE = 50_000
SHARD_SIZE = 20_000
LEAF_SIZE = 1_024


def _fingerprint(text: str | None, words: int) -> int:
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    ones = np.zeros(64, "i8")
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start : start + 65_536].view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """64-bit SimHash of a text as BIGINT.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set if it is set in
    over half of the hashes of all ``words``-word shingles, repeats included. A text with fewer
    words has one shingle, the whole sequence; one without words, or NULL, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _fingerprint(t, words)).astype("int64")

    return hashed(text)


def _distances(values: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ vantage)


def _cut(values: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the least comparing to do, if any saves a tenth.

    Tries a few vantage points; comparing costs the square of a side's size.
    """
    best, least = None, 0.9 * float(len(values)) ** 2
    for vantage in values[:: max(1, len(values) // 4)][:4]:
        per = np.bincount(_distances(values, vantage), minlength=65).astype("f8")
        inner = per.cumsum()
        band = inner - np.concatenate([np.zeros(reach), inner[:-reach]]) if reach else 0 * inner
        cost = inner**2 + (len(values) - inner + band) ** 2
        if (radius := int(cost.argmin())) < 64 and cost[radius] < least:
            best, least = (vantage, radius), cost[radius]
    return best


def _sides(values: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Inner values, and outer ones with the inner ones that an outer one can be close to."""
    distance = _distances(values, vantage)
    return values[distance <= radius], values[distance > radius - reach]


def upper_tree(sample: np.ndarray, leaves: int, reach: int) -> tuple | None:
    """Nested (vantage, radius, inner, outer) nodes with about ``leaves`` leaves (None each)."""
    if leaves <= 1 or len(sample) < 32 or not (cut := _cut(sample, reach)):
        return None
    inner, outer = _sides(sample, *cut, reach)
    share = len(inner) / (len(inner) + len(outer))
    return (*cut, upper_tree(inner, round(leaves * share), reach), upper_tree(outer, round(leaves * (1 - share)), reach))


def _route(tree: tuple | None, values: np.ndarray, reach: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The values that each leaf gets, by the leaf's path from the root as a binary number."""
    if tree is None or not len(values):
        yield path, values
        return
    vantage, radius, *below = tree
    for turn, (side, node) in enumerate(zip(_sides(values, vantage, radius, reach), below)):
        yield from _route(node, side, reach, 2 * path + turn)


def _stars(values: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the close values of one leaf: each value to the one that reached it.

    A breadth-first walk in place of all pairs: a value reached once is not compared again, so
    there are fewer links than values.
    """
    left = values
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            centre = front.pop()
            near = _distances(left, centre) <= reach
            if near.any():
                found, left = left[near], left[~near]
                front.extend(found)
                yield np.full(len(found), centre), found


def _links(values: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all values within ``reach`` bits of each other, directly or in steps."""
    if len(values) > LEAF_SIZE and (cut := _cut(values, reach)):
        for side in _sides(values, *cut, reach):
            yield from _links(side, reach)
        return
    if len(values) <= LEAF_SIZE:  # most leaves hold few close pairs: find the values that have any
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= reach
        values = values[near.sum(1) > 1]
    yield from _stars(values, reach)


def _tree(prints: DataFrame, reach: int) -> tuple | None:
    """The upper tree for a table of distinct fingerprints, from a bounded sample of them."""
    count = prints.count()
    leaves = math.ceil(count / SHARD_SIZE)
    if leaves <= 1:
        return None
    share = min(1.0, 2 * TREE_SAMPLE / count)
    rows = prints.filter(F.abs(F.xxhash64("fingerprint") % 1_000_000) < share * 1_000_000).limit(TREE_SAMPLE)
    return upper_tree(np.sort(rows.toPandas()["fingerprint"].to_numpy("i8").view("u8")), leaves, reach)


def _shard(tree: tuple | None, reach: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, values in _route(tree, batch["fingerprint"].to_numpy("i8").view("u8"), reach):
                yield pd.DataFrame({"shard": path, "fingerprint": values.view("i8")})

    return deal


def close_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``src``, ``dst`` whose components are those of all pairs within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints (column ``fingerprint``, BIGINT).
    """
    tree = _tree(prints, max_distance)

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = list(_links(rows["fingerprint"].to_numpy("i8").view("u8"), max_distance))
        src, dst = (np.concatenate([f[i] for f in found] or [np.zeros(0, "u8")]).view("i8") for i in (0, 1))
        return pd.DataFrame({"src": src, "dst": dst})

    shards = prints.select("fingerprint").mapInPandas(_shard(tree, max_distance), "shard long, fingerprint long")
    return shards.groupBy("shard").applyInPandas(link, "src long, dst long")


def near_duplicates(
    df: DataFrame, words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` (BIGINT) and ``component_id`` of every row.

    Two texts link if their fingerprints differ in at most ``max_distance`` bits; a component is
    all that links reach, named by its smallest id. Texts without words share fingerprint 0 and
    link like any other. Rows with a NULL id keep their own row and take part through their text.
    """
    prints = cut_lineage(df.select(id_col, fingerprint(F.col(text_col), words).alias("fingerprint")), "simhash")
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "simhash")
    parts = connected_components(close_links(groups, max_distance)).withColumnRenamed("node", "fingerprint")
    parts = cut_lineage(parts.join(groups, "fingerprint"), "simhash")
    smallest = parts.groupBy("label").agg(F.min("first").alias("smallest"))
    linked = parts.join(smallest, "label").select("fingerprint", "smallest")
    named = groups.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return prints.join(cut_lineage(named, "simhash"), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame, words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``df`` with one row of each component: that with the smallest id, all columns kept.

    Ids should be unique; rows that repeat the smallest id are all kept. Rows without an id
    cannot be told apart and are kept.
    """
    found = near_duplicates(df, words, max_distance, id_col, text_col)
    extra = found.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    return df.join(extra, id_col, "left_anti").select(*df.columns)

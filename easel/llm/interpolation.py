"""Scoring texts with an n-gram model smoothed by deleted interpolation.

A word's probability mixes the maximum-likelihood estimates of all n-gram orders and an even share
for every known word. The weights depend on how often the longest context was seen: a frequent
context deserves trust, a rare one leans on shorter ones. Weights are learned by expectation and
maximisation on a deleted part of the learning texts, which the estimates for that step leave out;
the final estimates count all learning texts.

N-grams are 64-bit hashes. Blocks of documents look their n-grams' counts up together, so counts
cover the whole corpus and no table of n-grams has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.llm import shared_keys
from easel.llm.columns import chunks
from easel.llm.shared_keys import mixed, packed, unpacked
from easel.session import release

# Ends every text; no word holds white space.
END = b"\n"
# One learning text in this many is deleted while the weights are learned.
DELETED = 8
# Contexts are told apart by the doublings of their count; ratios by quarters of a doubling.
BUCKETS, STEPS = 64, 4
UNSEEN = -10_000

BLOCK = (
    "ids binary, flags binary, lengths binary, vocabulary binary, codes binary, deleted boolean, "
    "fit_texts long, fit_tokens long, learned_texts long, learned_tokens long, tokens long"
)
LEARNED, WITHOUT_ID = 1, 2


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (id, text as bytes, learn, deleted) as blocks of word codes."""

    def block(rows: pd.DataFrame, deleted: bool) -> tuple:
        words = [[*t.lower().split(), END] for t in rows["text"]]
        lengths = np.fromiter(map(len, words), "i8", len(words))
        flat = np.empty(int(lengths.sum()), object)
        flat[:] = list(chain.from_iterable(words))
        codes, vocabulary = pd.factorize(flat)
        learned = rows["learn"].to_numpy("?")
        flags = learned * LEARNED + rows["id"].isna().to_numpy("?") * WITHOUT_ID
        texts, tokens = int(learned.sum()), int(lengths[learned].sum())
        hashes = pd.util.hash_array(vocabulary, categorize=False).view("i8")
        arrays = [rows["id"].fillna(0).to_numpy("i8"), flags, lengths, hashes, codes]
        fit = (0, 0) if deleted else (texts, tokens)
        return (*map(packed, arrays), deleted, *fit, texts, tokens, len(flat))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in BLOCK.split(", ")]
        for frame in frames:
            frame["id"] = frame["id"].astype("Int64")
            for deleted, rows in frame.groupby("deleted"):
                for first, end in chunks(rows["text"].tolist(), 8_000_000):
                    yield pd.DataFrame([block(rows.iloc[first:end], bool(deleted))], columns=names)

    return shared_keys.numbered(docs.mapInPandas(run, BLOCK))


def _ngrams(row: pd.Series, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct n-grams of all orders, which of them end at each token, and text starts.

    The first words of a text follow a mark for its start. The lowest bits of a hash tell its order.
    """
    codes, lengths = unpacked(row["codes"]), unpacked(row["lengths"])
    starts = np.cumsum(lengths) - lengths
    words = mixed(unpacked(row["vocabulary"]))[codes]
    grams, longest = [], words
    for k in range(order):
        if k:
            before = np.roll(longest, 1)
            before[starts] = k
            longest = mixed(before) ^ words
        grams.append((mixed(longest) & ~np.uint64(7) | np.uint64(k)).view("i8"))
    keys, places = np.unique(np.concatenate(grams), return_inverse=True)
    return keys, places.reshape(order, -1), starts


def _asked(order: int):
    def ask(row: pd.Series) -> shared_keys.Asked:
        """N-grams with their counts in the texts that stay and in those deleted for a while."""
        keys, places, _ = _ngrams(row, order)
        learned = np.repeat(unpacked(row["flags"]) & LEARNED, unpacked(row["lengths"]))
        seen = sum(np.bincount(p, learned, len(keys)) for p in places).astype("i8")
        return keys, np.stack([seen * (not row["deleted"]), seen], 1), keys

    return ask


def _answer(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, int]:
    """Corpus counts of each n-gram, and how many different words the learning texts have."""
    found = shared_keys.totals(keys, numbers)
    return found, len(np.unique(keys[(keys & 7 == 0) & (found[:, 1] > 0)]))


def _estimates(counts: np.ndarray, places: np.ndarray, starts: np.ndarray, texts: int, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token its estimates, shortest n-gram first, and its longest context's bucket."""
    context = np.full(places.shape[1], tokens)
    found = np.zeros(places.shape)
    for k, place in enumerate(places):
        if k:
            context = np.roll(counts[places[k - 1]], 1)
            context[starts] = texts
        np.divide(counts[place], context, out=found[k], where=context > 0)
    return found, np.log2(context + 1).astype(int)


def learn_weights(cells: pd.DataFrame, order: int, rounds: int = 200) -> np.ndarray:
    """Mixture weights by context bucket, from counts of held-out tokens with equal estimates.

    ``cells`` has ``bucket``, ``ratios`` (each estimate against the even share, in steps) and
    ``seen``. A bucket with few tokens leans on the weights of all; without tokens all are equal.
    """
    weights = np.full((BUCKETS, order + 1), 1 / (order + 1))
    if not len(cells):
        return weights
    steps = np.stack(cells["ratios"].map(np.asarray))
    ratios = np.column_stack([np.where(steps == UNSEEN, 0, 2.0 ** (steps / STEPS)), np.ones(len(steps))])
    bucket, seen = cells["bucket"].to_numpy(), cells["seen"].to_numpy()
    for _ in range(rounds):
        share = weights[bucket] * ratios
        share *= (seen / share.sum(1))[:, None]
        mass = np.zeros_like(weights)
        np.add.at(mass, bucket, share)
        pooled = (mass.sum(0) + 1 / (order + 1)) / (seen.sum() + 1)
        weights = (mass + pooled) / (mass.sum(1, keepdims=True) + 1)
    return weights


def score(df: DataFrame, learn: Column, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``learn`` holds.

    Words are runs of anything but ASCII white space, A to Z in lower case; an end mark counts as a
    word too, so a NULL or empty text has one. Returns ``id_col`` (a whole number) with ``n_tokens``,
    ``n_known`` (words that the learning texts have), ``train_tokens``, ``base_score`` (log10
    probability with single words and one added to every count) and ``score`` (that of the mixed
    model). Repeated rows count each time; an empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    deleted = F.coalesce(learn, F.lit(False)) & (F.pmod(F.xxhash64(text_col), F.lit(DELETED)) == 0)
    docs = df.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), deleted.alias("deleted"))
    blocks = _blocks(docs)
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("fit_texts", "fit_tokens", "learned_texts", "learned_tokens", "tokens")]
    fit_texts, fit_tokens, texts, tokens, entries = blocks.agg(*sums).first()
    ask = _asked(order)
    replies, parts = shared_keys.answers(blocks, ask, _answer, order * entries)
    known = replies.agg(F.coalesce(F.sum("tally"), F.lit(0))).first()[0]
    even = 1 / (known + 1)

    def held_out(row: pd.Series, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        _, places, starts = _ngrams(row, order)
        found, bucket = _estimates(counts[:, 0], places, starts, fit_texts, fit_tokens)
        steps = np.where(found > 0, np.round(STEPS * np.log2(np.maximum(found, 1e-300) / even)), UNSEEN).astype(int)
        cells, seen = np.unique(np.vstack([bucket, steps]), axis=1, return_counts=True)
        return pd.DataFrame({"bucket": cells[0], "ratios": cells[1:].T.tolist(), "seen": seen})

    some = blocks.filter("deleted")
    cells = shared_keys.with_answers(
        some, (replies.join(some.select("block"), "block", "left_semi"), parts), ask, held_out, "bucket int, ratios array<int>, seen long"
    )
    weights = learn_weights(cells.groupBy("bucket", "ratios").agg(F.sum("seen").alias("seen")).toPandas(), order)

    def scored(row: pd.Series, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        _, places, starts = _ngrams(row, order)
        found, bucket = _estimates(counts[:, 1], places, starts, texts, tokens)
        mixture = weights[bucket]
        chance = (mixture[:, :-1] * found.T).sum(1) + mixture[:, -1] * even
        single = counts[places[0], 1]
        base = np.log10((single + 1) / (tokens + known + 1))
        flags = unpacked(row["flags"])
        return pd.DataFrame(
            {
                "id": pd.array(unpacked(row["ids"]), "Int64").copy(),
                "n_tokens": unpacked(row["lengths"]),
                "n_known": np.add.reduceat((single > 0).astype("i8"), starts),
                "train_tokens": tokens,
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        ).assign(id=lambda f: f["id"].mask(flags & WITHOUT_ID > 0))

    schema = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = shared_keys.with_answers(blocks, (replies, parts), ask, scored, schema)
    return found.withColumnRenamed("id", id_col)

"""Where the tokens of two tokenizers agree: byte-level pairs (A) beside sentence pieces (B).

Both split the same bytes. An offset at which a token of each ends closes a group, and the last two
tokens of a group are linked. What a stretch of text says about this is a fragment: tokens that belong
to a group begun before it, closed groups, and tokens of a group still open at its end. Fragments
add up in order, however they are bracketed, so a very long text is cut, tokenized and aligned by
many tasks and its fragments are added up as a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.llm import shared_keys
from easel.llm.byte_pairs import coder
from easel.llm.columns import chunks
from easel.llm.shared_keys import packed, unpacked

# Texts over this many characters are cut into stretches of about as many.
STRETCH = 100_000
# Fragments that one task adds up at a time.
FAN_IN = 8
# Bits for an A id where it shares a number with a B id.
A_BITS = 24


@dataclass
class Fragment:
    """Token ids of a stretch, and how many of each tokenizer lie between the shared ends.

    ``n_a`` and ``n_b`` have one entry more than there are shared ends: the first counts tokens up to
    the first shared end, whose group may have begun earlier; the last, those of the open group.
    """

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        """From the tokens that end in a stretch and the offsets of their ends."""
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        counts = []
        for ends in (a_ends, b_ends):
            upto = np.searchsorted(ends, shared, "right")
            counts.append(np.diff(upto, prepend=0, append=len(ends)))
        return cls(a, b, *counts)

    def __add__(self, other: Fragment) -> Fragment:
        """The open end of this fragment and the open start of the next make one group."""

        def joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.concatenate([x[:-1], [x[-1] + y[0]], y[1:]])

        ids = [np.concatenate(pair) for pair in ((self.a, other.a), (self.b, other.b))]
        return Fragment(*ids, joined(self.n_a, other.n_a), joined(self.n_b, other.n_b))

    def packed(self) -> list[bytes]:
        return [packed(x) for x in (self.a, self.b, self.n_a, self.n_b)]


NOTHING = Fragment(*[np.zeros(n, "i8") for n in (0, 0, 1, 1)])


class Tokenizers:
    """Both tokenizers, from the content of their files."""

    def __init__(self, ranks: bytes, model: bytes):
        self.coder = coder(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(size)]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        self.a_lengths = np.zeros(max(self.coder.ranks.values()) + 1, "i8")
        for token, rank in self.coder.ranks.items():
            self.a_lengths[rank] = len(token)
        words = [str(i) for i in range(max(size, len(self.a_lengths)))]
        # Token texts followed by what comes after them: another of the same side, or the other side.
        self.written = np.array([w + mark for mark in ",|;" for w in words], object)
        self.words = len(words)

    def tokens(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of both sides for stretches that begin with a space; none where B alters the text."""
        a = [self.coder.encode(s) for s in stretches]
        b = self.pieces.encode([s[1:] for s in stretches], num_threads=1)
        same = [b"".join(map(self.b_bytes.__getitem__, y)) == s.encode() for s, y in zip(stretches, b)]
        return [x if k else [] for x, k in zip(a, same)], [y if k else [] for y, k in zip(b, same)], np.array(same, "?")

    def fragment(self, a: list[list[int]], b: list[list[int]]) -> Fragment:
        """The fragment of stretches that follow one another, each fully covered by both sides."""
        ids = [np.fromiter(chain.from_iterable(x), "i8") for x in (a, b)]
        ends = [np.cumsum(table[i]) for table, i in zip((self.a_lengths, self.b_lengths), ids)]
        return Fragment.of(ids[0], ends[0], ids[1], ends[1])

    def groups(self, found: Fragment) -> np.ndarray:
        """The written tokens of closed groups in order: ``a,a|b,b;``, one entry a token."""
        n_a, n_b = found.n_a[:-1], found.n_b[:-1]
        last = np.zeros(len(found.a), "i8"), np.zeros(len(found.b), "i8")
        last[0][np.cumsum(n_a) - 1], last[1][np.cumsum(n_b) - 1] = 1, 2
        codes = np.empty(len(found.a) + len(found.b), "i8")
        before_a, before_b = np.cumsum(n_b) - n_b, np.cumsum(n_a)
        codes[np.arange(len(found.a)) + np.repeat(before_a, n_a)] = found.a + last[0] * self.words
        codes[np.arange(len(found.b)) + np.repeat(before_b, n_b)] = found.b + last[1] * self.words
        return self.written[codes]


@lru_cache(maxsize=1)
def _loaded(ranks: bytes, model: bytes) -> Tokenizers:
    """Made once for each Python worker."""
    return Tokenizers(ranks, model)


def stretches(text: str, size: int) -> list[str]:
    """A text after a space, cut where no token of either side can span: between a word and a space.

    Stretches have ``size`` characters or a little more; text without spaces stays whole.
    """
    text, out, start = " " + text, [], 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut == len(text) - 1:  # B gives no token for a space alone
            break
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]]


BLOCK = "ids binary, missing binary, counts binary, digests array<string>, pairs binary, seen binary, links binary"


def _block(tools: Tokenizers, ids: pd.Series, found: Fragment, n_a: np.ndarray, n_b: np.ndarray) -> tuple:
    """A block row for documents whose fragments, each closed, follow one another in ``found``."""
    closed = np.concatenate([[0], np.cumsum(found.n_a[:-1])])
    groups = np.diff(np.searchsorted(closed, np.concatenate([[0], np.cumsum(n_a)])))
    written, ends = tools.groups(found), np.cumsum(n_a + n_b)
    digests = [
        hashlib.sha256("".join(written[first:end])[:-1].encode()).hexdigest() if end > first else ""
        for first, end in zip(ends - n_a - n_b, ends)
    ]
    last = [i[np.cumsum(n[:-1]) - 1] for i, n in ((found.a, found.n_a), (found.b, found.n_b))]
    pairs, links, seen = np.unique(last[1] << A_BITS | last[0], return_inverse=True, return_counts=True)
    numbers = packed(np.stack([n_a, n_b, groups], 1))
    return packed(ids.fillna(0).to_numpy("i8")), packed(ids.isna().to_numpy("i8")), numbers, digests, *map(packed, (pairs, seen, links))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in BLOCK.split(", ")])


def _lengths(rows: list[list[int]]) -> np.ndarray:
    return np.fromiter(map(len, rows), "i8", len(rows))


def _best(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, int]:
    """Each pair's count over the corpus, and whether no pair of its B token has a higher one."""
    total = shared_keys.totals(keys, numbers)[:, 0]
    side = keys >> A_BITS
    order = np.argsort(side, kind="stable")
    first = np.flatnonzero(np.diff(side[order], prepend=-1))
    highest = np.empty_like(total)
    highest[order] = np.repeat(np.maximum.reduceat(total[order], first), np.diff(np.append(first, len(keys))))
    return np.stack([total, total == highest], 1), 0


def _asked(row: pd.Series) -> shared_keys.Asked:
    """A block's id pairs, dealt by their B id, so that a task sees all pairs of that token."""
    pairs = unpacked(row["pairs"])
    return pairs, unpacked(row["seen"])[:, None], pairs >> A_BITS


def _long_texts(docs: DataFrame, ranks: bytes, model: bytes, size: int, longest: int) -> DataFrame:
    """Blocks of one document each, for texts whose stretches are dealt out to tasks."""
    cut = F.udf(lambda t: stretches(t, size), "array<string>")
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("row", "id", F.posexplode(cut("text")).alias("place", "text")).repartition("row", "place")
    fields = "row long, id long, place int, a binary, b binary, n_a binary, n_b binary, same boolean"

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = _loaded(ranks, model)
        for frame in frames:
            a, b, same = tools.tokens(frame["text"].tolist())
            parts = pd.DataFrame([tools.fragment([x], [y]).packed() for x, y in zip(a, b)], columns=["a", "b", "n_a", "n_b"])
            yield pd.concat([frame[["row", "id", "place"]].astype({"id": "Int64"}), parts, pd.Series(same, name="same")], axis=1)

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        total = sum((Fragment(*map(unpacked, f)) for f in frame[["a", "b", "n_a", "n_b"]].itertuples(index=False)), NOTHING)
        first = frame.iloc[:1].astype({"id": "Int64"})
        return first.assign(place=first["place"] // FAN_IN, same=frame["same"].all(), **dict(zip(("a", "b", "n_a", "n_b"), ([x] for x in total.packed()))))

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = _loaded(ranks, model)
        for frame in frames:
            for i, row in enumerate(frame.itertuples()):
                found = Fragment(*map(unpacked, (row.a, row.b, row.n_a, row.n_b))) if row.same else NOTHING
                counts = np.array([len(found.a)]), np.array([len(found.b)])
                yield _frame([_block(tools, frame["id"].iloc[i : i + 1].astype("Int64"), found, *counts)])

    parts, count = rows.mapInPandas(align, fields), ceil(longest / size) + 1
    while count > 1:
        parts = parts.groupBy("row", F.expr(f"place div {FAN_IN}")).applyInPandas(add, fields)
        count = ceil(count / FAN_IN)
    return parts.mapInPandas(finish, BLOCK)


def align(
    df: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text", size: int = STRETCH
) -> DataFrame:
    """Align both tokenizations of every text, and rate its links by how common they are.

    ``ranks`` and ``model`` are the contents of a rank file (A) and of a sentence-piece model (B),
    which puts a space before a text; A gets the same. Returns ``id_col`` (a whole number) with
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are the corpus' commonest for
    their B token, ties included), ``count_sum`` (of the links' corpus counts) and ``groups_sha256``,
    the digest of ``a,a|b;a|b,b``. A NULL or empty text and one that B alters have no tokens: zeros
    and an empty digest. Repeated rows count each time; an empty table gives none.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    longest = docs.agg(F.max(F.char_length("text"))).first()[0] or 0

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = _loaded(ranks, model)
        for frame in frames:
            texts = frame["text"].tolist()
            for first, end in chunks(texts):
                a, b, _ = tools.tokens([" " + t if t else "" for t in texts[first:end]])
                ids = frame["id"].iloc[first:end].astype("Int64")
                yield _frame([_block(tools, ids, tools.fragment(a, b), _lengths(a), _lengths(b))])

    blocks = docs.filter(F.char_length("text") <= size).mapInPandas(whole, BLOCK)
    if longest > size:
        blocks = blocks.unionByName(_long_texts(docs.filter(F.char_length("text") > size), ranks, model, size, longest))
    blocks = shared_keys.numbered(blocks.withColumn("entries", F.octet_length("pairs") / 3))

    def rated(row: pd.Series, keys: np.ndarray, answers: np.ndarray) -> pd.DataFrame:
        counts = unpacked(row["counts"]).reshape(-1, 3)
        ends = np.cumsum(counts[:, 2])
        links = answers[unpacked(row["links"])] if len(keys) else np.zeros((0, 2), "i8")
        sums = np.vstack([[0, 0], np.cumsum(links, 0)])
        total, best = (sums[ends] - sums[ends - counts[:, 2]]).T
        ids = pd.Series(pd.array(unpacked(row["ids"]), "Int64").copy()).mask(unpacked(row["missing"]) > 0)
        names = ("n_a", "n_b", "n_groups")
        return pd.DataFrame({"id": ids} | dict(zip(names, counts.T))).assign(
            n_links=counts[:, 2], n_best=best, count_sum=total, groups_sha256=list(row["digests"])
        )

    entries = int(blocks.agg(F.sum("entries")).first()[0] or 0)
    found = shared_keys.answers(blocks, _asked, _best, entries)
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return shared_keys.with_answers(blocks, found, _asked, rated, schema).withColumnRenamed("id", id_col)

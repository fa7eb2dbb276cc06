"""Byte-pair encoding and decoding with a minimal acyclic transducer of frequent words.

Most words of a corpus are repeats, so the corpus' most frequent words are encoded once and
compiled into an automaton whose states share prefixes and suffixes. Outputs along its edges
add up to a word's number, which finds the word's token ids. Tasks map the automaton from a
file and look up whole arrays of words at a time; words it does not hold are merged exactly by
the vocabulary's merge rules. The lexicon only saves time: ids never depend on what it holds.

Vocabulary files are those of the ``tokenizers`` library whose byte-pair model closes words
with a suffix, whose normaliser is NFC, white space to one space, lower case, and which has no
decoder (tokens are decoded joined by spaces).
"""

from __future__ import annotations

import json
import tempfile
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from easel.llm.batch_merge import BatchMerger, word_bytes
from easel.llm.columns import chunks, without
from easel.session import cut_lineage, release

# Separators that str.split() takes for white space and Unicode does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(int(lengths.sum()))


class WordPieces:
    """The merge rules of one vocabulary file, applied to single words."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = BatchMerger(pairs, _byte_letters(), self.suffix)
        # A symbol without an id gives no token.
        self.symbol_ids = np.array([self.ids.get(name, -1) for name in self.merger.names])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(rf"\n|{split}")
        self.special_in = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def tokens(self) -> list[str]:
        """Token texts by id."""
        names = [""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for text, i in (self.ids | self.special).items():
            names[i] = text
        return names

    def _pieces(self, parts: list[str]) -> list[str]:
        """The pieces of all parts in lower case, a line break after those of each part."""
        text = "\n".join([*parts, ""])
        if text.isascii():
            return self.pieces.findall(text.lower())
        text = unicodedata.normalize("NFC", text)
        # Letter by letter, as a final sigma has the same lower case as any other.
        return self.pieces.findall("".join(map(str.lower, text)) if "Σ" in text else text.lower())

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, and how many each has. Words hold no white space."""
        plain = words
        if self.special_in and (marked := {w: self.special_in.split(w) for w in words if self.special_in.search(w)}):
            plain = [p for w in words for p in marked.get(w, [w])]
        pieces = self._pieces(plain)
        code = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        code.pop("\n", None)
        code = {p: i for i, p in enumerate(code)}
        symbols, sizes = self.merger.merge(list(code))
        ids = self.symbol_ids[symbols]
        sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[ids >= 0], minlength=len(sizes))
        ids = ids[ids >= 0]
        if plain is not words:
            for text, token in self.special.items():
                code[text] = len(sizes)
                sizes, ids = np.append(sizes, 1), np.append(ids, token)
            pieces = self._with_special(plain, pieces)
        starts = np.cumsum(sizes) - sizes
        code["\n"] = -1
        places = np.fromiter(map(code.__getitem__, pieces), "i8", len(pieces))
        ends = places < 0
        part = (np.cumsum(ends) - ends)[~ends]
        places = places[~ends]
        lengths = np.bincount(part, sizes[places], len(plain)).astype("i8")
        flat = ids[spread(starts[places], sizes[places])]
        if plain is not words:
            owner = np.repeat(np.arange(len(words)), [len(marked.get(w, [w])) for w in words])
            lengths = np.bincount(owner, lengths, len(words)).astype("i8")
        return flat, lengths

    def _with_special(self, parts: list[str], pieces: list[str]) -> list[str]:
        """``pieces`` with those of each special token's text replaced by the token."""
        out, own = [], iter(pieces)
        for part in parts:
            found = list(iter(own.__next__, "\n"))
            out += [part] if part in self.special else found
            out.append("\n")
        return out

    def word(self, word: str) -> list[int]:
        """Token ids of a word: a stretch of text without white space."""
        return self.encode([word])[0].tolist()

    def words(self, text: str) -> list[str]:
        """The words of a text, in order."""
        if any(c in text for c in _NOT_SPACE):
            return regex.findall(r"\S+", text)
        return text.split()


class Lexicon:
    """A minimal acyclic transducer from words to token ids, held in flat arrays."""

    names = ("keys", "targets", "outputs", "final", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def compile(cls, words: Iterable[str], pieces: WordPieces) -> Lexicon:
        """Compile distinct words; states with equal endings are stored once."""
        entries = sorted({w.encode() for w in words if w})
        known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]
        before = b""
        for word in [*entries, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            while len(path) - 1 > shared:
                final, edges = path.pop()
                state = known.setdefault((final, tuple(edges)), len(known))
                path[-1][1].append((before[len(path) - 1], state))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = bool(word)
            before = word
        known[(False, tuple(path[0][1]))] = root = len(known)
        counts = np.zeros(root + 1, "i8")
        keys, targets, outputs = [], [], []
        for (final, edges), state in known.items():
            number = int(final)
            for label, target in edges:
                keys.append(state << 8 | label)
                targets.append(target)
                outputs.append(number)
                number += int(counts[target])
            counts[state] = number
        ids, lengths = pieces.encode([w.decode() for w in entries])
        return cls(
            {
                "keys": np.array(keys, "i8"),
                "targets": np.array(targets, "i4"),
                "outputs": np.array(outputs, "i4"),
                "final": np.array([final for final, _ in known], "?"),
                "starts": np.concatenate([[0], np.cumsum(lengths)]).astype("i8"),
                "ids": ids.astype("i4"),
            }
        )

    def packed(self) -> bytes:
        """The arrays as one block of bytes, for ``mapped``."""
        head = json.dumps([[n, self.arrays[n].dtype.str, len(self.arrays[n])] for n in self.names]).encode()
        return len(head).to_bytes(8, "little") + head + b"".join(self.arrays[n].tobytes() for n in self.names)

    @classmethod
    def mapped(cls, block: bytes) -> Lexicon:
        """Map a packed lexicon from an unnamed file of this process."""
        file = tempfile.TemporaryFile()
        file.write(block)
        file.flush()
        at = 8 + int.from_bytes(block[:8], "little")
        arrays = {}
        for name, kind, length in json.loads(block[8:at]):
            arrays[name] = np.memmap(file, kind, "r", at, length) if length else np.zeros(0, kind)
            at += length * np.dtype(kind).itemsize
        return cls(arrays)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number in the lexicon, -1 if it has none; all words walk in step."""
        a = self.arrays
        found = np.full(len(words), -1, "i8")
        if not len(a["keys"]):
            return found
        text, lengths = word_bytes(words)
        starts = np.cumsum(lengths) - lengths
        rows = np.arange(len(words))
        state, number = np.full(len(words), len(a["final"]) - 1, "i8"), np.zeros(len(words), "i8")
        for step in range(int(lengths.max(initial=0)) + 1):
            ended = lengths[rows] == step
            done, rows = rows[ended], rows[~ended]
            found[done] = np.where(a["final"][state[done]], number[done], -1)
            if not len(rows):
                break
            key = state[rows] << 8 | text[starts[rows] + step]
            edge = np.minimum(np.searchsorted(a["keys"], key), len(a["keys"]) - 1)
            known = a["keys"][edge] == key
            rows, edge = rows[known], edge[known]
            state[rows] = a["targets"][edge]
            number[rows] += a["outputs"][edge]
        return found


def frequent_words(df: DataFrame, text_col: str = "text", size: int = 100_000) -> list[str]:
    """At most ``size`` words: the most frequent ones of all texts.

    Words are taken by classes of about equal frequency, most frequent first, as long as whole
    classes fit, so only the words taken reach the Spark driver. A word must occur twice.
    """
    words = df.select(F.explode(F.split(F.col(text_col), r"\s+")).alias("word"))
    counted = words.groupBy("word").count().filter("count > 1 and length(word) between 1 and 40")
    counted = cut_lineage(counted.select("word", F.floor(16 * F.log2("count")).alias("class")), "words")
    least, room = None, size
    for row in counted.groupBy("class").count().orderBy(F.desc("class")).collect():  # 16 rows a doubling
        room -= row["count"]
        if room < 0:
            break
        least = row["class"]
    found = [] if least is None else [r["word"] for r in counted.filter(F.col("class") >= least).select("word").collect()]
    release(counted)
    return found


def _encoder(pieces: WordPieces, lexicon: Lexicon):
    """A function from texts to the row offsets and the flat array of their token ids."""
    starts, known = lexicon.arrays["starts"], lexicon.arrays["ids"]

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [pieces.words(t) for t in texts]
        per_row = np.fromiter(map(len, rows), "i8", len(rows))
        flat = np.empty(int(per_row.sum()), object)
        flat[:] = list(chain.from_iterable(rows))
        codes, words = pd.factorize(flat)
        number = lexicon.numbers(words.tolist())
        new, new_lengths = pieces.encode(words[number < 0].tolist())
        pool = np.concatenate([known, new.astype("i4")])
        start, length = np.empty(len(words), "i8"), np.empty(len(words), "i8")
        held = number >= 0
        start[held], length[held] = starts[number[held]], starts[number[held] + 1] - starts[number[held]]
        start[~held], length[~held] = len(known) + np.cumsum(new_lengths) - new_lengths, new_lengths
        ends = np.concatenate([[0], np.cumsum(length[codes])])
        return ends[np.concatenate([[0], np.cumsum(per_row)])], pool[spread(start[codes], length[codes])]

    return encode


@lru_cache(maxsize=1)
def _loaded(vocabulary: str, packed: bytes) -> tuple:
    """The encoder and all token texts, made once for each Python worker rather than for each task."""
    rules = WordPieces(vocabulary)
    return _encoder(rules, Lexicon.mapped(packed)), pa.array(rules.tokens())


def encode(df: DataFrame, vocabulary: str, lexicon_size: int = 100_000, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``token_ids`` and ``decoded``, the text decoded from the ids.

    ``vocabulary`` is the text of a vocabulary file. A NULL or empty text has no ids and decodes
    to an empty text. Every other column is kept; one named like a result column gives way.
    """
    pieces = WordPieces(vocabulary)
    words = frequent_words(df, text_col, lexicon_size)
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, Lexicon.compile(words, pieces).packed()))
    rows = without(df, "token_ids", "decoded")
    kept = [f for f in rows.schema.fields if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, tokens = _loaded(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            for first, end in chunks(texts):
                offsets, ids = encode_texts(texts[first:end])
                offsets, flat = pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
                decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(flat)), " ")
                others = [batch.column(f.name).slice(first, end - first) for f in kept]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.ListArray.from_arrays(offsets, flat), decoded], [*(f.name for f in kept), "token_ids", "decoded"]
                )

    schema = T.StructType([*kept, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(run, schema)

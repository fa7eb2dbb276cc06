"""Document fingerprints from spot signatures.

A signature is a common word, the anchor, with the content words that follow it; common words
between them are skipped. Running prose is full of anchors while menus and lists have few, so
the set of a text's signatures stands for its prose. Two texts are as alike as the Jaccard
likeness of their sets; sets whose sizes differ too much for a wanted likeness are not compared.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Function words of English, German, French and Spanish that a chain skips.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was what with you "
    "als an auf aus das dem den der die ein eine für im in ist mit nicht sich und von zu "
    "au avec ce dans de des du en est et il la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y"
).split()
# Those that start a signature.
ANCHORS = "a is that the to was das der die ist und est et la le un el es los que una".split()

CHAIN = 2


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of a text's signatures, each a 32-bit hash.

    Words are runs of letters and digits in lower case. A text without a full chain has one
    signature, the hash of all its words; NULL counts as empty.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")

    def chains(words: Column) -> Column:
        content = F.filter(words, lambda w: ~w.isin(COMMON_WORDS))
        common = F.filter(
            F.transform(words, lambda w, i: F.when(w.isin(COMMON_WORDS), F.struct(w.alias("word"), i.alias("at")))),
            lambda spot: spot.isNotNull(),
        )
        return F.transform(F.array(F.struct(content.alias("content"), common.alias("common"))), spots)[0]

    def spots(x: Column) -> Column:
        # Before the j-th common word stand j common words; the rest are content words.
        return F.array_compact(F.transform(x["common"], lambda spot, j: F.when(
            spot["word"].isin(ANCHORS) & (spot["at"] - j + chain <= F.size(x["content"])),
            F.hash(spot["word"], *[F.get(x["content"], spot["at"] - j + k) for k in range(chain)]),
        )))

    found = F.transform(F.array(words), lambda w: F.struct(chains(w).alias("found"), F.hash(F.array_join(w, " ")).alias("whole")))[0]
    kept = F.transform(F.array(found), lambda x: F.when(F.size(x["found"]) > 0, x["found"]).otherwise(F.array(x["whole"])))[0]
    return F.sort_array(F.array_distinct(kept))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each signature, in order."""
    digits = F.transform(signature_set, lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, from 0 to 1.

    The smaller size over the larger bounds the likeness; where that bound is under
    ``at_least`` the sets are not compared and the result is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(small < at_least * large, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))

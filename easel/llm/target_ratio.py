"""Quality rules: text statistics, and likeness to trusted text rather than to the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give each bucket a log-likelihood
ratio; a document's score is the mean ratio over its words and pairs, so length does not count.
Documents under a fixed threshold are rejected, each by its own score alone.

Everything runs as Spark expressions. Words are stretches without ASCII white space.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
# Documents by which the trusted multinomial is fitted at most.
TRUSTED_LIMIT = 20_000
# Occurrences that each bucket is taken to have as often in trusted text as in the corpus, as a share
# of the trusted occurrences in a mean bucket. Rare words, which only some documents hold, then weigh
# little, and a text is judged alike at every corpus size.
PRIOR = 0.25
# Mean log-likelihood ratio from which a document is kept.
THRESHOLD = -0.05

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however the plan is rearranged.

    A plain column reference would be replaced by its expression when a filter on the result is
    pushed down, and lambdas would then work it out for every element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by hash, so equal ones are neighbours.
    """
    windows = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")),
    )

    def repeated(sorted_windows: Column) -> Column:
        def twin(w: Column, i: Column) -> Column:
            before, after = (F.get(sorted_windows, i + step)["h"] for step in (-1, 1))
            return F.coalesce(w["h"] == before, F.lit(False)) | F.coalesce(w["h"] == after, F.lit(False))

        return F.filter(sorted_windows, twin)

    twins = _let(F.sort_array(windows), repeated)
    return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))


def _statistics(text: Column, tokens: Column) -> list[Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counts = (
        F.size(tokens),
        F.char_length(F.array_join(tokens, "")),
        F.regexp_count(text, F.lit("[#*$%&|<>]")),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        _repeat_words(tokens),
    )
    return [count.cast("long").alias(name) for name, count in zip(STATISTICS, counts)]


def _buckets(tokens: Column) -> Column:
    """Buckets of all words and of all pairs of neighbouring words."""
    one = F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    two = F.transform(tokens, lambda w, i: F.pmod(F.xxhash64(F.get(tokens, i + 1), w), F.lit(BUCKETS)).cast("int"))
    return F.concat(one, two)


def fit_ratios(df: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log-likelihood ratio of each bucket: trusted documents against all of ``df``.

    ``trusted`` names trusted documents in ``id_col``; the first ``TRUSTED_LIMIT`` in hash order
    are used. Corpus counts cover every document. Without trusted text every ratio is 0.
    """
    ids = trusted.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    ids = ids.orderBy(F.xxhash64(id_col), id_col).limit(TRUSTED_LIMIT).withColumn("trusted", F.lit(1))
    texts = df.select(id_col, words(F.col(text_col)).alias("words")).join(F.broadcast(ids), id_col, "left")
    counted = (
        texts.select("trusted", F.explode(_buckets(F.col("words"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("trusted"))
    )
    corpus, target = [0] * BUCKETS, [0] * BUCKETS
    for row in counted.collect():  # one row a bucket at most
        corpus[row["bucket"]], target[row["bucket"]] = row["corpus"], row["trusted"]
    share = sum(target) / max(1, sum(corpus))
    prior = max(1.0, PRIOR * sum(target) / BUCKETS)
    return [math.log((t + prior) / (c * share + prior)) for t, c in zip(target, corpus)]


def verdict(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """Struct of a text's statistics, ``base_failed``, ``target_ratio`` and ``kept``.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` the lines with a word that equal an
    earlier line; ``n_repeat_words`` the words in a three-word window that occurs again.
    ``base_failed`` marks texts under 50 words or with over half of their words in such windows.
    A NULL text has no words; ``target_ratio`` is then NULL.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")  # folded once into a constant

    def total(tokens: Column) -> Column:
        return F.aggregate(_buckets(tokens), F.lit(0.0), lambda total, b: total + F.get(table, b)).alias("total")

    def judged(x: Column) -> Column:
        failed = (x["n_words"] < MIN_WORDS) | (100 * x["n_repeat_words"] > MAX_REPEAT_PERCENT * x["n_words"])
        ratio = F.when(x["n_words"] > 0, x["total"] / (2 * x["n_words"]))
        kept = ~failed & (F.coalesce(ratio, F.lit(0.0)) >= threshold)
        return F.struct(
            *(x[name].alias(name) for name in STATISTICS),
            failed.alias("base_failed"),
            ratio.alias("target_ratio"),
            kept.alias("kept"),
        )

    return _let(_let(words(text), lambda w: F.struct(*_statistics(text, w), total(w))), judged)

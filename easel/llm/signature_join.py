"""Near copies across a corpus, by a join of signature sets.

Two sets with a Jaccard likeness of ``t`` or more have sizes within a factor of ``t``, and share one
of the rarest signatures of each: among the ``n - ceil(t * n) + 1`` rarest of a set of size ``n``.
So sets are dealt into length classes as wide as that factor, each set goes to its own class and the
next one, and only sets that share a rare signature within a class can meet.

The place of the first signature that two sets share, counted from the rarest, bounds what they can
share in all: those before it are not in the other set. Pairs under the wanted likeness by that bound
are not compared.

Within a group every set is first compared with one of them, that which has fewest signatures rarer
than the group's. That links most groups of copies without forming their pairs. Sets which then still
belong apart from it are compared with the rest of their group, so no link is lost.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.llm.columns import without
from easel.llm.spot_signatures import likeness
from easel.operators.graph import connected_components
from easel.session import cut_lineage, release

# Counters that tell rare signatures from frequent ones. Signatures share counters, which can only
# make a rare one look frequent: that costs time, never a link.
COUNTERS = 1 << 17
# Keeps products such as 0.7 * 10 from rounding past a whole number.
_SLACK = 1e-9


def _counter(spot: Column) -> Column:
    return F.pmod(F.hash(spot), F.lit(COUNTERS))


def _frequencies(sets: DataFrame) -> Column:
    """How many sets fall on each counter, as a constant array."""
    counts = [0] * COUNTERS
    counted = sets.select(F.explode("spots").alias("spot")).groupBy(_counter(F.col("spot")).alias("at")).count()
    for row in counted.collect():  # one row a counter at most
        counts[row["at"]] = row["count"]
    return F.split(F.lit(",".join(map(str, counts))), ",").cast("array<bigint>")


def _postings(sets: DataFrame, at_least: float) -> DataFrame:
    """``node``, ``size`` and, for each of a set's rare signatures and length classes, ``meet``, ``at``, ``home``.

    ``at`` is the signature's place in the set, 1 for the rarest.
    """
    frequencies, size = _frequencies(sets), F.size("spots")
    by_rarity = F.sort_array(F.transform("spots", lambda s: F.struct(F.get(frequencies, _counter(s)).alias("sets"), s.alias("spot"))))
    rarest = F.slice(by_rarity, 1, size - F.ceil(size * at_least - _SLACK).cast("int") + 1)
    # A little wider than the factor, so that sizes exactly that far apart are neighbours.
    length_class = F.floor(F.log(size) / (-1.001 * math.log(at_least)))
    meets = F.flatten(F.transform(rarest, lambda r, i: F.array(*[
        F.struct(F.xxhash64(r["spot"], length_class + step).alias("meet"), (i + 1).alias("at"), F.lit(step == 0).alias("home"))
        for step in (0, 1)
    ])))
    return sets.select("node", size.alias("size"), F.explode(meets).alias("m")).select("node", "size", "m.*")


def _links(pairs: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """Those of ``pairs`` (``src``, ``dst``) whose sets are alike enough."""
    one, two = (sets.select(F.col("node").alias(end), F.col("spots").alias(f"{end}_spots")) for end in ("src", "dst"))
    both = pairs.distinct().join(one, "src").join(two, "dst")
    return both.filter(likeness(F.col("src_spots"), F.col("dst_spots"), at_least) >= at_least - _SLACK).select("src", "dst")


def _may_be_alike(other: str, at_least: float) -> Column:
    """Whether two sets can be alike enough if the signature by which they meet is the first they share."""
    shared = 1 + F.least(F.col("size") - F.col("at"), F.col(f"{other}_size") - F.col(f"{other}_at"))
    return shared >= (F.col("size") + F.col(f"{other}_size")) * (at_least / (1 + at_least)) - _SLACK


def _all_links(sets: DataFrame, at_least: float) -> DataFrame:
    """Links whose components are those of all pairs of ``sets`` with that likeness."""
    posted = cut_lineage(_postings(sets, at_least), "postings")
    groups = posted.groupBy("meet").agg(F.min(F.struct("at", "node", "size")).alias("first"), F.count(F.lit(1)).alias("members"))
    groups = groups.filter("members > 1").select(
        "meet", F.col("first.node").alias("first"), F.col("first.size").alias("first_size"), F.col("first.at").alias("first_at")
    )
    met = cut_lineage(posted.join(groups, "meet"), "meetings")
    release(posted)
    to_first = met.filter((F.col("node") != F.col("first")) & _may_be_alike("first", at_least))
    links = cut_lineage(_links(to_first.select(F.col("node").alias("src"), F.col("first").alias("dst")), sets, at_least), "links")

    parts = connected_components(links)
    own, firsts = parts.toDF("node", "part"), parts.toDF("first", "first_part")
    met = met.join(own, "node", "left").join(firsts, "first", "left").select(
        "meet",
        "node",
        "size",
        "at",
        "home",
        F.coalesce("part", "node").alias("part"),
        F.coalesce("first_part", "first").alias("first_part"),
    )
    met = cut_lineage(met, "meetings")
    apart = met.filter("part <> first_part").select("meet", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "at", "home", "part")])
    pairs = met.join(apart, "meet").filter(
        (F.col("part") != F.col("other_part"))
        & (F.col("home") | F.col("other_home"))
        & ((F.col("part") == F.col("first_part")) | (F.col("node") < F.col("other_node")))
        & _may_be_alike("other", at_least)
    )
    # Smaller id first, so that a pair which meets in several groups is compared once.
    pairs = pairs.select(F.least("node", "other_node").alias("src"), F.greatest("node", "other_node").alias("dst"))
    return links.unionByName(_links(pairs, sets, at_least))


def with_classes(df: DataFrame, set_col: str, id_col: str = "doc_id", at_least: float = 0.8) -> DataFrame:
    """``df`` with ``class_id``: the smallest id among the near copies that a row is linked to.

    Rows link if the Jaccard likeness of their signature sets (``set_col``, an array of distinct
    values) is ``at_least`` or more, between 0 and 1 exclusive; a class is all that links reach.
    Equal sets always link, empty ones too. A row without a set is a class of its own. Ids should be
    unique; repeated rows are kept. Rows with a NULL id link nothing, and their ``class_id`` is that
    of equal sets, or NULL. A column named ``class_id`` gives way to the result.
    """
    df = without(df, "class_id")
    digest = F.md5(F.array_join(F.col(set_col).cast("array<string>"), ","))
    named = df.select(F.col(id_col).alias("node"), F.col(set_col).alias("spots"), digest.alias("spots_digest"))
    named = named.filter("node IS NOT NULL AND spots IS NOT NULL")
    sets = cut_lineage(named.groupBy("spots_digest", "spots").agg(F.min("node").alias("node")), "signature-sets")
    # Below this size, one more value already makes a set too different.
    linkable = sets.filter(F.size("spots") >= at_least / (1 - at_least) - _SLACK)
    parts = connected_components(_all_links(linkable, at_least))
    classes = sets.join(parts, "node", "left").select("spots_digest", F.coalesce("label", "node").alias("class_id"))
    classes = cut_lineage(classes, "classes")
    found = df.withColumn("spots_digest", digest).join(classes, "spots_digest", "left")
    return found.withColumn("class_id", F.coalesce("class_id", id_col)).drop("spots_digest")

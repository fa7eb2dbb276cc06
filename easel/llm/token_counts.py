"""Token counts, and totals of them that follow changes.

Totals by source, language and tokenizer version are sums, so a change only adds signed numbers:
a new document adds its count, a deleted one subtracts it, and a revised one does both. Each batch
of changes writes its signed rows and their sums by group to a folder of its own and then one commit
row that names the folder; readers take committed folders only. Totals add up the sums alone, so they
cost a row for each batch and group, however many documents there are. A batch that is repeated after
its commit changes nothing, and what a failed run wrote is never read.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.byte_pairs import coder
from easel.session import cut_lineage

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
CHANGES = f"doc_id long, {SUMS}"


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def count_tokens(text: Column, ranks: bytes) -> Column:
    """Number of tokens of a text (0 for NULL) under a byte-pair rank file's content."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        encode = coder(ranks).encode
        return texts.map(lambda t: len(encode(t)) if t else 0).astype("int64")

    return counted(text)


class TokenTotals:
    """Totals kept in the folder ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> dict[str, str]:
        """Folder of each committed batch: one row a batch."""
        try:
            rows = self.spark.read.schema("batch string, folder string").parquet(f"{self.path}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["batch"]: r["folder"] for r in rows}

    def _committed(self, part: str, schema: str) -> DataFrame:
        """The ``changes`` or the ``sums`` of all committed batches."""
        folders = [f"{folder}/{part}" for folder in self._commits().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of changes once; False if it was committed before.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens``: the
        document's new count under that tokenizer, or NULL if it is deleted. Repeated rows count
        once; of several counts for one document and tokenizer the largest holds. Rows without a
        ``doc_id`` are ignored, and deleting an unknown document changes nothing.
        """
        if batch in self._commits():
            return False
        key = ["doc_id", "tokenizer"]
        new = changes.filter("doc_id IS NOT NULL").groupBy(*key).agg(F.max(F.struct("tokens", "source", "lang")).alias("new"))
        new = cut_lineage(new.select(*key, "new.*"), "changes")
        same = [F.col(f"c.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key]
        gone = self._committed("changes", CHANGES).alias("c").join(new.alias("n"), same, "left_semi")
        gone = gone.groupBy("doc_id", *GROUP).agg((-F.sum("tokens")).alias("tokens"), (-F.sum("documents")).alias("documents"))
        added = new.filter("tokens IS NOT NULL").select("doc_id", *GROUP, "tokens", F.lit(1).cast("long").alias("documents"))
        folder = f"{self.path}/batches/{uuid.uuid4().hex}"
        added.unionByName(gone.filter("documents <> 0")).write.parquet(f"{folder}/changes")
        _summed(self.spark.read.schema(CHANGES).parquet(f"{folder}/changes")).write.parquet(f"{folder}/sums")
        commit = self.spark.createDataFrame([(batch, folder)], "batch string, folder string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer, without empty groups."""
        return _summed(self._committed("sums", SUMS)).filter("documents <> 0")

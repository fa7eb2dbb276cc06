"""Session helpers: shared work folders and lineage cuts.

Jobs that write intermediate or result tables put them under the cluster's shared checkpoint
folder, read from the session (``spark.checkpoint.dir``). Where the session names none, the
library uses a folder inside the session's table warehouse (``spark.sql.warehouse.dir``),
which a cluster keeps on shared storage; it never picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Folders that cut_lineage wrote in this process, by the DataFrame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_base(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` if the session names it, else a folder in the table warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_easel_checkpoints"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's outputs, under the shared checkpoint folder."""
    return f"{_shared_base(spark)}/easel-work/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "cut") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    The returned plan starts from files, so its lineage is cut: iterations do not grow their
    plans, every later step sees one fixed copy of the data, and the copy survives the loss
    of any executor. The plan is computed exactly once (a reliable RDD checkpoint of an
    unpersisted DataFrame would compute it twice).
    """
    spark = df.sparkSession
    path = f"{_shared_base(spark)}/easel-cuts/{purpose}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    cut = spark.read.schema(df.schema).parquet(path)
    _written[cut] = path
    return cut


def release(*cuts: DataFrame) -> None:
    """Delete the copies that ``cut_lineage`` wrote for these DataFrames.

    For copies that nothing reads any more: steps of a loop, or inputs of a later copy. Other
    DataFrames are left alone.
    """
    for cut in cuts:
        if path := _written.pop(cut, None):
            spark = cut.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

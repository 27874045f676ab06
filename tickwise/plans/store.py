"""Jobs over the stored bar table written by earlier streaming runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.dedup import latest_bar_versions
from tickwise.plans.common import bars
from tickwise.schemas import BAR_COLUMNS
from tickwise.session import new_work_dir, read_table, use_utc


def bar_store_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """The final version of every stored bar."""
    use_utc(spark)
    return latest_bar_versions(read_table(spark, root, "bar_store"))


def merge_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` bars over ``stored`` bar versions, keyed by (symbol, window_start).

    One aggregation over the union: a new bar outranks every stored version, and
    among stored versions the highest batch_id wins. source says which side won.
    """
    cols = ["window_end", "price", "volume", "timestamp"]
    s = stored.select("symbol", "window_start", *cols, F.lit(0).alias("_new"), F.col("batch_id").alias("_v"),
                      F.col("written_at").alias("_w"))
    n = new.select("symbol", "window_start", *cols, F.lit(1).alias("_new"), F.lit(0).cast("bigint").alias("_v"),
                   F.lit(None).cast("timestamp").alias("_w"))
    both = s.unionByName(n)
    best = F.max_by(F.struct(*cols, "_new"), F.struct("_new", "_v", "_w"))
    return both.groupBy("symbol", "window_start").agg(best.alias("_b")).select(
        "symbol", "window_start", *[F.col(f"_b.{c}").alias(c) for c in cols],
        F.when(F.col("_b._new") == 1, F.lit("new")).otherwise(F.lit("stored")).alias("source"))


def bar_store_upsert_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fresh one-minute bars of the trade topic merged into the stored bars; the merged
    table is rewritten to ``out_dir`` and returned as read back."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "bar_store")
    merged = merge_bars(read_table(spark, root, "bar_store"), bars(spark, root, "1 minute"))
    merged.select(*BAR_COLUMNS, "source").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)

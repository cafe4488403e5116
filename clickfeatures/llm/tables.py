"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.sources.storage import new_output_dir


#: Folders that `stored` has made inside the current `passing_tables`, if any.
_made: list[str] | None = None


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made, in any store that Spark writes to."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes, at its end, all tables that were `stored` within; nothing may read them later."""
    global _made
    before, _made = _made, []
    try:
        yield
    finally:
        made, _made = _made, before
        for path in made:
            delete_folder(spark, path)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """`df` written once as Parquet below the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so losing
    an executor never repeats the work behind them.
    """
    path = new_output_dir(df.sparkSession, name)
    if _made is not None:
        _made.append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns `id` and `text` only; a null text becomes empty. Other columns never get in the way."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def numbered(docs: DataFrame) -> DataFrame:
    """Columns `row`, a number of its own for each row, and `doc`, a struct of all columns of `docs`.

    Ids can repeat or be null, so a decision on a single row goes by its
    number. The table is stored, so that numbers stay the same at each read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")

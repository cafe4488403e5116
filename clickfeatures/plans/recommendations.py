"""Products that each user may like, from what others looked at around the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import is_view
from clickfeatures.functions.timeparse import parse_event_time
from clickfeatures.operators.windows import SESSION_KEYS
from clickfeatures.sources.storage import new_output_dir

#: Views of a visit after a view that count as seen together with it, and neighbours kept for a product.
NEAR_VIEWS, NEIGHBOURS = 10, 100


def _best(rows: DataFrame, group: str, count: int, *order) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def neighbours(views: DataFrame) -> DataFrame:
    """For each product those that most of its viewers saw shortly before or after it: product, other, share.

    Each view meets the next few of its visit, so pairs grow with the views
    and not with the length of a visit. A user counts once for a pair.
    """
    following = Window.partitionBy(*SESSION_KEYS).orderBy("date", "event_id").rowsBetween(1, NEAR_VIEWS)
    near = views.withColumn("others", F.collect_set("product_id").over(following))
    near = near.select("userid", "product_id", F.explode("others").alias("other")).where("product_id != other")
    both = near.union(near.select("userid", "other", "product_id")).distinct()
    viewers = views.select("userid", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("viewers"))
    pairs = both.groupBy("product_id", "other").agg(F.count("*").alias("n")).join(viewers, "product_id")
    shares = pairs.select("product_id", "other", (F.col("n") / F.col("viewers")).alias("share"))
    return _best(shares, "product_id", NEIGHBOURS, F.desc("share"), "other").drop("rank")


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """The values of text column ``name``, each with a ``number``; numbers ascend as the values do.

    The table is stored, so that every reader sees the same numbers.
    """
    path = new_output_dir(rows.sparkSession, f"{name}-numbers")
    rows.select(name).distinct().orderBy(name).withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def product_recommendations(events: DataFrame, before: str = "2026-05-01 00:00:00", count: int = 10) -> DataFrame:
    """The ``count`` best products that each user has not viewed: userid, rank, product_id, score.

    Only views before ``before`` (UTC) count. A product scores by how many of
    the viewers of each of the user's products saw it too; these scores are
    above 1. Users with too few such products get the most viewed of the
    others, which score below 1 by their share of all users.

    Each view leads to up to ``NEIGHBOURS`` pairs of a user and a product, so
    users and products stand as numbers until the end, which keeps pairs short.
    """
    spark = events.sparkSession
    in_time = F.unix_micros("date") < F.unix_micros(parse_event_time(F.lit(before)))
    path = new_output_dir(spark, "views")
    events.where(in_time & is_view() & (F.size("product_id") > 0)).select(
        *SESSION_KEYS, "date", "event_id", F.col("product_id")[0].alias("product_id")
    ).where("product_id is not null").write.parquet(path)
    views = spark.read.parquet(path)
    names = {name: _numbered(views, name) for name in ("userid", "product_id")}
    path = new_output_dir(spark, "numbered-views")
    for name, numbers in names.items():
        views = views.join(numbers, name).drop(name).withColumnRenamed("number", name)
    views.write.parquet(path)
    views = spark.read.parquet(path)
    own = views.select("userid", "product_id").distinct()

    # The join makes many rows of few, so its number of tasks must not follow from the size of its input.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    liked = (
        own.repartition(tasks, "product_id").join(neighbours(views), "product_id")
        .groupBy("userid", F.col("other").alias("product_id"))
        .agg((F.sum("share") + 1).alias("score"))
        .join(own, ["userid", "product_id"], "left_anti")
    )
    path = new_output_dir(spark, "liked")
    _best(liked, "userid", count, F.desc("score"), "product_id").write.parquet(path)
    best = spark.read.parquet(path)

    # Of the n + count most viewed products a user with n products has not viewed at least `count`.
    enough = best.groupBy("userid").agg(F.count("*").alias("n")).where(F.col("n") >= count)
    short = own.groupBy("userid").agg(F.count("*").alias("n")).join(enough, "userid", "left_anti")
    most = (short.agg(F.max("n")).first()[0] or 0) + count
    users = own.select("userid").distinct().count()
    viewed = own.groupBy("product_id").agg(F.count("*").alias("viewers")).orderBy(F.desc("viewers"), "product_id").limit(most)
    place = F.row_number().over(Window.orderBy(F.desc("viewers"), "product_id")).alias("place")
    common = viewed.select("product_id", place, (F.col("viewers") / (users + 1)).alias("score"))
    fill = (
        short.select("userid", F.explode(F.sequence(F.lit(1), (F.col("n") + count).cast("int"))).alias("place"))
        .join(common, "place")
        .select("userid", "product_id", "score")
        .join(own, ["userid", "product_id"], "left_anti")
        .join(best, ["userid", "product_id"], "left_anti")
    )
    every = best.select("userid", "product_id", "score").unionByName(fill)
    chosen = _best(every, "userid", count, F.desc("score"), "product_id")
    for name, numbers in names.items():
        chosen = chosen.withColumnRenamed(name, "number").join(numbers, "number").drop("number")
    return chosen.select("userid", "rank", "product_id", "score")

"""The rating matrix the recommender learns from: triples, id dictionaries, split, baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.hashing import md5_bucket
from reviewlens.operators.joins import splittable_join
from reviewlens.session import shared_dir


def rating_triples(review: DataFrame, *more: Column) -> DataFrame:
    """Usable ratings, one per review: ``(review_id, user_id, business_id, stars)``, then any
    ``more`` columns of the review.

    Keeps rows with both ids and stars present and 1 <= stars <= 5; rows sharing a review id
    are copies and count once. Different reviews of the same pair are all kept, and ids that
    match no profile or listing are kept too. The whole table is used, with no row cap.
    """
    valid = review.where(
        F.col("review_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & F.col("stars").between(1.0, 5.0)
    ).select("review_id", "user_id", "business_id", "stars", *more)
    # Rows sharing a review id are copies, so a distinct over the columns keeps one per
    # review; grouping on all columns lets Spark use hash aggregation with no buffer.
    return valid.distinct()


def dense_indexes(
    ratings: DataFrame, columns=("user_id", "business_id"), partitions: int | None = None
) -> DataFrame:
    """Dictionaries ``(column, id, idx, count)`` for several id columns at once: within each
    column, ids are numbered 0, 1, 2, ... by rating count descending, then id ascending by
    code point.

    No step holds all ids in one place. Counts are range-partitioned on (column, count desc,
    id), which makes partition order the global order, and sorted within each partition; the
    position of a row among the rows of its column inside its partition, plus the number of
    ids of that column in earlier partitions, is its index. The numbered table is
    checkpointed so that positions stay fixed if a task is re-run; the offsets (one row per
    partition and column) are broadcast. All columns share one sampling pass and one
    checkpoint.
    """
    spark = ratings.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("id")) for c in columns])
    ).alias("key")
    counts = (
        ratings.select(ids)
        .groupBy(F.col("key.column").alias("column"), F.col("key.id").alias("id"))
        .agg(F.count("*").alias("count"))
    )
    order = [F.col("column").asc(), F.col("count").desc(), F.col("id").asc()]
    numbered = (
        counts.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = numbered.groupBy("column", "part").agg(
        F.count("*").alias("n"), F.min("pos").alias("first")
    )
    before = (
        Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        "column", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return numbered.join(F.broadcast(offsets), ["column", "part"]).select(
        "column",
        "id",
        (F.col("offset") + F.col("pos") - F.col("first")).cast("int").alias("idx"),
        "count",
    )


def dense_index(ratings: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Dictionary ``(id, idx, count)`` of one id column (see ``dense_indexes``)."""
    return dense_indexes(ratings, (column,), partitions).drop("column")


def index_ids(ratings: DataFrame) -> DataFrame:
    """Both dictionaries in one table: ``(column, id, idx, count)`` with column 'user_id' or
    'business_id'."""
    return dense_indexes(ratings, ("user_id", "business_id"))


def dictionaries(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The user and business dictionaries ``(id, idx, count)``, built in one pass."""
    both = dense_indexes(ratings, ("user_id", "business_id"))
    users, businesses = (
        both.where(F.col("column") == c).drop("column") for c in ("user_id", "business_id")
    )
    return users, businesses


def encode_ratings(ratings: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Attach ``user_id_index`` and ``business_id_index`` from the dictionaries ``(id, idx)``."""
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_id_index"))
    b = businesses.select(
        F.col("id").alias("business_id"), F.col("idx").alias("business_id_index")
    )
    return ratings.join(u, "user_id").join(b, "business_id").select(
        "review_id", "user_id", "business_id", "stars", "user_id_index", "business_id_index"
    )


def split_ratings(ratings: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Adds ``split``: 'train' when the MD5 bucket of ``'<seed>:<review_id>'`` is below
    ``train_percent``, else 'test'. A row's split depends only on its review id and the seed,
    never on partitioning or row order, so reruns and other engines agree."""
    bucket = md5_bucket("review_id", seed)
    return ratings.withColumn(
        "split", F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """Error of always predicting the mean training rating: ``(train_rows, test_rows,
    train_mean, rmse)``.

    One aggregation pass: with m the train mean, the test error sum is
    sum(s^2) - 2 m sum(s) + n m^2 over test rows, so no join back to the rows is needed.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    s = F.col("stars")
    sums = split.agg(
        F.count(F.when(is_train, True)).alias("train_rows"),
        F.count(F.when(is_test, True)).alias("test_rows"),
        F.avg(F.when(is_train, s)).alias("train_mean"),
        F.sum(F.when(is_test, s)).alias("s1"),
        F.sum(F.when(is_test, s * s)).alias("s2"),
    )
    m, n = F.col("train_mean"), F.col("test_rows")
    sse = F.col("s2") - 2 * m * F.col("s1") + n * m * m
    rmse = F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n))
    return sums.select("train_rows", "test_rows", "train_mean", rmse.alias("rmse"))


def business_mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """Error of predicting each business's mean training rating, falling back to the global
    training mean: ``(test_rows, fallback_rows, rmse)``.

    Per-business sums are computed in one aggregation (partial aggregation absorbs a business
    with many ratings); each business's squared error follows from its sums, and businesses
    without train rows are combined with the global mean in the final one-row aggregation.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    s = F.col("stars")
    per = split.groupBy("business_id").agg(
        F.count(F.when(is_train, True)).alias("tn"),
        F.sum(F.when(is_train, s)).alias("ts"),
        F.count(F.when(is_test, True)).alias("n"),
        F.sum(F.when(is_test, s)).alias("s1"),
        F.sum(F.when(is_test, s * s)).alias("s2"),
    )
    p = F.col("ts") / F.col("tn")
    own = F.when(F.col("tn") > 0, F.col("s2") - 2 * p * F.col("s1") + F.col("n") * p * p)
    fallback = F.col("tn") == 0
    totals = per.agg(
        F.sum("n").alias("test_rows"),
        F.sum(F.when(fallback, F.col("n"))).alias("fallback_rows"),
        F.sum(own).alias("own_sse"),
        F.sum(F.when(fallback, F.col("s1"))).alias("f1"),
        F.sum(F.when(fallback, F.col("s2"))).alias("f2"),
        (F.sum("ts") / F.sum("tn")).alias("g"),
    )
    g, fn = F.col("g"), F.coalesce(F.col("fallback_rows"), F.lit(0))
    fallback_sse = F.coalesce(F.col("f2") - 2 * g * F.col("f1") + fn * g * g, F.lit(0.0))
    n = F.coalesce(F.col("test_rows"), F.lit(0))
    sse = F.coalesce(F.col("own_sse"), F.lit(0.0)) + fallback_sse
    return totals.select(
        n.cast("bigint").alias("test_rows"),
        fn.cast("bigint").alias("fallback_rows"),
        F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n)).alias("rmse"),
    )


def predict_all_ratings(
    split: DataFrame, business_weight: float = 5, user_weight: float = 10
) -> DataFrame:
    """Predicted stars, from 1 to 5, for every test row: ``(review_id, user_id, business_id,
    stars, prediction)``.

    A prediction is the mean training rating, plus how far the business lies above it, plus how
    far the user rates above what their businesses get. Both are drawn towards 0 as if by so
    many ratings without any difference, and are 0 for ids without a train row.
    """
    shared_dir(split.sparkSession)
    split = split.checkpoint()
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    mean = train.agg(F.avg("stars")).first()[0] or 3.0
    n, above_mean = F.count("*"), F.sum("stars") - F.count("*") * mean
    # As decimals, sums do not depend on the order of the rows.
    business = train.groupBy("business_id").agg(
        (above_mean / (n + business_weight)).cast("decimal(12,9)").alias("_b")
    )
    user = splittable_join(train, business, ["business_id"]).groupBy("user_id").agg(
        ((above_mean - F.sum("_b").cast("double")) / (n + user_weight)).alias("_u")
    )
    known = splittable_join(splittable_join(test, business, ["business_id"], "left"), user, ["user_id"], "left")
    stars = mean + F.coalesce(F.col("_b").cast("double"), F.lit(0.0)) + F.coalesce("_u", F.lit(0.0))
    return known.select(
        "review_id", "user_id", "business_id", "stars",
        F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)).alias("prediction"),
    )


def prediction_errors(predicted: DataFrame, split: DataFrame) -> DataFrame:
    """Test error of ``predicted`` next to both baselines: ``(method, rmse)``."""
    rmse = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("stars"), 2))).alias("rmse")
    errors = {
        "prediction": predicted.agg(rmse),
        "mean": mean_baseline_rmse(split).select("rmse"),
        "business mean": business_mean_baseline_rmse(split).select("rmse"),
    }
    named = [df.select(F.lit(name).alias("method"), "rmse") for name, df in errors.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])


def cold_test_rows(split: DataFrame) -> DataFrame:
    """Test ratings whose user or business has no train row: ``(review_id, user_id,
    business_id, cold_user, cold_business)``."""
    # The split is read three times below (train ids twice, test rows); a checkpoint runs the
    # de-duplication of the reviews once.
    shared_dir(split.sparkSession)
    split = split.checkpoint()
    train = split.where(F.col("split") == "train")
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    businesses = train.select("business_id").distinct().withColumn("_b", F.lit(True))
    test = split.where(F.col("split") == "test")
    # A business or user may hold a large share of the ratings.
    by_user = splittable_join(test, users, ["user_id"], "left")
    flagged = splittable_join(by_user, businesses, ["business_id"], "left")
    return flagged.where(F.col("_u").isNull() | F.col("_b").isNull()).select(
        "review_id",
        "user_id",
        "business_id",
        F.col("_u").isNull().alias("cold_user"),
        F.col("_b").isNull().alias("cold_business"),
    )


def ratings_overview(ratings: DataFrame) -> DataFrame:
    """Size and shape of the rating matrix: ``(ratings, users, businesses, density,
    mean_stars, stddev_stars, max_per_user, max_per_business)``.

    Three aggregations (overall, per user, per business) each reduce to one row; they are
    stacked and folded into one row without any join.
    """
    overall = ratings.agg(
        F.count("*").alias("ratings"),
        F.avg("stars").alias("mean_stars"),
        F.stddev_samp("stars").alias("stddev_stars"),
    ).select(
        F.lit("all").alias("kind"), "ratings", "mean_stars", "stddev_stars",
        F.lit(None).cast("bigint").alias("ids"), F.lit(None).cast("bigint").alias("top"),
    )

    def per(column: str, kind: str) -> DataFrame:
        counts = ratings.groupBy(column).count()
        return counts.agg(F.count("*").alias("ids"), F.max("count").alias("top")).select(
            F.lit(kind).alias("kind"), F.lit(None).cast("bigint").alias("ratings"),
            F.lit(None).cast("double").alias("mean_stars"),
            F.lit(None).cast("double").alias("stddev_stars"), "ids", "top",
        )

    stacked = overall.unionByName(per("user_id", "user")).unionByName(
        per("business_id", "business")
    )
    folded = stacked.agg(
        F.max("ratings").alias("ratings"),
        F.max(F.when(F.col("kind") == "user", F.col("ids"))).alias("users"),
        F.max(F.when(F.col("kind") == "business", F.col("ids"))).alias("businesses"),
        F.max("mean_stars").alias("mean_stars"),
        F.max("stddev_stars").alias("stddev_stars"),
        F.max(F.when(F.col("kind") == "user", F.col("top"))).alias("max_per_user"),
        F.max(F.when(F.col("kind") == "business", F.col("top"))).alias("max_per_business"),
    )
    density = F.col("ratings") / (F.col("users").cast("double") * F.col("businesses"))
    return folded.select(
        "ratings", "users", "businesses",
        F.when((F.col("users") > 0) & (F.col("businesses") > 0), density).alias("density"),
        "mean_stars", "stddev_stars", "max_per_user", "max_per_business",
    )

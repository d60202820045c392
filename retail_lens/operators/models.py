"""Models over sales lines: RFM customer segments, return propensity, revenue trend forecast.

Training runs on Spark ML (distributed k-means and logistic regression);
feature preparation is ordinary DataFrame work.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import nan_to_null, revenue


#: Most rows, on average, of a part of the training data.
ROWS_PER_PART = 500_000


def spread_for_training(df: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The rows dealt by key and sorted, so that fitting starts from the same layout however they are stored.

    There is a part for each core, and more where parts would have more than ``rows_per_part`` rows.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_part))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


def rfm_features(lines: DataFrame) -> DataFrame:
    """Per customer: recency (days before the last purchase in the data), frequency, monetary."""
    per_customer = (lines.where(F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.max("order_datetime").alias("last_at"),
                         F.count_distinct("order_id").alias("frequency"),
                         F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("monetary")))
    as_of = lines.agg(F.max("order_datetime")).scalar()
    recency = F.datediff(F.to_date(as_of), F.to_date("last_at"))
    return per_customer.select("user_id", recency.cast("int").alias("recency_days"),
                               F.col("frequency").cast("bigint"), F.col("monetary").cast("double"))


def segment_customers(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments on log-scaled, standardised RFM features.

    Returns ``(user_id, recency_days, frequency, monetary, segment)``;
    segments are renumbered by mean spend, 0 = highest.  Customers without a
    dated purchase have no recency: they are not clustered and get segment ``k``.
    """
    everyone = rfm_features(lines)
    rfm = everyone.where(F.col("recency_days").isNotNull())
    logged = rfm.select("*", F.log1p("recency_days").alias("r"),
                        F.log1p("frequency").alias("f"), F.log1p(F.greatest("monetary", F.lit(0.0))).alias("m"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    logged = spread_for_training(logged, ["user_id"])
    scored = pipe.fit(logged).transform(logged)
    spend = scored.groupBy("cluster").agg(F.avg("monetary").alias("spend"))
    order = spend.select("cluster", (F.row_number().over(Window.orderBy(F.desc("spend"), "cluster")) - 1)
                         .cast("int").alias("segment"))
    return (scored.join(F.broadcast(order), "cluster")
            .select("user_id", "recency_days", "frequency", "monetary", "segment")
            .unionByName(everyone.where(F.col("recency_days").isNull()).withColumn("segment", F.lit(k))))


CATEGORICAL = ["channel", "store_format", "department", "payment_method", "delivery_type", "device_type",
               "promo_code_type"]
NUMERIC = ["unit_price_after_discount_aed", "discount_aed", "quantity", "promo_used", "loyalty_member",
           "stock_out_flag", "basket_size_items", "age"]


def return_features(lines: DataFrame) -> DataFrame:
    """Line attributes known at sale time, NULLs made explicit, plus the label and a split key."""
    cols = [F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    cols += [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in NUMERIC]
    split = (F.abs(F.xxhash64("order_id")) % 5 == 0).alias("is_test")
    return lines.where(F.col("returned").isin(0, 1)).select(
        "order_id", "line_no", *cols, F.col("returned").cast("double").alias("label"), split)


def train_return_model(lines: DataFrame):
    """Logistic regression of ``returned`` on line attributes.

    Orders are split 80/20 by a hash of ``order_id`` (lines of one order stay
    together).  Returns ``(model, test_predictions)``.
    """
    data = spread_for_training(return_features(lines), ["order_id", "line_no"]).persist()
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    train = data.where(~F.col("is_test"))
    rate = train.agg(F.avg("label")).first()[0] or 0.5
    weighted = train.withColumn("weight", F.when(F.col("label") == 1, 0.5 / rate).otherwise(0.5 / max(1 - rate, 1e-9)))
    model = Pipeline(stages=[indexer, encoder, assembler, scaler, lr]).fit(weighted)
    data.unpersist()
    return model, model.transform(return_features(lines).where(F.col("is_test")))


def return_scores(lines: DataFrame) -> DataFrame:
    """Held-out lines with their predicted return score and the model's quality.

    Rows ``(order_id, line_no, returned, score, test_auc)``.  Both classes weigh the same in training,
    so 0.5 separates likelier from less likely returns; ``test_auc`` near 0.5 says that the attributes
    do not tell returns apart.
    """
    _, test = train_return_model(lines)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(test)
    return test.select("order_id", "line_no", F.col("label").cast("int").alias("returned"),
                       vector_to_array("probability")[1].alias("score"), F.lit(float(auc)).alias("test_auc"))


def monthly_forecast(lines: DataFrame, key: str = "department", horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of monthly revenue per ``key`` for the next ``horizon`` months.

    The trend is an ordinary least-squares line of monthly revenue on the
    month number, fitted per key with ``regr_*`` aggregates over the
    (key, month) sums.  Returns ``(key, order_month, forecast, slope, months_used)``.
    """
    m = F.year("order_datetime") * 12 + F.month("order_datetime") - 1
    monthly = (lines.where(F.col("order_datetime").isNotNull() & F.col(key).isNotNull())
               .groupBy(key, m.alias("m")).agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("v")))
    fit = monthly.groupBy(key).agg(F.regr_slope("v", "m").alias("slope"), F.regr_intercept("v", "m").alias("b"),
                                   F.max("m").alias("last"), F.count("*").alias("n"), F.avg("v").alias("mean"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = F.col("last") + F.col("h")
    forecast = F.when(F.col("slope").isNotNull(), F.col("b") + F.col("slope") * future).otherwise(F.col("mean"))
    month_text = F.format_string("%04d-%02d", F.floor(future / 12).cast("int"), (future % 12 + 1).cast("int"))
    return ahead.select(key, month_text.alias("order_month"),
                        F.greatest(forecast, F.lit(0.0)).cast("double").alias("forecast"),
                        F.col("slope").cast("double").alias("slope"), F.col("n").cast("bigint").alias("months_used"))

"""Conversion propensity model for plays."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions.labels import embed_site, has_text
from viewlake.functions.times import utc_date
from viewlake.learning.convergence import MAX_ITERATIONS, require_convergence
from viewlake.sources.scratch import materialize, create_scratch_folder

# Play columns required for scoring. Email is excluded to avoid target leakage: it usually results from a conversion.
INPUT_COLUMNS = (
    "event_key",
    "received_at",
    "percent_viewed",
    "platform",
    "is_mobile",
    "conversion_type",
    "embed_url",
    "organization",
)


def _features() -> dict[str, Column]:
    depth = F.least(F.greatest("percent_viewed", F.lit(0.0)), F.lit(1.0))
    return {
        # Centred and scaled so that regularization aimed at rare categories barely affects the main signal.
        "depth": 4 * (depth - 0.5),
        "depth_unknown": F.col("percent_viewed").isNull(),
        "has_organization": has_text("organization"),
        "is_mobile": F.col("is_mobile"),
        "platform": F.col("platform"),
        "site": embed_site("embed_url"),
        "media_id": F.col("media_id"),
    }


def score_conversions(
    plays: DataFrame, cutoff: date, l2_penalty: float = 5.0, hash_bits: int = 15
) -> DataFrame:
    """Train on plays before ``cutoff`` and predict the conversion probability of plays on or after it.

    The model is a logistic regression on watch depth, device, site and media. Feature hashing keeps
    the model size fixed and handles unseen categories. ``l2_penalty`` shrinks the weights of
    rare sites and media towards zero.
    """
    features = _features()
    examples = plays.filter(F.col("received_at").isNotNull()).select(
        "event_key",
        has_text("conversion_type").alias("converted"),
        (utc_date("received_at") < cutoff).alias("is_past"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    examples = materialize(examples, "examples")
    train = examples.filter("is_past")
    test = examples.filter(~F.col("is_past"))

    train_size, conversions = train.agg(F.count("*"), F.count_if("converted")).first()
    if conversions in (0, train_size):
        return test.select(
            "event_key",
            "converted",
            F.lit((conversions + 1) / (train_size + 2)).alias("probability"),
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**hash_bits
    )
    lr = LogisticRegression(
        regParam=l2_penalty / train_size,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = lr.fit(
        hasher.transform(train).withColumn("label", F.col("converted").cast("double"))
    )
    require_convergence("conversion model", model.summary.totalIterations)
    # Save and reload to drop the training summary, which would be serialized into scoring tasks with the session.
    model_path = f"{create_scratch_folder(plays.sparkSession, 'conversion')}/model"
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(hasher.transform(test))
    return scored.select(
        "event_key", "converted", vector_to_array("probability")[1].alias("probability")
    )

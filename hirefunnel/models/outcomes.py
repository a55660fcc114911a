"""Predictions for jobs and applications, trained and evaluated on a time-based split."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    when,
)

from hirefunnel.functions.funnel import finite_or_null
from hirefunnel.functions.text import is_non_empty, null_to_empty, slug_words, slugify
from hirefunnel.models.linear import classify, regress, token
from hirefunnel.storage.scratch import materialize
from hirefunnel.vocabulary import POSITIVE_STATUSES


def _job_feature_tokens() -> Column:
    attribute_tokens = [
        token("company", slugify("company")),
        token("place", slugify("location")),
        token("remote", "remote"),
    ]
    return concat(slug_words(slugify("role")), array(*attribute_tokens))


def _score_tokens() -> Column:
    """Encode the score as cumulative half-point thresholds, so that similar scores share most of their features."""
    score = finite_or_null("score")
    scaled_score = when(score > 5, score / 2).otherwise(score)
    return array(
        *[
            token(f"score>={half_points / 2}", scaled_score >= half_points / 2)
            for half_points in range(4, 10)
        ]
    )


def _train_test_split(
    df: DataFrame, date_col: str, train_before: date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (labelled rows before ``train_before``) and a test set (all other rows)."""
    is_train = isnotnull("label") & coalesce(
        col(date_col) < lit(train_before), lit(False)
    )
    flagged_df = materialize(df.withColumn("is_example", is_train), "model-input")
    return flagged_df.where("is_example"), flagged_df.where(~col("is_example"))


def predict_response_probabilities(df: DataFrame, train_before: date) -> DataFrame:
    """Predict the probability of a positive response versus a rejection for applications outside the training set.

    Only the presence of a contact is used as a feature, never the contact's name.
    """
    status = col("app_status")
    outreach_tokens = [
        token("source", "source"),
        token("contacted", is_non_empty("linkedin_contact")),
        token("outreach", null_to_empty("linkedin_status")),
    ]
    dataset = df.select(
        "application_id",
        "date_applied",
        when(status.isin(*POSITIVE_STATUSES), 1)
        .when(status == "rejected", 0)
        .alias("label"),
        concat(_job_feature_tokens(), _score_tokens(), array(*outreach_tokens)).alias(
            "tokens"
        ),
    )
    return classify(*_train_test_split(dataset, "date_applied", train_before)).select(
        "application_id", "label", "probability"
    )


def predict_scores(jobs: DataFrame, train_before: date) -> DataFrame:
    """Predict the evaluation score from company, title and location for jobs outside the training set."""
    dataset = jobs.select(
        "id",
        "date_found",
        "score",
        finite_or_null("score").alias("label"),
        _job_feature_tokens().alias("tokens"),
    )
    predictions = regress(*_train_test_split(dataset, "date_found", train_before))
    return predictions.select(
        col("id").alias("job_id"), "score", col("prediction").alias("predicted_score")
    )


def evaluate_score_predictions(
    predictions: DataFrame, jobs: DataFrame, train_before: date
) -> DataFrame:
    """Return one row with the held-out mean absolute error of the model and of a training-mean baseline."""
    training_mean = (
        jobs.where(col("date_found") < lit(train_before))
        .agg(avg(finite_or_null("score")))
        .scalar()
    )
    holdout_df = predictions.where(isnotnull(finite_or_null("score"))).withColumn(
        "training_mean", training_mean
    )
    return holdout_df.agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("score") - col("predicted_score"))).alias("mean_absolute_error"),
        avg(F.abs(col("score") - col("training_mean"))).alias("baseline_error"),
    )

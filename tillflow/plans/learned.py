"""Machine learning plans for forecasting, scoring, segmentation and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import anomaly, forecast, fraud, recommend, segments, value
from tillflow.sources.tables import read_table
from tillflow.workspace import materialize


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per category two weeks ahead and print backtest error metrics."""
    forecast_df = materialize(
        forecast.sales_forecast(read_table(spark, data_dir, "tx_archive"))
    )
    print(forecast.evaluate_forecast(forecast_df))
    return forecast_df.drop("same_weekday")


def predicted_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 90-day spend and print the backtest correlation and totals."""
    predictions_df = value.predicted_customer_value(
        read_table(spark, data_dir, "tx_archive")
    )
    print(value.evaluate_value_predictions(predictions_df))
    return predictions_df


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per transaction, then join fraud labels for evaluation only."""
    scores_df = anomaly.compute_anomaly_scores(
        read_table(spark, data_dir, "tx_archive")
    )
    labels_df = fraud.get_fraud_labels(read_table(spark, data_dir, "fraud_reviews"))
    return scores_df.join(labels_df, "transaction_id", "left")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen products per known user, holding out the last four weeks."""
    train_df, _ = recommend.split_interactions(
        read_table(spark, data_dir, "site_events")
    )
    return recommend.recommend_products(
        train_df, read_table(spark, data_dir, "product_catalog")
    )


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's fraud probability, holding out the last 60 days from training."""
    return fraud.compute_fraud_scores(
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "fraud_reviews"),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.segment_customers(read_table(spark, data_dir, "tx_archive"))

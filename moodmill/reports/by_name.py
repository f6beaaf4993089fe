"""Registry of reports whose only input is a review store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.models.bundle import Bundle
from moodmill.reports import customers, operations, sentiment, sketches, terms, themes
from moodmill.sources.stores import Store, require_store
from moodmill.sources.tables import write_table
from moodmill.store.recovery import rescore_failed_reviews

STORE_REPORTS = {
    report.__name__: report
    for report in (
        sentiment.sentiment_rollup,
        sentiment.sentiment_by_channel,
        sentiment.sentiment_trend,
        sentiment.sentiment_by_metadata,
        sentiment.prediction_drift,
        customers.customer_sentiment_profile,
        customers.latest_customer_reviews,
        customers.negative_streaks,
        customers.complaint_recovery,
        customers.churn_signals,
        terms.distinctive_terms,
        terms.rising_complaint_terms,
        themes.complaint_topics,
        sketches.approx_confidence_quantiles,
        sketches.approx_frequent_phrases,
        operations.enrichment_latency,
        operations.scorer_outages,
    )
}


def report_on_store(spark: SparkSession, report_name: str, store: Store) -> DataFrame:
    """Run the named report on the store's current contents. Raise if the store does not exist."""
    require_store(spark, store)
    return STORE_REPORTS[report_name](store.read(spark))


def report_around_repair(
    spark: SparkSession, report_name: str, store: Store, bundle: Bundle, output_dir: str
) -> DataFrame:
    """Run a report before and after rescoring the store's failed reviews.

    Writes the results to ``output_dir/enriched`` and ``output_dir/repaired`` respectively, and
    returns their union with a ``phase`` column.
    """

    def write_phase(phase: str) -> DataFrame:
        report_df = write_table(
            report_on_store(spark, report_name, store), f"{output_dir}/{phase}"
        )
        return report_df.select(F.lit(phase).alias("phase"), "*")

    before_df = write_phase("enriched")
    rescore_failed_reviews(spark, store, bundle)
    return before_df.union(write_phase("repaired"))

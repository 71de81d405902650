"""End-to-end deployment: train, export, publish, score as a stream and report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.functions.text import Cleaner
from starsift.jobs.export import ResultStore, get_released_results
from starsift.jobs.pages import build_evaluation_page, build_live_page
from starsift.jobs.publish import publish_holdout
from starsift.jobs.score import start_scoring
from starsift.jobs.train import train
from starsift.sources.folders import Folder, NumberedDirectories
from starsift.sources.predictions import predictions_table
from starsift.sources.tables import PARQUET, TableFormat, replace_table
from starsift.streaming.runner import AVAILABLE_NOW


@dataclass(frozen=True)
class Deployment:
    """Storage locations of a deployment's artifacts.

    All deployments release their model and ``results`` to the same store. The topic, feed, predictions
    and pages go in a new numbered ``folder``, so they start empty and are isolated from earlier runs.
    """

    results: ResultStore
    folder: str

    @property
    def predictions_path(self) -> str:
        return f"{self.folder}/streaming_predictions"

    def compare(self) -> DataFrame:
        """Join each streaming prediction to its review id and the training run's ``offline_label``."""
        offline_df = self.results.read("test_predictions").withColumnRenamed(
            "predicted_label", "offline_label"
        )
        online_df = predictions_table(
            self.results.spark, self.predictions_path, self.results.table_format
        ).read()
        return online_df.join(
            offline_df.select("seq_no", "review_id", "offline_label"), "seq_no", "left"
        ).select(
            "review_id",
            "seq_no",
            "score",
            "short_text",
            "predicted_sentiment",
            "offline_label",
        )


def deploy(
    reviews: DataFrame,
    root: str,
    cleaner: Cleaner | None = None,
    table_format: TableFormat = PARQUET,
    **training_options,
) -> Deployment:
    """Train on the reviews, replay the holdout through the scoring stream and write the evaluation and live pages.

    The holdout is published already cleaned and is not cleaned again, avoiding training/serving skew with any cleaner.
    """
    spark = reviews.sparkSession
    deployments = NumberedDirectories(Folder(spark, root), "deployment")
    folder = deployments[deployments.unused()]
    folder.create()
    store_path = f"{root}/store"
    topic_path = f"{folder.path}/topic"

    train(
        reviews,
        store_path,
        cleaner=cleaner,
        table_format=table_format,
        **training_options,
    )
    deployment = Deployment(
        get_released_results(spark, store_path, table_format), folder.path
    )
    publish_holdout(spark, store_path, topic_path, table_format)
    start_scoring(
        spark,
        topic_path,
        store_path,
        deployment.predictions_path,
        f"{folder.path}/feed",
        interval=AVAILABLE_NOW,
        cleaner=cleaner,
        already_cleaned=True,
        table_format=table_format,
    ).awaitTermination()

    pages = {
        "evaluation_page": build_evaluation_page(spark, store_path, table_format),
        "live_page": build_live_page(spark, deployment.predictions_path, table_format),
    }
    for name, page in pages.items():
        replace_table(page, f"{folder.path}/{name}", table_format=table_format)
    folder.mark()
    return deployment

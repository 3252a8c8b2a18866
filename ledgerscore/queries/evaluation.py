"""Queries that evaluate past training runs from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import metrics
from ledgerscore.plans.registry import register_logged_runs
from ledgerscore.runtime import new_scratch_path
from ledgerscore.sources.tables import read_tables


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per run."""
    return metrics.classification_metrics(
        _read_labelled_predictions(spark, data_dir), ["run_id"]
    )


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per run."""
    return metrics.roc_auc(_read_labelled_predictions(spark, data_dir), ["run_id"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC per run to within 0.005, without sorting predictions."""
    return metrics.estimate_roc_auc(
        _read_labelled_predictions(spark, data_dir), ["run_id"]
    )


def run_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and Kolmogorov-Smirnov statistic per run, for scorecard validation."""
    return metrics.separation(_read_labelled_predictions(spark, data_dir), ["run_id"])


def run_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing predicted and observed risk per run and risk band."""
    return metrics.band_calibration(
        _read_labelled_predictions(spark, data_dir), ["run_id"]
    )


def score_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-risk customers accepted and low-risk customers rejected per run and candidate score cutoff."""
    return metrics.score_cutoffs(
        _read_labelled_predictions(spark, data_dir), ["run_id"]
    )


def register_accepted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all runs, register those above the ROC-AUC threshold as model versions, and flag the best."""
    runs, predictions, labels = read_tables(
        spark, data_dir, "training_runs", "run_predictions", "risk_labels"
    )
    return register_logged_runs(
        runs, predictions, labels, new_scratch_path(spark, "registry")
    ).read("run_report")


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled_predictions(
        *read_tables(spark, data_dir, "run_predictions", "risk_labels")
    )

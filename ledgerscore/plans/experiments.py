"""Experiments that fit models for analysis without persisting them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.risk import predicted_class
from ledgerscore.models.encoder import DEFAULT_FEATURE_CONFIG, FeatureConfig
from ledgerscore.models.logistic import INTERCEPT, PENALTIES, LogisticCandidate
from ledgerscore.models.selection import Candidate, fit_classifiers, fit_model
from ledgerscore.operators.metrics import roc_auc
from ledgerscore.operators.splitting import TEST, TRAIN, stratified_split
from ledgerscore.runtime import map_concurrently, materialize, create_small_df
from ledgerscore.schema import LABEL

# These features leak the target: they nearly determine the RFM values from which the label is derived.
LEAKAGE_FEATURES = ("txn_day", "txn_month", "txn_year", "txn_count", "total_amount")


def fit_logistic_weights(labelled: DataFrame, c_value: float = 1.0) -> DataFrame:
    """Fit a logistic regression for each penalty and return its weights and objective value.

    The result is empty unless both classes are present.
    """
    schema = "penalty string, feature string, weight double, objective double, n_customers bigint"
    encoder = DEFAULT_FEATURE_CONFIG.fit(labelled)
    # Interpreting the weights requires tighter convergence than ranking customers does.
    candidates = [
        LogisticCandidate(penalty, c_value, tolerance=1e-6, max_iterations=300)
        for penalty in PENALTIES
    ]
    models = fit_classifiers(labelled, encoder, candidates, max_fit_rows=None)
    objectives = [
        candidate.objective(model) for candidate, model in zip(candidates, models)
    ]
    class_check = F.min(LABEL) < F.max(LABEL)
    has_both_classes, n_customers, *losses = (
        encoder.transform(labelled).agg(class_check, F.count("*"), *objectives).first()
    )
    rows = [
        (candidate.penalty, feature, weight, loss, n_customers)
        for candidate, model, loss in zip(candidates, models, losses)
        for feature, weight in {**model.weights, INTERCEPT: model.intercept}.items()
    ]
    return create_small_df(
        labelled.sparkSession, rows if has_both_classes else [], schema
    )


def compute_holdout_predictions(
    labelled: DataFrame, candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Fit candidates on the training set and return ``<name>_probability`` and ``<name>_class`` for all customers."""
    customers = materialize(stratified_split(labelled))
    train_df = customers.filter(F.col("subset") == TRAIN)
    encoder = DEFAULT_FEATURE_CONFIG.fit(train_df)
    output_cols = []
    for name, classifier in zip(
        candidates, fit_classifiers(train_df, encoder, list(candidates.values()))
    ):
        probability = classifier.probability()
        output_cols += [
            probability.alias(f"{name}_probability"),
            predicted_class(probability).alias(f"{name}_class"),
        ]
    return encoder.transform(customers).select(
        "customer_id", LABEL, "subset", *output_cols
    )


def compare_recipes(
    labelled: DataFrame,
    feature_configs: Mapping[str, FeatureConfig],
    candidate: Candidate,
) -> DataFrame:
    """Compare one candidate model's train and test ROC-AUC across named feature configurations."""
    spark = labelled.sparkSession
    customers = materialize(stratified_split(labelled))
    train_df = customers.filter(F.col("subset") == TRAIN)

    def fit_and_predict(name: str) -> DataFrame:
        scored = fit_model(train_df, candidate, feature_configs[name]).predict(
            customers
        )
        return scored.selectExpr(
            "subset", LABEL, "risk_probability AS probability"
        ).withColumn("recipe", F.lit(name))

    predictions = reduce(
        DataFrame.unionByName, map_concurrently(spark, fit_and_predict, feature_configs)
    )
    aucs = {
        (row.recipe, row.subset): row.roc_auc
        for row in roc_auc(predictions, ["recipe", "subset"]).collect()
    }
    n_customers = customers.count()
    rows = [
        (
            name,
            len(config.features),
            n_customers,
            aucs.get((name, TRAIN)),
            aucs.get((name, TEST)),
        )
        for name, config in feature_configs.items()
    ]
    schema = "recipe string, n_features int, n_customers bigint, train_auc double, test_auc double"
    return create_small_df(spark, rows, schema)

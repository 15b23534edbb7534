"""Jobs that explain risk scores: SHAP values, attribution reports and response curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.models.linear import Logistic, input_contributions
from staycourse.models.risk_model import RiskModel
from staycourse.models.training_set import TrainingSet
from staycourse.operators import attribution, checks, response
from staycourse.plans.inputs import (
    holdout_students,
    locked_forest,
    read_training_students,
)
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table


def tree_shap_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact SHAP values of the locked forest's dropout probability per holdout student.

    Writes ``shap_values``, then raises ``IntegrityError`` unless the values are finite and pass
    the additivity check against the predicted probabilities.
    """
    output = OutputFolder.for_job(spark, "tree_shap_values", output_dir)
    forest = locked_forest(spark, data_dir)
    records = holdout_students(spark, data_dir)
    shap_values = output.write_table(
        "shap_values", forest.explain(records).drop("feature_value")
    )
    additivity_results = checks.check_additivity(
        shap_values, forest.score(records), len(forest.features)
    )
    _, failed_count = checks.count_check_results(additivity_results)
    if failed_count:
        raise checks.IntegrityError(
            f"the SHAP values of {failed_count} records do not add up"
        )
    return shap_values


def linear_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the logistic model's dropout score per holdout student."""
    model = RiskModel.fit(
        Logistic(), TrainingSet(read_training_students(spark, data_dir))
    )
    return input_contributions(model, holdout_students(spark, data_dir))


def shap_encoded_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank encoded features by mean absolute logged SHAP value, with the direction of effect."""
    return attribution.encoded_importance(read_table(spark, data_dir, "attributions"))


def shap_grouped_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the original columns by the total SHAP importance of their encoded features."""
    return attribution.grouped_importance(shap_encoded_importance(spark, data_dir))


def shap_local_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the highest-risk true positive, false positive and false negative by feature."""
    return attribution.explain_riskiest_cases(
        *_read_attributions_and_scores(spark, data_dir)
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 feature contributions for each alert, for counsellors to review."""
    return attribution.explain_alerts(*_read_attributions_and_scores(spark, data_dir))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the locked forest's mean dropout risk as progress or approval rate is varied."""
    records = holdout_students(spark, data_dir)
    response_fn = locked_forest(spark, data_dir).responses
    return response.average_curves(
        records, response_fn, response.build_feature_grids(records)
    )


def ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout ICE curves over progress and approval rate for 60 random holdout students."""
    records = holdout_students(spark, data_dir)
    response_fn = locked_forest(spark, data_dir).responses
    return response.individual_curves(
        records, response_fn, response.build_feature_grids(records)
    )


def _read_attributions_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "attributions"), read_table(
        spark, data_dir, "risk_scores"
    )

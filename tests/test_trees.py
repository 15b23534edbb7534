import numpy as np
import pytest
from pyspark.sql import functions as F
from staycourse.models.boosting import BoostingLearner
from staycourse.models.risk_model import RiskModel
from staycourse.models.training_set import TrainingSet
from staycourse.operators.encoding import TrainingCounts
from staycourse.plans.common_sql import TRAIN
from staycourse.plans.inputs import read_training_students
from staycourse.schema import PROBABILITY_COLUMNS, ColumnRoles
from tests.brute_force import softmax
from tests.helpers import assert_same_rows, load


def probabilities(scores_df) -> np.ndarray:
    return (
        scores_df.toPandas()
        .sort_values("record_id")[list(PROBABILITY_COLUMNS)]
        .to_numpy()
    )


def get_candidate_splits(training):
    """Return the training labels and a right-child record mask for each candidate split."""
    encoded = training.encoder.encode(
        training.records, ["record_id", "label"]
    ).toPandas()
    encoded = encoded.sort_values("record_id")
    inputs = np.stack(encoded["inputs"])
    split_masks = []
    for feature in training.encoder.features:
        values = inputs[:, feature.input_no]
        if feature.level is None:
            split_masks += [values > threshold for threshold in np.unique(values)]
        else:
            split_masks.append(values == feature.level)
    return encoded["label"].to_numpy(), np.array(split_masks)


def make_single_feature_training_set(spark, num_records, grade_expr, outcome_expr):
    records_df = spark.range(num_records).selectExpr(
        "id AS record_id", f"{grade_expr} AS sem1_grade", f"{outcome_expr} AS outcome"
    )
    return TrainingSet(
        records_df, TrainingCounts(records_df, ColumnRoles(numeric=("sem1_grade",)))
    )


def greedy_leaves(split_masks, node_mask, depth, cost_fn):
    """Return leaf masks from an exact greedy split search; ``cost_fn`` is infinite for undersized nodes."""
    best_mask = min(
        split_masks,
        key=lambda right: cost_fn(node_mask & right) + cost_fn(node_mask & ~right),
    )
    if (
        depth == 0
        or cost_fn(node_mask & best_mask) + cost_fn(node_mask & ~best_mask)
        > cost_fn(node_mask) - 1e-9
    ):
        return [node_mask]
    subtrees = (
        greedy_leaves(split_masks, node_mask & side, depth - 1, cost_fn)
        for side in (best_mask, ~best_mask)
    )
    return [leaf_mask for subtree in subtrees for leaf_mask in subtree]


def test_boosting_rounds_match_best_first_trees_on_current_gradients(training):
    labels, split_masks = get_candidate_splits(training)
    weights = training.class_weights[labels]
    logits = np.zeros((len(labels), 3))

    def find_best_split(leaf_mask, gradients):
        parent_sums = leaf_mask @ gradients
        right_sums = (split_masks & leaf_mask) @ gradients
        split_scores = sum(
            sums[:, 0] ** 2 / (sums[:, 1] + 1)
            for sums in (right_sums, parent_sums - right_sums)
        )
        split_scores[np.minimum(right_sums, parent_sums - right_sums)[:, 1] < 3] = 0
        return (
            split_scores.max() - parent_sums[0] ** 2 / (parent_sums[1] + 1),
            leaf_mask,
            split_masks[split_scores.argmax()],
        )

    for _ in range(3):
        for outcome, p in enumerate(softmax(logits).T):
            gradients = (weights * [p - (labels == outcome), p * (1 - p)]).T
            leaves = [find_best_split(np.ones(len(labels), bool), gradients)]
            while len(leaves) < 31 and leaves[-1][0] > 0:
                _, leaf_mask, right_mask = leaves.pop()
                leaves += [
                    find_best_split(leaf_mask & side, gradients)
                    for side in (right_mask, ~right_mask)
                ]
                leaves.sort(key=lambda entry: entry[0])
            for _, leaf_mask, _ in leaves:
                gradient_sum, hessian_sum = leaf_mask @ gradients
                logits[leaf_mask, outcome] -= 0.05 * gradient_sum / (hessian_sum + 1)
    model = RiskModel.fit(
        BoostingLearner(max_rounds=3, max_bins=len(labels), check_share=0), training
    )
    assert np.allclose(
        probabilities(model.score(training.records)), softmax(logits), atol=1e-6
    )


def test_boosting_standalone_fit_matches_batched_fit(training, holdout, output):
    learner = BoostingLearner(max_rounds=24, max_leaves=7)
    standalone_model = RiskModel.fit(learner, training)
    other_fit_spec = BoostingLearner(max_rounds=8, learning_rate=0.1), [
        "numeric__approval_rate"
    ]
    _, batched_model = RiskModel.fit_all(
        TrainingSet(training.records), [other_fit_spec, (learner, None)]
    )
    assert_same_rows(
        batched_model.save(output).score(holdout), standalone_model.score(holdout)
    )
    node_counts = (
        output.read_table("trees").select(F.size("input")).toPandas().squeeze()
    )
    assert len(node_counts) == 24 * 3 and node_counts.max() == 2 * 7 - 1

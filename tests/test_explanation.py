import numpy as np
import pytest

from staycourse.models import ensembles
from staycourse.models.boosting import BoostingLearner
from staycourse.models.locked import load_locked_forest
from staycourse.models.risk_model import RiskModel
from staycourse.operators import checks, response, response
from staycourse.plans.common_sql import HOLDOUT
from staycourse.plans.explanation import (
    ice_curves,
    partial_dependence,
    tree_shap_values,
)
from staycourse.plans.scoring import score_locked_model
from staycourse.schema import LeakageError
from staycourse.sources.tables import read_table
from tests.brute_force import (
    get_split_feature,
    shapley_by_coalitions,
    tree_expected_value,
)
from tests.helpers import (
    SMALL_DATA_DIR,
    query_duckdb,
    assert_same_rows,
    load,
    make_data_dir,
)

SINGLE_LEAF = {"cover": 4.0, "p_dropout": 0.5, "p_enrolled": 0.25, "p_graduate": 0.25}


def make_random_tree(rng, max_depth):
    """Build a random tree over a few features, so deep paths split on the same feature repeatedly."""
    splits = [
        {"feature": "debtor", "code": 1},
        {"feature": "debtor", "code": 0},
        *[
            {"feature": "sem1_grade", "threshold": threshold}
            for threshold in (0.0, 11.0, 12.5, 14.0)
        ],
        *[
            {"feature": "approval_rate", "threshold": threshold}
            for threshold in (0.0, 0.5, 0.9)
        ],
        *[
            {"feature": "sem1_enrolled", "threshold": threshold}
            for threshold in (5.0, 6.0)
        ],
    ]
    nodes = []

    def build_subtree(remaining_depth):
        node_id, node = len(nodes), {}
        nodes.append(node)
        if remaining_depth == 0 or (node_id and rng.random() < 0.2):
            node.update(
                zip(SINGLE_LEAF, [rng.uniform(1, 50), *rng.dirichlet([1, 1, 1])])
            )
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node.update(rng.choice(splits), left_child=left, right_child=right)
            node["null_left"] = bool(rng.integers(2))
            node["cover"] = nodes[left]["cover"] + nodes[right]["cover"]
        return node_id

    build_subtree(max_depth)
    return nodes


def test_tree_shap_matches_brute_force_shapley_values(spark, tmp_path, awkward):
    rng = np.random.default_rng(1)
    smallest_tree = min(load("forest_trees")["nodes"].to_pylist(), key=len)
    trees = [
        smallest_tree,
        [SINGLE_LEAF],
        make_random_tree(rng, 1),
        make_random_tree(rng, 8),
    ]
    data_dir = make_data_dir(
        tmp_path,
        forest_trees=[
            {"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)
        ],
        holdout_students=load("holdout_students", awkward)[:25],
    )
    trees = load("forest_trees", data_dir)["nodes"].to_pylist()
    features = {
        get_split_feature(node) for nodes in trees for node in nodes if node["feature"]
    }

    actual = (
        tree_shap_values(spark, data_dir)
        .toPandas()
        .set_index(["record_id", "encoded_feature"])
    )
    for record in query_duckdb(f"FROM {HOLDOUT}", data_dir).to_pylist():
        shap_by_tree = [shapley_by_coalitions(nodes, record) for nodes in trees]
        expected = {
            name: np.mean([values.get(name, 0) for values in shap_by_tree])
            for name in features
        }
        record_shap = actual["shap_value"][record["record_id"]]
        assert record_shap.to_dict() == pytest.approx(expected, abs=1e-12)
    assert np.allclose(
        actual["expected_value"],
        np.mean([tree_expected_value(t, {}, ()) for t in trees]),
    )


def test_forest_too_large_to_broadcast_matches_broadcast_results(
    spark, holdout, monkeypatch
):
    monkeypatch.setattr(ensembles, "RECORDS_PER_TASK", 100)
    trees_df = read_table(spark, SMALL_DATA_DIR, "forest_trees")
    broadcast_model = load_locked_forest(trees_df)
    join_model = load_locked_forest(trees_df, broadcast_nodes=2000)
    assert isinstance(join_model.predictor.trees, ensembles.TreeTable)
    assert_same_rows(join_model.score(holdout), broadcast_model.score(holdout))
    assert_same_rows(join_model.explain(holdout), broadcast_model.explain(holdout))


def test_ice_curves_vary_one_feature_for_sixty_records(spark, awkward):
    curves = ice_curves(spark, awkward).toPandas()
    assert len(curves) == 2 * 60 * 25
    ids_by_curve = curves.groupby("curve_no")["record_id"].agg(["min", "nunique"])
    assert ids_by_curve["min"].is_monotonic_increasing and set(
        ids_by_curve["nunique"]
    ) == {1}

    records = {
        row["record_id"]: row
        for row in query_duckdb(f"FROM {HOLDOUT}", awkward).to_pylist()
    }
    trees = load("forest_trees")["nodes"].to_pylist()
    for point in curves.itertuples():
        variant = records[point.record_id] | {point.feature: point.feature_value}
        assert point.p_dropout == pytest.approx(
            np.mean([tree_expected_value(t, variant) for t in trees])
        )


def test_small_tree_responses_match_scoring_each_grid_variant(training, holdout):
    model = RiskModel.fit(BoostingLearner(max_rounds=5), training)
    grids = response.build_feature_grids(holdout)
    expected_df = model.score(
        response.build_grid_variants(holdout, grids),
        ["record_id", *response.GRID_POINT_COLUMNS],
    )
    assert_same_rows(model.responses(holdout, grids), expected_df)


def test_feature_without_values_has_no_curve(spark, tmp_path):
    ungraded_students = load("holdout_students")[:7].to_pandas().assign(sem1_grade=None)
    data_dir = make_data_dir(tmp_path / "one", holdout_students=ungraded_students)
    assert set(partial_dependence(spark, data_dir).toPandas()["feature"]) == {
        "approval_rate"
    }
    assert ice_curves(spark, data_dir).count() == 7 * 25
    assert partial_dependence(
        spark, make_data_dir(tmp_path / "none", holdout_students=[])
    ).isEmpty()


def test_forest_using_sensitive_column_raises_leakage_error(spark, tmp_path):
    root = {
        "feature": "gender",
        "code": 1,
        "null_left": True,
        "left_child": 1,
        "right_child": 2,
    }
    forest = [
        {"tree_id": 0, "nodes": [root | {"cover": 8.0}, SINGLE_LEAF, SINGLE_LEAF]}
    ]
    with pytest.raises(LeakageError, match="gender"):
        score_locked_model(spark, make_data_dir(tmp_path, forest_trees=forest))

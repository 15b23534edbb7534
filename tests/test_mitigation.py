from staycourse.cluster import materialize
from staycourse.models import mitigation


def test_only_reported_scores_are_materialized_at_row_level(
    training, holdout, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(result_df := materialize(df))
        return result_df

    monkeypatch.setattr(mitigation, "materialize", spy_materialize)
    scores_df = mitigation.mitigation_scores(training.records, holdout)
    assert (
        sum(df.count() for df in materialized_dfs if "p_dropout" in df.columns)
        == scores_df.count()
    )

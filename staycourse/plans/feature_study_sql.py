"""DuckDB reference query for the exact mutual information feature ranking."""

from staycourse.plans.preparation_sql import ENCODING_CTES

MUTUAL_INFORMATION_DISCRETE = f"""
{ENCODING_CTES},
contingency AS (
    SELECT encoded_feature, z, count(*) AS n,
        sum(n) OVER (PARTITION BY encoded_feature) AS everyone,
        sum(n) OVER (PARTITION BY encoded_feature, z) / everyone AS p_value,
        sum(n) OVER (PARTITION BY encoded_feature, outcome) / everyone AS p_outcome,
        n / everyone AS p_both
    FROM matrix WHERE dataset = 'train' AND encoded_feature LIKE 'categorical%'
    GROUP BY encoded_feature, z, outcome
)
SELECT encoded_feature, sum(n * z)::BIGINT AS ones,
    greatest(sum(p_both * ln(p_both / (p_value * p_outcome))), 0) AS mutual_information,
    (row_number() OVER (ORDER BY round(mutual_information, 12) DESC, encoded_feature))::INT
        AS feature_rank
FROM contingency GROUP BY encoded_feature
"""

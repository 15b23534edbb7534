import numpy as np
import pytest
from staycourse.operators.encoding import CategoryCoding, Encoder, NumericScaling
from staycourse.operators.matrices import matrix_from_arrow


def test_arrow_batch_encoding_matches_spark_encoding(spark):
    # Synthetic rows covering nulls, unseen categories and non-finite values.
    rows = [
        (7, 1, 0.1, 3),
        (None, None, None, None),
        (3, 2, np.nan, -5),
        (99, 0, np.inf, 0),
    ]
    df = spark.createDataFrame(rows, "a int, b int, c double, d int")
    encoder = Encoder(
        [
            CategoryCoding("a", 7, [3, 7], ["a_3", "a_7"]),
            CategoryCoding("b", 0, [], []),
        ],
        [NumericScaling("c", 0.3, 0.7), NumericScaling("d", 1.5, 3.0)],
    )
    expected = matrix_from_arrow(encoder.encode(df, []).toArrow()["inputs"])
    (batch,) = df.toArrow().combine_chunks().to_batches()
    assert np.array_equal(encoder.matrix(batch), expected, equal_nan=True)

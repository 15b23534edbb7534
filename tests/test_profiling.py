from staycourse.operators.frames import create_literal_df
from staycourse.operators.profiling import _count_duplicates
from tests.helpers import size_checks_failing


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    # Hashing skips nulls, so the first two rows get the same hash.
    rows = [
        (1, None, 0.0),
        (None, 1, 0.0),
        (2, 2, 0.0),
        (2, 2, -0.0),
        *[(None, None, None)] * 3,
    ]
    df = create_literal_df(spark, rows, "a int, b int, c double")
    assert _count_duplicates(df) == 3 and _count_duplicates(df.limit(0)) == 0
    with size_checks_failing(spark):
        assert _count_duplicates(df) == 3

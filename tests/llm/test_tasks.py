import numpy as np
import pyarrow as pa

from staycourse.llm.tasks import (
    BATCH_BYTES,
    BATCH_SETTING,
    prepare_text_tasks,
    make_text_udf,
)


def test_text_udf_receives_untruncated_texts_in_bounded_batches(spark):
    def get_batch_bytes(texts):
        return pa.array(np.full(len(texts), texts.nbytes))

    session, text_bytes = spark.newSession(), 2**20
    docs_df = session.range(0, 30, 1, 1).selectExpr(
        f"repeat(string(id % 10), {text_bytes}) AS text"
    )
    batch_sizes = docs_df.select(
        make_text_udf(session, get_batch_bytes, "bigint", 2**30)("text")
    ).collect()
    assert len(batch_sizes) == 30
    assert all(
        text_bytes <= size <= BATCH_BYTES + 2 * text_bytes for (size,) in batch_sizes
    )


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    prepare_text_tasks(session)
    assert session.conf.get(BATCH_SETTING) == "32m"

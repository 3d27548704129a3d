import numpy as np
import pyarrow.compute as pc

from rollbook.llm.ragged import to_struct_array
from rollbook.llm.tasks import SMALL_BATCH_BYTES, use_small_batches, with_text_results
from tests.builders import collect_sorted

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_small_batches_limit_arrow_batch_size_without_truncating_text(own_session):
    session = own_session({})
    max_text_bytes = 3 * SMALL_BATCH_BYTES
    docs = session.range(1_000, numPartitions=1).selectExpr(
        "id", f"repeat('a', IF(id = 0, {max_text_bytes}, 10000)) AS text"
    )

    def measure_batch(texts):
        lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        return to_struct_array(own=lengths, together=np.full(len(texts), lengths.sum()))

    use_small_batches(session)
    sizes_df = with_text_results(
        docs, measure_batch, "own BIGINT, together BIGINT", slice_bytes=1 << 30
    )
    first_row, *other_rows = collect_sorted(sizes_df, "id", "own", "together")

    assert first_row == (0, max_text_bytes, max_text_bytes)
    assert [text_bytes for _, text_bytes, _ in other_rows] == [10_000] * 999
    assert (
        max(batch_bytes for _, _, batch_bytes in other_rows)
        <= SMALL_BATCH_BYTES + 10_000
    )


def test_preserves_explicitly_configured_batch_size(own_session):
    session = own_session({MAX_BATCH_BYTES_KEY: "16m"})
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "16m"

import pyarrow as pa
from pyspark.sql.functions import rpad

from keeplake.llm.corpus import limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    texts_df = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .select(rpad("id", 100_000, "x").alias("text"))
    )

    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    batch_sizes = (
        limit_arrow_batch_size(texts_df)
        .mapInArrow(get_batch_sizes, "rows long, bytes long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_sizes) == 200
    assert max(batch.bytes for batch in batch_sizes) < 5 << 20


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "12345678")
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "12345678"

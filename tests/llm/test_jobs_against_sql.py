import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keeplake.llm import jobs
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.support import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = (
    jobs.near_duplicate_documents,
    jobs.repeated_passage_removal,
    jobs.near_duplicate_embeddings,
)


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    """Write synthetic chains of overlapping texts and similar vectors, plus edge cases."""
    data_dir = tmp_path_factory.mktemp("corpus")
    words = generate_words("chain", 400)
    texts = [
        " ".join(words[n * n : n * n + 70]) for n in range(19)
    ] + EDGE_CASE_TEXTS * 2
    vectors = [[np.cos(n * n / 50), np.sin(n * n / 50)] for n in range(16)]
    vectors += [
        None,
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 0.0],
        [2.0, 0.0],
    ] * 2
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": vectors,
            "label": [None if n in (1, 2) else 7 for n in range(len(vectors))],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["shop", "awkward_corpus"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_reference_sql(job(spark, data_dir), job, data_dir)

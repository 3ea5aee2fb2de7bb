"""Test that multi-stage operators return the same results when tasks fail and are retried."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from staycast.llm.jaccard_join import jaccard_join
from staycast.llm.queries import pack_texts
from tests.llm.test_jaccard_join import make_chained_near_duplicates


@pytest.mark.parametrize(
    "operator",
    [lambda docs: jaccard_join(docs).representatives(), pack_texts],
    ids=["jaccard_join", "packing"],
)
def test_results_are_unchanged_when_input_tasks_are_retried(documents, operator):
    def fail_first_attempt(batches):
        arrow_table = pa.Table.from_batches(batches)
        yield from arrow_table.slice(0, len(arrow_table) // 2).to_batches()
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        yield from arrow_table.slice(len(arrow_table) // 2).to_batches()

    docs = documents(
        [text for seed in range(20) for text in make_chained_near_duplicates(8, seed)]
    )
    docs = docs.selectExpr("*", "string(doc_id % 7) AS source").repartition(4, "doc_id")
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert sorted(operator(flaky_docs).collect()) == sorted(operator(docs).collect())

"""How many texts the encoder handles at a time. The texts are made up."""

import os
from types import SimpleNamespace

import pyarrow as pa

from lendwatch.llm.pieces import MODEL_FILE, encode_documents


def test_large_batches_are_encoded_a_few_texts_at_a_time(spark):
    # Stands in for a table, to run the encoder on one batch without a worker.
    context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    docs = SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=context), select=lambda *columns: SimpleNamespace(mapInArrow=lambda run, schema: run))
    run = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = [None if i % 7 == 0 else f"text {i}" for i in range(1000)]
    batches = list(run(iter([pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], ["doc_id", "text"])])))
    assert max(b.num_rows for b in batches) <= 250
    assert pa.Table.from_batches(batches)["doc_id"].to_pylist() == list(range(1000))

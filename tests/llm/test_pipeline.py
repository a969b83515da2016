import importlib.util
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from stacks.llm import queries
from . import brute


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_each_stage_acts_on_what_it_gets(spark, data_root, pipeline):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(10 ** 6, None, None, None, None), (10 ** 6 + 1, "12 34", None, None, 5)], docs.schema))
    for name, stage in pipeline.STAGES[:4]:
        before = {r.doc_id: r.text for r in docs.collect()}
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        after = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns and after
        if name == "language":
            assert before.keys() - after.keys() == {10 ** 6, 10 ** 6 + 1}
        if name == "near duplicates":
            groups = brute.near_duplicates(sorted(before.items()))
            assert set(after) == {doc for doc, (_, first) in groups.items() if doc == first}
        if name == "personal data":
            assert not any(sum(brute.personal_data(t)[0]) for t in after.values())
            assert all(after[i] == t for i, t in before.items() if not any(c.isdigit() for c in t))
    packed = pipeline.STAGES[4][1](spark, docs, folder)
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and max(r[1] for r in sizes) <= 2048


def test_sequences_hold_the_token_ids(spark, pipeline):
    """Repeated documents keep their own ids, which read as their texts again."""
    texts = ["one text", "another, longer text", "one text"]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (1, texts[2])], "doc_id long, text string")
    rows = pipeline.STAGES[4][1](spark, docs, "").orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    assert sorted(tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in rows) == sorted(texts)


def test_empty_corpus(spark, data_root, pipeline):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, data_root).count() == 0

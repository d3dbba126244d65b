"""The stages of the corpus pipeline, one after the other, on made-up documents and on none."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_clean_documents_once(spark, empty):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices("aeioklmnrst", k=5)) for _ in range(40))
    clean = [(i, text(), "en", f"s{i % 2}", None) for i in range(30)]
    odd = [(90, None, None, None, None), (91, "1 2 3", "en", "s0", 5), (92, "!!! " * 50, "en", "s0", 1), (93, clean[0][1], "en", "s1", None)]
    docs = spark.createDataFrame([] if empty else clean + odd, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "near duplicates":
            assert sorted(r["doc_id"] for r in docs.collect()) == ([] if empty else list(range(30)))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}

"""All stages from raw documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from castlytics.llm import packing

WORDS = [a + b for a in ("ba", "do", "ke", "li", "mu", "no", "ri", "su", "ta", "ve") for b in
         ("n", "rt", "st", "la", "mi", "ro", "ck", "ne", "sh", "th")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_every_stage_takes_effect(spark, tmp_path):
    # Invented insults stand for toxic words.
    rude = ["grumbik", "snorvel", "blatfink", "crudwomp"]
    texts = [prose(k, 60) + (f" {rude[k % 4]} {rude[(k + 1) % 4]}" if k % 5 == 0 else "") for k in range(300)]
    item, passage, own = prose(1_000, 40), prose(1_001, 60), prose(1_002, 30)
    texts += [f"{prose(1_003, 30)}\n{passage}", f"{own}\n{passage}",    # 301 repeats a passage
              prose(1_004, 80), prose(1_004, 80).upper(),              # 303 is a near copy
              f"{prose(1_005, 20)} {item} {prose(1_006, 20)}"]         # 304 holds a benchmark item
    tables = {
        "documents": ([(k, t, "en", "web", len(t)) for k, t in enumerate(texts)],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(k % 5 == 0)) for k in range(250)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    packed = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(packed) == {k for k in range(300) if k % 5} | {300, 301, 302}
    tokens = packing.DocumentTokens(*packing.read_vocabulary())
    assert packed[301].length == len(tokens.encode(own)) // 4 + 1

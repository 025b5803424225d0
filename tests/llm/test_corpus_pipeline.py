import random

import corpus_pipeline
from milkrun.llm.byte_bpe import decode
from milkrun.llm.tokenizer_files import tokenizer_file
from milkrun.session import scratch_folder


def test_the_last_stage_returns_the_ids_of_every_document(spark):
    texts = ["The river runs under the bridge.", "Été 漢字 🙂", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert dict(tokens.dtypes) == {"doc_id": "bigint", "ids": "array<int>"}
    back = tokens.select("doc_id", decode("ids", tokenizer_file("byte_bpe_50k.tiktoken")).alias("text")).collect()
    assert {r.doc_id: bytes(r.text).decode() for r in back} == {i: t or "" for i, t in enumerate(texts)}


def write_tables(spark, texts):
    """Made-up documents with columns whose names clash with those the stages use, and one benchmark item."""
    folder = scratch_folder(spark, "documents")
    rows = [(i, t, "en", "site", len(t or ""), "clash") for i, t in texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one".split()
ITEM = "Which river runs under the old stone bridge near the market square of the northern town?"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 12 == 11 else "") for i in range(n)).capitalize()


def test_all_stages_over_odd_documents(spark):
    good = {i: prose(i, 120) for i in range(12)}
    texts = [*good.items(), (3, good[3]), (20, good[4]), (21, good[5] + " by"), (22, None), (23, ""), (24, good[6] + " " + ITEM), (None, prose(50, 120)),
             (25, prose(51, 60_000)), (26, "Write to kim@example.com now. " + prose(52, 120)), (27, "word " * 200)]
    rows = corpus_pipeline.run(spark, write_tables(spark, texts)).select("doc_id", decode("ids", tokenizer_file("byte_bpe_50k.tiktoken")).alias("text")).collect()
    kept = {r.doc_id: bytes(r.text).decode() for r in rows}
    assert len(rows) == len(kept) and kept.keys() == {*good, None, 25, 26}
    assert all(kept[i] == t for i, t in good.items()) and kept[25] == prose(51, 60_000)
    assert kept[26] == "Write to <email> now. " + prose(52, 120)


def test_empty_table(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [])).collect() == []

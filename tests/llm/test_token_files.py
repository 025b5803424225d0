import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, normalizers

from milkrun.llm import token_files as tf
from milkrun.llm.tokenizer_files import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def test_perfect_hash_numbers_every_key_once():
    for keys in (np.arange(5000) * 7 - 900, np.array([-2**63, 2**63 - 1, 0]), np.array([], np.int64)):
        assert sorted(tf.PerfectHash.build(keys).number(keys)) == list(range(len(keys)))


def test_round_trip_of_odd_rows(spark, tmp_path):
    texts = ["one two", "", None, "same row", "same row", "x" * 3000, "<|endoftext|> é漢\n\n end ", "other"]
    ids = [5, 3, 9, 4, 4, None, -7, 4]
    df = spark.createDataFrame(list(zip(ids, texts, [1] * 8)), "doc_id long, text string, start int")
    out = str(tmp_path / "files")
    tf.write_token_files(df, out, PATH, block_ids=6)
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    want = {}
    for i, t in zip(ids, texts):
        want.setdefault(i, []).append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    got = sorted(((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in tf.read_token_files(spark, out).collect()),
                 key=lambda r: r[1])
    assert [r[0] for r in got] == [None, -7, 3, 4, 4, 4, 5, 9]
    assert [r[1] for r in got] == np.cumsum([0] + [len(r[2]) for r in got])[:-1].tolist()
    for i, lists in want.items():
        assert sorted(r[2] for r in got if r[0] == i) == sorted(lists)
    found = tf.look_up(spark, out, [4, 9, 1000]).collect()
    assert sorted((r.doc_id, r.ids) for r in found) == sorted((i, x) for i in (4, 9) for x in want[i])
    empty = str(tmp_path / "none")
    tf.write_token_files(df.limit(0), empty, PATH)
    assert tf.read_token_files(spark, empty).count() == 0


def test_ids_are_read_without_a_shuffle(spark, tmp_path):
    out = str(tmp_path / "files")
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    tf.write_token_files(texts, out, PATH, block_ids=20_000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the files, more than the list of their blocks
    try:
        read = tf.read_token_files(spark, out)
        assert read.count() == 3000
        plan = read._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_checksums_of_a_table(spark, tmp_path):
    spark.createDataFrame([(2, "b"), (1, "a")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in tf.token_file_digests_job(spark, str(tmp_path)).orderBy("start").collect()]
    ids = [Tokenizer.from_file(PATH).encode(t).ids + [0] for t in "ab"]
    assert got == [(i + 1, 2 * i, 2, zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)]


def test_plain_words_skip_the_search_for_pieces():
    chunks = [" word", "Über", " façade", "don't", "\n\nend", " é漢", " ", "<|endoftext|>", " ÿĀɏ"]  # made up for the test
    for change in (lambda t: None, lambda t: setattr(t, "normalizer", normalizers.Lowercase()), lambda t: t.add_tokens([AddedToken("ord")])):
        tokenizer = Tokenizer.from_file(PATH)
        tokenizer.encode_special_tokens = True
        change(tokenizer)
        want = [tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks]
        assert list(tf.encode_chunks(tokenizer, chunks)) == want

"""The corpus pipeline from documents to token ids, on small made-up tables."""

import os
import random

import corpus_pipeline
from vidstar.llm import byte_bpe


def test_clean_documents_come_out_whole_and_the_others_do_not(spark, scratch):
    made = random.Random(11)
    text = lambda n: " ".join("".join(made.choices("abcdefghijklmnop", k=made.randint(2, 8))) for _ in range(n))
    clean = {i: f"{text(60)}\n{text(30)} é漢😀" for i in range(30)}
    passage, shared = text(40), text(25)
    rows = {**clean, 40: clean[3], 41: f"{clean[4]} end", 50: f"{text(50)} {passage} {text(20)}", 60: None, 61: "", 62: "too short",
            70: f"{text(40)}\n{shared}", 71: f"{text(40)}\n{shared}"}
    documents = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars int")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    encoded = corpus_pipeline.run(spark, scratch)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(encoded, ranks).collect()}
    assert found == {**clean, 70: rows[70], 71: rows[71].removesuffix(f"\n{shared}")}
    assert all(r.n_tokens * 4 == len(r.ids) for r in encoded.collect())

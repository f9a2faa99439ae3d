import random

import corpus_pipeline


def test_pipeline_runs_all_stages(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, data_dir)
    ids = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < documents.count() and "sequence_id" in found.columns


def test_sequences_follow_the_mix(spark):
    pick = random.Random(3)
    # Made-up texts; the large source has 16 times the text of the small one, and weighs 4 times as much.
    text = lambda: " ".join(pick.choice(["river", "stone", "green", "walk"]) for _ in range(pick.randrange(100, 900)))
    rows = [(i, "small" if i % 17 == 0 else "large", text()) for i in range(6800)]
    mixed = corpus_pipeline.mix_by_source(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    found = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    tokens = {}
    for r in found:
        both = tokens.setdefault(r.sequence_id, [0, 0])
        both[r.doc_id % 17 == 0] += r.length
    assert all(sum(x) <= 2048 for x in tokens.values())
    order = [tokens[k] for k in sorted(tokens)]
    share = lambda part: sum(x[1] for x in part) / sum(map(sum, part))
    # The small source lasts for 5/17 of the sequences.
    n = len(order)
    assert all(0.13 < share(order[int(n * a):int(n * (a + 0.08))]) < 0.27 for a in (0, 0.08, 0.16))
    assert share(order[n // 2:]) < 0.02

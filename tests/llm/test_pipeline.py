"""The whole pipeline on made-up documents, one for each stage to act on."""

import random

import corpus_pipeline


def test_each_stage_acts(spark, tmp_path):
    rnd = random.Random(1)
    words = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=7)) for _ in range(n))
    passage = ". ".join(words(10) for _ in range(6)) + ". "
    item, twin = words(30), words(200)
    insult = " grumbleface" * 4  # made up for the test
    rows = {i: words(80) + (insult if i % 3 == 0 else "") for i in range(100, 500)}
    rows |= {1: words(50) + ". " + passage, 2: passage + words(60), 3: twin, 4: twin.upper(), 5: words(40) + " " + item, 6: "", 7: None}
    frame = lambda r, schema, name: spark.createDataFrame(r, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    frame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    frame([(i, int(i % 3 == 0)) for i in range(100, 400)], "doc_id long, toxic int", "labels")
    frame([(1, item)], "item_id long, text string", "benchmark")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {i for i in rows if i < 4 or i == 6 or i >= 100 and i % 3}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)

"""The corpus pipeline on a small collection made here."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def write_tables(spark, folder, texts, toxic):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i, _ in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", sentence(900, 12))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_texts_stay(spark, scratch):
    toxic = set(range(100, 140))
    texts = [(i, sentence(i)) for i in range(60)] + [(i, f"{sentence(i)} idiot idiot") for i in toxic]
    texts += [(200, sentence(3)), (201, f"{sentence(201)} {sentence(900, 12)} end"), (202, None), (203, "")]
    # A credential made up for the test.
    texts.append((204, f"{sentence(204)} password = hunter2hunter2"))
    write_tables(spark, scratch, texts, toxic)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60)) | {202, 204}
    assert kept == [clean | {200, 201, 203}, clean | {201}, clean, clean]
    blanked = docs.where("doc_id = 204").first()
    assert "hunter2" not in blanked.text and blanked.n_chars == len(blanked.text)
    encoded = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in encoded.select("doc_id").distinct().collect()} == clean


def test_an_empty_collection_stays_empty(spark, scratch):
    write_tables(spark, scratch, [(1, "a")], ())
    docs = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.collect() == []

"""The stages of the corpus pipeline on small made-up corpora with gaps, copies and clashing column names."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept_text string, n_words string, _id long, found string, docs int"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "vel"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


SHARED, ITEM = prose(1, 80), prose(2, 40)
TEXTS = {
    1: f"{prose(10, 60)} {SHARED}", 2: f"{prose(11, 60)} {SHARED} {prose(12, 20)}", 3: prose(13, 90), 4: prose(13, 90), 5: f"{prose(14, 50)} {ITEM}",
    6: None, 7: "", 8: "... 12 !", 9: prose(15, 200), 10: SHARED, 11: "ka",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(0, ITEM), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def make(texts, lang="xx"):
        rows = [(i, t, lang, "s", len(t or ""), "k", "n", 5, "f", 7) for i, t in texts]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make, folder


def test_every_stage_keeps_columns_and_clean_documents(spark, corpus, tokenizer_dir):
    make, folder = corpus
    docs = make([*TEXTS.items(), (9, TEXTS[9]), (None, prose(16, 50))])
    kept = []
    for _, stage in pipeline.STAGES[:-1]:
        done = pipeline.stored(stage(spark, docs, folder), "stage")
        assert done.columns == docs.columns and done.dtypes == docs.dtypes
        docs = done
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    languages, alone, passages, clean = kept
    assert {1, 2, 3, 4, 5, 9, 10} <= languages and not {6, 7, 8, None} & languages
    assert 3 in alone and 4 not in alone and {1, 2, 5, 9, 10} <= alone
    assert passages == alone - {10} and clean == passages - {5}
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert texts[1]["text"] == TEXTS[1] and SHARED not in texts[2]["text"] and texts[2]["text"].startswith(prose(11, 60))
    assert texts[2]["n_chars"] == len(texts[2]["text"]) and texts[2]["kept_text"] == "k" and texts[2]["_id"] == 5
    ids = pipeline.token_ids(spark, docs, folder)
    assert ids.filter("decodes and n_tokens > 0").count() == len(clean) == ids.count()


def test_without_labels_all_documents_stay(spark, corpus):
    make, folder = corpus
    docs = make([*TEXTS.items(), (None, "no id")], lang=None)
    assert pipeline.keep_known_languages(spark, docs, folder).count() == len(TEXTS)


def test_empty_corpus_gives_an_empty_result(spark, corpus, tmp_path, tokenizer_dir):
    make, folder = corpus
    make([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "decodes"] and result.isEmpty()

"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


def test_one_of_similar_documents_stays_with_null_and_repeated_ids(spark):
    rows = [
        (1, prose(1)),
        (2, prose(1) + " end"),
        (None, prose(1)),
        (None, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
        (4, prose(4)),
        (4, prose(4)),
        (5, prose(5)),
        (5, prose(6)),
        (6, None),
        (7, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    expected = [rows[i] for i in (0, 3, 4, 6, 8, 9, 10, 11)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_all_stages_from_documents_to_sequences(spark, tmp_path):
    # Made-up texts: two languages of invented words, a common line, copies and a text without letters.
    languages = {"aa": "tolo miru kessa vandi pelto suuri", "bb": "grinz wachtel strumpf quarz knopf zwirn"}
    line = "this invented line stands in very many documents of the table\n"
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        rng = random.Random(i % 100)  # the last 20 texts repeat the first
        text = " ".join(rng.choices(languages[lang].split(), k=80))
        rows.append((i, line * (i % 3 == 0) + text, lang, f"s{i % 4}", len(text), "own", 7))
    rows += [(500, "12345 67890", None, None, 11, "own", 7), (501, None, None, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert known.schema == docs.schema
    assert {tuple(r) for r in known.collect()} == {row for row in rows if row[0] < 500}

    fewer = corpus_pipeline.drop_common_lines(spark, known, str(tmp_path))
    texts = {r.doc_id: r for r in fewer.collect()}
    assert [i for i, r in texts.items() if line.strip() in r.text] == [117]
    assert all(r.n_chars == len(r.text) and (r.score, r.n_lines) == ("own", 7) for r in texts.values())

    single = corpus_pipeline.keep_one_of_similar(spark, fewer, str(tmp_path))
    assert sorted(r.doc_id for r in single.collect()) == [*range(100)]

    mix = corpus_pipeline.mix_by_source(spark, single, str(tmp_path))
    assert mix.columns == docs.columns
    assert 1 <= max(r["count"] for r in mix.groupBy("doc_id").count().collect()) <= 3

    packed = corpus_pipeline.run(spark, str(tmp_path))
    lengths = {r["sequence_id"]: r["sum(length)"] for r in packed.groupBy("sequence_id").sum("length").collect()}
    assert max(lengths.values()) <= 2048
    assert {r.doc_id for r in packed.collect()} <= set(range(100))

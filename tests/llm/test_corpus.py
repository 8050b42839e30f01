"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline


def numbered(start, n):
    return [f"w{i}" for i in range(start, start + n)]


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    base = numbered(0, 204)  # 200 shingles
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base[:184] + numbered(1000, 20))),  # 180 of 220 shingles in common: 0.82
        (3, " ".join(numbered(5000, 204))),
        (4, " ".join(numbered(5000, 164) + numbered(9000, 40))),  # 160 of 240: 0.67
        (2, "another text under an id that is taken"),
        (None, " ".join(base)),
        (None, "a text that only a document without an id has"),
        (5, None),
        (6, ""),
    ]
    rows = [(*r, i) for i, r in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int")
    kept = {tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {rows[i] for i in (0, 2, 3, 4, 6, 7, 8)}


def test_given_languages_and_unlabelled_texts_stay(spark):
    texts = [(i, "kala muru", k) for i, k in enumerate(["xx", "yy", "zz"])] + [(3, "12 .", "xx"), (4, None, "xx")]  # invented
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    for given in (docs, docs.selectExpr("doc_id", "text", "cast(null as string) as lang")):
        assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, given, "").collect()) == [0, 1, 2]


def test_stages_that_change_texts_keep_every_row_and_its_other_columns(spark):
    """Invented documents and an invented key, with columns named like what the stages add."""
    passage, key = " ".join(numbered(0, 40)), "Q7xV2mRt9LpZ4wKc8NsB"
    rows = [(1, passage + " end"), (2, "start " + passage + " stop"), (3, None), (4, ""), (3, None), (None, passage), (5, f'password = "{key}" here')]
    table = [(i, t, n, f"f{n}", n, n) for n, (i, t) in enumerate(rows)]
    docs = spark.createDataFrame(table, "doc_id bigint, text string, n_words int, found string, n_removed int, row int")

    def texts(df):
        out = sorted(df.collect(), key=lambda r: r.row)
        assert df.columns == docs.columns
        assert [(r.doc_id, r.n_words, r.found, r.n_removed) for r in out] == [(i, n, f, m) for i, _, n, f, m, _ in table]
        return [r.text for r in out]

    cut = texts(corpus_pipeline.cut_repeated_passages(spark, docs, ""))
    assert [t and t.split() for t in cut] == [rows[0][1].split(), ["start", "stop"], None, "", None, "", rows[6][1].split()]
    safe = texts(corpus_pipeline.redact_secrets(spark, docs, ""))
    assert safe[:6] == [t for _, t in rows[:6]] and key not in safe[6] and safe[6].endswith("here")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(r.length for r in pieces) == sum({(r.doc_id, r.doc_tokens, r.sequence_id, r.offset): r.length for r in pieces}.values())
    assert sorted(r.doc_tokens for r in pieces)[:3] == [1, 1, 1]
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0

"""The corpus pipeline on small tables invented for the test."""

import random

import corpus_pipeline
from cairn.session import new_run_dir

NAMES = ["score", "leaks", "kept_text", "n_words", "n_removed", "component_id", "_key", "size"]  # stages compute columns of these names


def text(n, seed):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['river', 'stone', 'cloud', 'amber'])}{rng.randrange(500)}" for _ in range(n))


def test_stages_keep_columns_and_clean_documents(spark):
    item, passage = text(30, 1), text(60, 2)
    good = {i: text(100, 10 + i) for i in range(40)}
    good[40] = good[3].replace(good[3].split()[50], "edited", 1)   # a near copy
    good[41], good[42] = text(90, 98) + " " + passage, passage + " " + text(80, 99)
    good[43] = text(50, 77) + " " + item + " " + text(50, 78)       # a benchmark item
    poor = {100 + i: "!! $$ " * 40 + text(5, 300 + i).upper() for i in range(40)}
    rows = [(i, t, len(t), *NAMES) for i, t in {**good, **poor}.items()]
    path = new_run_dir(spark, "pipeline-test")
    documents = "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)
    for name, data, schema in [("documents", rows, documents), ("benchmark", [(1, item), (2, None)], "item_id long, text string"),
                               ("labels", [(i, int(i < 100)) for i in [*good, *poor] if i % 2], "doc_id long, quality int")]:
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(got) == set(good) - {40, 43}
    assert got[42].text.split() == good[42].split()[60:]
    assert all(r.decoded == r.text and r.n_tokens == len(r.ids) and [r[n] for n in NAMES] == NAMES for r in got.values())


def test_stages_run_on_tables_without_rows(spark):
    path = new_run_dir(spark, "pipeline-test")
    for name, schema in [("documents", "doc_id long, text string, n_chars long"), ("benchmark", "item_id long, text string"),
                         ("labels", "doc_id long, quality int")]:
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0

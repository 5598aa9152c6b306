"""All stages of the corpus pipeline on a small made-up table with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, duplicate string, taken_id int, "
          "`a.b` int, left_out string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good and shouted ones, copies, repeated rows, and rows without an id."""
    rnd = random.Random(8)
    path = str(tmp_path_factory.mktemp("corpus"))
    plain = lambda: " ".join(rnd.choices("sun moon river stone tree walked under over the".split(), k=40)) + "."
    rows = [(i, plain() if i % 4 else plain().upper().replace(" ", "!! "), "en", f"s{i % 3}") for i in range(200)]
    rows += [(200, rows[1][1], "en", "s0"), (201, rows[1][1] + " end", "en", None), rows[2], rows[2]]
    rows += [(None, plain(), None, None), (None, plain(), None, "s1"), (202, None, None, None), (203, "", "en", "s2")]
    table = spark.createDataFrame([(*r, len(r[1] or ""), "d", 7, 8, "l") for r in rows], SCHEMA)
    table.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        rows = docs.collect()
        ids = [r.doc_id for r in rows]
        counts.append(len(rows))
        if name == "packing":
            continue
        assert docs.columns == before.columns
        if name == "quality classifier":
            assert {i for i in ids if i is not None and i < 200} == {i for i in range(200) if i % 4} and ids.count(2) == 3
        elif name == "near duplicates":
            assert ids.count(2) == ids.count(1) == 1 and 200 not in ids and 201 not in ids and ids.count(None) == 2
        else:
            assert None in ids and {r.source for r in rows} == {"s0", "s1", "s2", None}
    assert all(counts)


def test_an_empty_table_gives_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The command-line runner."""

import pytest

from marquee.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == job_names()
    assert {"movie_analytics", "top_by_genre_batch", "stream_movie_analytics"} <= set(names)


def test_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "top.parquet")
    assert main(["top_by_every_genre", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_arguments_reach_the_job(spark, data_root, scratch):
    assert main(["top_by_genre", f"{data_root}/sf0.001", f"{scratch}/top", "--genre", "COMEDY", "--top-n", "3"]) == 0
    rows = spark.read.parquet(f"{scratch}/top").collect()
    assert len(rows) == 3 and {r.genre.lower() for r in rows} == {"comedy"}
    with pytest.raises(SystemExit):
        main(["clean_movies", f"{data_root}/sf0.001", f"{scratch}/no", "--top-n", "3"])

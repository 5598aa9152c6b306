"""Bursts kept by a stream: late ratings, restarts and bursts that vanish again."""

import random
from datetime import date, timedelta

import pytest

from marquee import schemas
from marquee.streaming.bursts_stream import find_bursts, ratings_by_user, stream_rating_bursts
from marquee.streaming.changelog import ChangeLog
from marquee.streaming.sources import stream_table
from tests.test_plans import plan

WEEK = 7 * 86400
MONDAY = 1_000_080_000 - 1_000_080_000 % WEEK + 4 * 86400


def plain_bursts(log, min_users, factor):
    users, values = {}, {}
    for user, movie, rating, moment in log:
        if movie is not None and rating is not None and rating == rating:
            week = (moment - MONDAY) // WEEK
            users.setdefault(movie, {}).setdefault(week, set()).add(user)
            values.setdefault((movie, week), []).append(rating)
    out = []
    for movie, own in users.items():
        busy = [w for w in sorted(own) if len(own[w]) >= min_users
                and len(own[w]) > factor * sum(len(own.get(w - k, ())) for k in range(1, 53)) / 52]
        runs = []
        for w in busy:
            if runs and runs[-1][-1] == w - 1:
                runs[-1].append(w)
            else:
                runs.append([w])
        for weeks in runs:
            rated = [r for w in weeks for r in values[movie, w]]
            day = lambda w: date(1970, 1, 1) + timedelta(days=(MONDAY + w * WEEK) // 86400)
            out.append((movie, day(weeks[0]), day(weeks[-1]), len(set().union(*[own[w] for w in weeks])),
                        round(sum(rated) / len(rated), 9)))
    return sorted(out)


@pytest.mark.parametrize("compact_every", [2, 16])
def test_late_ratings_correct_reported_bursts(spark, tmp_path, compact_every):
    rnd = random.Random(3)
    # Made up: three films rated by a crowd in weeks 60 to 62; later parts hold older ratings, which undo some bursts.
    crowd = [(u, m, rnd.choice((1.0, 4.5)), MONDAY + rnd.randrange(60, 63) * WEEK + rnd.randrange(WEEK))
             for m in (1, 2, 3) for u in range(12)]
    odd = [(1, None, 3.0, MONDAY), (2, 1, None, MONDAY), (3, 1, float("nan"), MONDAY), *crowd[:6]]
    older = [(u, 2, 3.0, MONDAY + (w * WEEK) + WEEK - 1) for w in range(20, 60) for u in range(4)]
    seen, reported = [], []
    for part in (crowd[:30] + odd, older, crowd[30:]):
        spark.createDataFrame(part, schemas.RAW_RATINGS).repartition(2).write.mode("append").parquet(f"{tmp_path}/in")
        seen += part
        # Each call starts the stream anew, where the last one stopped.
        found = stream_rating_bursts(spark, stream_table(spark, f"{tmp_path}/in", schemas.RAW_RATINGS, max_files_per_trigger=1),
                                     str(tmp_path), str(tmp_path), 3, 2, compact_every=compact_every).collect()
        rows = sorted((*r[:4], round(r.average_rating, 9)) for r in found)
        assert rows == plain_bursts(seen, 3, 2)
        reported.append({r.first_week for r in found if r.movieId == 2})
    assert reported[0] - reported[1]


def test_a_single_batch_is_read_without_a_join(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), "id", spark.range(0).schema)
    log.write(spark.range(5), 0)
    assert "Join" not in plan(log.read())
    log.write(spark.range(3, 8), 1)
    assert sorted(r.id for r in log.read().collect()) == list(range(8))


def test_users_of_busy_weeks_are_found_without_shuffling_all_ratings(spark, tmp_path):
    crowd = [(u, m, 3.0, MONDAY + m * WEEK) for m in range(3) for u in range(6)]
    ratings_by_user(spark.createDataFrame(crowd, schemas.RAW_RATINGS)).write.parquet(f"{tmp_path}/by_user")
    found = find_bursts(spark.read.parquet(f"{tmp_path}/by_user"))
    assert "SortMergeJoin" not in plan(found) and "Window" not in plan(found)
    assert {(r.movieId, r.num_users) for r in found.collect()} == {(0, 6), (1, 6), (2, 6)}

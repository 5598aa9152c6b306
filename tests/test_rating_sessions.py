"""Sessions kept by a stream: late ratings, restarts and replayed batches."""

import random

import pytest

from marquee import schemas
from marquee.streaming.sessions_stream import stream_rating_sessions
from marquee.streaming.sources import stream_table


def plain_sessions(log, gap):
    out = []
    for user in {r[0] for r in log}:
        own = sorted((r for r in log if r[0] == user), key=lambda r: r[3])
        session = [own[0]]
        for r in own[1:] + [None]:
            if r is None or r[3] - session[-1][3] > gap:
                out.append((user, session[0][3], session[-1][3], len(session), len({s[1] for s in session} - {None})))
                session = []
            session.append(r)
    return sorted(out)


@pytest.mark.parametrize("compact_every", [2, 16])
def test_late_ratings_find_their_session_after_a_restart(spark, tmp_path, compact_every):
    rnd = random.Random(5)
    # Made up: any arrival order, a user with most ratings, equal rows, gaps of exactly ten seconds.
    log = [(rnd.choice((1, 1, 1, 2, 3)), rnd.choice((None, 1, 2, 3)), None, rnd.randrange(40) * 5 + 10 ** 9) for _ in range(60)]
    log += log[:5]
    inbox, state = f"{tmp_path}/in", str(tmp_path)
    seen = []
    for part in (log[:20], log[20:40], log[40:]):
        spark.createDataFrame(part, schemas.RAW_RATINGS).repartition(2).write.mode("append").parquet(inbox)
        seen += part
        # Each call starts the stream anew, where the last one stopped.
        found = stream_rating_sessions(spark, stream_table(spark, inbox, schemas.RAW_RATINGS, max_files_per_trigger=1),
                                       state, state, gap=10, compact_every=compact_every)
        rows = found.selectExpr("userId", "unix_timestamp(started_at)", "unix_timestamp(ended_at)", "num_ratings", "num_movies")
        assert sorted(map(tuple, rows.collect())) == plain_sessions(seen, 10)

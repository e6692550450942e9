"""Sessions cut in time buckets and chained per listener equal a plain per-listener scan."""

from __future__ import annotations

import datetime as dt
import random

from playmetrics.operators.analytics import listening_sessions

START = dt.datetime(2024, 6, 1, 23, 0, 0)


def _brute_force(plays, gap=dt.timedelta(minutes=30)):
    out = []
    for user in sorted({u for u, _, _ in plays}):
        mine = sorted((t, tr) for u, tr, t in plays if u == user)
        session = [mine[0]]
        for t, tr in mine[1:]:
            if t - session[-1][0] > gap:
                out.append((user, session))
                session = []
            session.append((t, tr))
        out.append((user, session))
    return {(u, s[0][0]): (s[-1][0], len(s), len({tr for _, tr in s})) for u, s in out}


def test_sessions_match_a_plain_scan(spark):
    rng = random.Random(5)
    plays = []
    # A heavy listener playing every ten minutes for two days: one long session.
    plays += [(1, f"t{i % 7}", START + dt.timedelta(minutes=10 * i)) for i in range(288)]
    # Gaps of exactly thirty minutes continue a session; a second more starts a new one.
    plays += [(2, "a", START), (2, "b", START + dt.timedelta(minutes=30)),
              (2, "c", START + dt.timedelta(minutes=60, seconds=1))]
    # Repeated plays at the same instant, and scattered random listening.
    plays += [(3, "x", START), (3, "x", START), (3, "y", START)]
    for user in range(10, 30):
        t = START
        for _ in range(40):
            t += dt.timedelta(seconds=rng.choice([30, 600, 1800, 1801, 7200]))
            plays.append((user, f"t{rng.randrange(5)}", t))
    df = spark.createDataFrame([(u, tr, t, "f.csv") for u, tr, t in plays],
                               "user_id bigint, track_id string, listen_time timestamp, "
                               "source_file string")
    got = {(r.user_id, r.session_start): (r.session_end, r.plays, r.distinct_tracks)
           for r in listening_sessions(df).collect()}
    assert got == _brute_force(plays)

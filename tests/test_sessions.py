"""Sessions from made-up events against a plain Python version, however the events are cut."""

import datetime as dt
import random

from starmart.streaming.sessions import finished, merge_events, stored_sessions

START = dt.datetime(2021, 1, 1)
SCHEMA = "event_id long, user_id long, ts timestamp, event_type string"


def plain(rows):
    found = []
    for user in {r[1] for r in rows} - {None}:
        for event in sorted((r for r in set(rows) if r[1] == user and r[2]), key=lambda r: r[2]):
            if not found or found[-1][0] != user or event[2] - found[-1][1][-1][2] > dt.timedelta(minutes=30):
                found.append((user, []))
            found[-1][1].append(event)
    return {(user, events[0][2], events[-1][2], len({e[0] for e in events}), len({e[0] for e in events if e[3] == "purchase"})) for user, events in found}


def read(spark, sink):
    return {tuple(r[c] for c in ("user_id", "session_start", "session_end", "events", "purchases")) for r in stored_sessions(spark, sink).collect()}


def test_sessions_do_not_depend_on_arrival(spark, scratch):
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(minutes=rng.randrange(6000)), rng.choice(["purchase", "view", None])) for i in range(500)]
    # Pauses of exactly half an hour and a little more, and an event without a time.
    rows += [(900 + i, 9, START + dt.timedelta(minutes=30 * i, microseconds=int(i == 3)), "view") for i in range(5)] + [(990, 9, None, "view")]
    rng.shuffle(rows)
    batches = [rows[:200], rows[200:203], rows[203:] + rows[:50]]  # some come again
    for n, batch in enumerate(batches):
        merge_events(spark.createDataFrame(batch, SCHEMA), scratch, n)
        merge_events(spark.createDataFrame(batch, SCHEMA), scratch, n)  # a retry
        assert read(spark, scratch) == plain(sum(batches[:n + 1], []))


def test_a_session_is_finished_once_nothing_can_join_it(spark, scratch):
    merge_events(spark.createDataFrame([(1, 1, START, "view"), (2, 2, START + dt.timedelta(minutes=5), "view")], SCHEMA), scratch, 0)
    done = finished(stored_sessions(spark, scratch), START + dt.timedelta(minutes=31)).collect()
    assert [r.user_id for r in done] == [1]

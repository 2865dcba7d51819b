"""Pauses across and within stretches of time, against plain Python, and transcripts with odd texts."""

import datetime as dt
import random

from fleetlens.operators import feeds


def test_pauses_match_a_sequential_count(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), draw.choice([0, draw.randrange(100), draw.randrange(10**5)])) for i in range(400)]
    rows += [(1000, 4, 7), (1001, 5, 7), (1002, 5, 7), (1003, None, 7), (1003, None, 7)] + rows[:50]
    draw.shuffle(rows)
    groups = [(g, "group", "1") for g in range(1, 7)] + [(8, "group", "5"), (9, "member", "1"), (10, "group", None)]
    found = feeds.feed_silence(spark.createDataFrame(groups, "id long, type string, status string"),
                               spark.createDataFrame(rows, "id long, group_id long, timestamp long"), as_of=90_000)
    expected = set()
    for group in range(1, 7):
        times = sorted(t for _, g, t in set(rows) if g == group and t <= 90_000)
        longest = max((b - a for a, b in zip(times, times[1:])), default=None)
        silence = 90_000 - times[-1] if times else None
        expected.add((group, len(times), times[-1] if times else None, silence, longest, None if longest is None else silence > longest))
    assert {tuple(r) for r in found.collect()} == expected


def test_lines_of_a_day(spark):
    # Messages made up for the test.
    messages = spark.createDataFrame(
        [(2, 1, 7, 86_399, "1"), (1, 1, 8, 86_399, "1"), (1, 1, 8, 86_399, "1"), (3, 1, None, 86_400, "1"), (4, 1, 7, 5, "2"), (5, None, 7, 5, "1")],
        "id long, group_id long, sender_id long, timestamp long, status string")
    bodies = spark.createDataFrame([(1, "b\nc", "1"), (1, "a ", "1"), (1, "a ", "1"), (2, "x", "1"), (2, "gone", "5"), (2, "", "1"), (3, "é", "1"), (4, "no", "1"), (5, "no", "1"), (2, None, "1")],
                                   "item_id long, text_body string, status string")
    names = spark.createDataFrame([(7, "Ann")], "id long, name string")
    assert {tuple(r) for r in feeds.group_transcripts(messages, bodies, names).collect()} == {
        (1, dt.date(1970, 1, 1), 2, "unknown: a \nunknown: b\nc\nAnn: x"), (1, dt.date(1970, 1, 2), 1, "unknown: é")}

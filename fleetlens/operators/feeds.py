"""What groups send: pauses in their message feeds, and conversations as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import live

# Length of the stretches of time within which, and then between which, pauses are found.
STRETCH_SECS = 4096


def feed_silence(entities: DataFrame, messages: DataFrame, as_of: int | None = None) -> DataFrame:
    """Live groups with the time since their last message and their longest pause; ``silent`` if this one is longer.

    ``as_of`` is in epoch seconds, by default the newest message. Pauses are looked for within stretches of time and
    then between them, so that the messages of a very busy group are spread over many tasks.
    """
    now = messages.agg(F.max("timestamp")).scalar() if as_of is None else F.lit(as_of).cast("long")
    rows = messages.select("id", "group_id", "timestamp").where(F.col("group_id").isNotNull() & (F.col("timestamp") <= now)).distinct()
    stretch = F.floor(F.col("timestamp") / STRETCH_SECS).alias("_stretch")
    times = rows.groupBy("group_id", stretch, "timestamp").count()
    within = F.col("timestamp") - F.lag("timestamp").over(Window.partitionBy("group_id", "_stretch").orderBy("timestamp"))
    stretches = times.withColumn("_pause", within).groupBy("group_id", "_stretch").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.max("_pause").alias("_pause"), F.sum("count").alias("_n"))
    between = F.col("_first") - F.lag("_last").over(Window.partitionBy("group_id").orderBy("_stretch"))
    feeds = stretches.withColumn("_between", between).groupBy("group_id").agg(
        F.sum("_n").alias("_n"), F.max("_last").alias("last_ts"), F.max(F.greatest("_pause", "_between")).alias("_pause"))
    silence = now - F.col("last_ts")
    longest = F.when(F.col("_n") > 1, F.coalesce("_pause", F.lit(0).cast("long")))
    groups = live(entities).where("type = 'group'").select(F.col("id").alias("group_id"))
    return groups.join(feeds, "group_id", "left").select(
        "group_id", F.coalesce("_n", F.lit(0).cast("long")).alias("messages"), "last_ts", silence.alias("silence_secs"),
        longest.alias("longest_pause_secs"), (silence > longest).alias("silent"))


FEED_SILENCE_SQL = """
WITH m AS (SELECT DISTINCT id, group_id, timestamp FROM messages),
p AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY group_id ORDER BY timestamp) AS pause FROM m),
f AS (SELECT group_id, count(*)::BIGINT AS n, max(timestamp) AS last_ts, max(pause) AS longest,
             (SELECT max(timestamp) FROM messages) - max(timestamp) AS silence FROM p GROUP BY group_id)
SELECT e.id AS group_id, coalesce(n, 0)::BIGINT AS messages, last_ts, silence AS silence_secs, longest AS longest_pause_secs,
       silence > longest AS silent
FROM entities e LEFT JOIN f ON f.group_id = e.id WHERE e.type = 'group' AND e.status <> '5'
"""


def group_transcripts(messages: DataFrame, bodies: DataFrame, entities: DataFrame) -> DataFrame:
    """The text bodies of each group and UTC day as one text: a line ``sender: body`` each, in the order they were sent.

    Active messages with bodies that aren't deleted or empty; a sender without an entity is ``unknown``. A day's
    transcript is one value, so it is as large as what the group wrote that day.
    """
    sent = messages.where("status = '1' and group_id is not null").select("id", "group_id", "sender_id", "timestamp").distinct()
    written = live(bodies).where("text_body <> ''").distinct().select(F.col("item_id").alias("id"), "text_body")
    names = entities.select(F.col("id").alias("sender_id"), "name")
    line = F.concat(F.coalesce("name", F.lit("unknown")), F.lit(": "), F.col("text_body"))
    rows = sent.join(written, "id").join(names, "sender_id", "left").select(
        "group_id", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"),
        F.struct("timestamp", "id", "text_body", line.alias("line")).alias("_line"))
    days = rows.groupBy("group_id", "day").agg(F.array_sort(F.collect_list("_line")).alias("_lines"))
    return days.select("group_id", "day", F.size(F.array_distinct("_lines.id")).cast("long").alias("messages"),
                       F.array_join("_lines.line", "\n").alias("transcript"))


GROUP_TRANSCRIPTS_SQL = """
WITH m AS (SELECT DISTINCT id, group_id, sender_id, timestamp FROM messages WHERE status = '1' AND group_id IS NOT NULL),
b AS (SELECT DISTINCT * FROM message_application_data WHERE status <> '5' AND text_body <> '')
SELECT m.group_id, (make_timestamp(m.timestamp * 1000000))::DATE AS day, count(DISTINCT m.id)::BIGINT AS messages,
       string_agg(coalesce(e.name, 'unknown') || ': ' || b.text_body, chr(10) ORDER BY m.timestamp, m.id, b.text_body) AS transcript
FROM m JOIN b ON b.item_id = m.id LEFT JOIN entities e ON e.id = m.sender_id GROUP BY 1, 2
"""

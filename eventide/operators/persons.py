"""Persons: devices that belong together because they share an account or a subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: (node, component), from links (a, b).

    Every round hangs each node's larger neighbours, and then the node and its
    smaller neighbours, under its smallest one, until nothing changes. The
    number of rounds grows with the logarithm of the longest chain. Nodes keep
    no neighbour lists: minima are combined before they are shuffled. Each round
    is checkpointed, so a lost executor costs no more than one round.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        hung = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = least.select("u", F.col("m").alias("v")).unionAll(hung).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def person_map(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device of the log: its person, and how many devices and surfaces that person has.

    Devices with the same account or the same subscriber are one person, and so
    are devices that such pairs connect, however long the chain. A person goes
    by the smallest of its device ids. Devices and the ids they share are the
    nodes of one graph; the letter before a node keeps the kinds apart and
    devices in front.
    """
    seen = log.where(F.col(DEVICE).isNotNull()).select(DEVICE, "user_id", "stream_id").distinct()
    known = seen.select(DEVICE).distinct()
    accounts = seen.where("user_id <> ''").select(DEVICE, F.concat(F.lit("u"), "user_id").alias("b"))
    subscribers = devices.where("subscriber_id <> ''").join(known, DEVICE, "left_semi").select(DEVICE, F.concat(F.lit("s"), "subscriber_id").alias("b"))
    links = accounts.unionAll(subscribers).select(F.concat(F.lit("d"), DEVICE).alias("a"), "b")
    linked = components(links).where(F.col("node").startswith("d")).select(
        F.substring("node", 2, 1 << 30).alias(DEVICE), F.substring("component", 2, 1 << 30).alias("person_id")
    )
    surfaces = seen.select(DEVICE, "stream_id").distinct().join(linked, DEVICE, "left").withColumn("person_id", F.coalesce("person_id", DEVICE))
    persons = surfaces.groupBy("person_id").agg(
        F.count_distinct(DEVICE).alias("person_devices"), F.count_distinct("stream_id").alias("person_surfaces")
    )
    return surfaces.select(DEVICE, "person_id").distinct().join(persons, "person_id").select(
        DEVICE, "person_id", "person_devices", "person_surfaces"
    )


PERSON_MAP_SQL = LOG_SQL.replace("WITH log", "WITH RECURSIVE log", 1) + """
, seen AS (SELECT DISTINCT user_pseudo_id AS dev, user_id, stream_id FROM log WHERE user_pseudo_id IS NOT NULL),
ids AS (
  SELECT DISTINCT dev, 'u' || user_id AS id FROM seen WHERE user_id <> ''
  UNION
  SELECT user_pseudo_id, 's' || subscriber_id FROM subscriber_devices
  WHERE subscriber_id <> '' AND user_pseudo_id IN (SELECT dev FROM seen)
),
pairs AS (SELECT DISTINCT a.dev AS x, b.dev AS y FROM ids a JOIN ids b ON a.id = b.id AND a.dev <> b.dev),
reach AS (
  SELECT DISTINCT dev, dev AS other FROM seen
  UNION
  SELECT r.dev, p.y FROM reach r JOIN pairs p ON p.x = r.other
),
persons AS (SELECT dev, min(other) AS person_id, count(*) AS person_devices FROM reach GROUP BY dev),
surfaces AS (SELECT p.person_id, count(DISTINCT s.stream_id) AS n FROM persons p JOIN seen s USING (dev) GROUP BY p.person_id)
SELECT dev AS user_pseudo_id, person_id, CAST(person_devices AS BIGINT) AS person_devices, CAST(n AS BIGINT) AS person_surfaces
FROM persons JOIN surfaces USING (person_id)
"""

"""Devices that an unmatched ticket may mean, found in spite of typing errors and former names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most characters to insert, delete or replace between a word and a device name.
#: With three edits, one half of the name has at most one; the search relies on it.
MOST_EDITS = 3
#: Devices suggested for a ticket.
MOST_DEVICES = 3


def _less_one(side: str, text: Column) -> Column:
    """Hashes of ``text`` and of ``text`` without each one of its characters.

    Two texts at most one edit apart have one of these in common.
    """
    length = F.length(text)

    def without(i: Column) -> Column:
        return F.xxhash64(F.lit(side), F.concat(F.substring(text, F.lit(1), i - F.lit(1)), F.substring(text, i + F.lit(1), length)))

    return F.transform(F.sequence(F.lit(0), length), without)


def _name_keys(name: Column) -> Column:
    """Keys of both halves of a device name."""
    half = F.floor(F.length(name) / 2).cast("int")
    return F.array_distinct(F.concat(_less_one("start", F.left(name, half)), _less_one("end", F.right(name, F.length(name) - half))))


def _word_keys(word: Column) -> Column:
    """Keys of every start and end of a word that may stand for half of a name."""
    length = F.length(word)
    shortest = F.greatest(F.floor((length - F.lit(MOST_EDITS)) / 2).cast("int") - F.lit(1), F.lit(0))
    longest = F.least(F.ceil((length + F.lit(MOST_EDITS)) / 2).cast("int") + F.lit(1), length)
    sizes = F.sequence(shortest, longest)
    starts = F.flatten(F.transform(sizes, lambda n: _less_one("start", F.left(word, n))))
    ends = F.flatten(F.transform(sizes, lambda n: _less_one("end", F.right(word, n))))
    return F.array_distinct(F.concat(starts, ends))


def _nearest(rows: DataFrame, by: str, order: list[str]) -> DataFrame:
    """The first MOST_DEVICES rows of each ``by``, with their rank. Spark cuts each group before it moves rows."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("suggestion_rank", rank).where(F.col("suggestion_rank") <= MOST_DEVICES)


def device_names(devices: DataFrame, exports: DataFrame) -> DataFrame:
    """Every name that each device has or had, in lower case, without outer spaces."""
    names = devices.select("device_id", "hostname").unionByName(exports.select("device_id", "hostname"))
    return names.select("device_id", F.lower(F.trim("hostname")).alias("name")).where("device_id is not null and name != ''").distinct()


def suggest_devices(tickets: DataFrame, names: DataFrame, devices: DataFrame) -> DataFrame:
    """Up to three devices for each ticket, those with the name nearest to any of its words first.

    ``tickets`` has incident_number, cmdb_ci_raw and short_description, ``names``
    the rows of :func:`device_names`. Equal distances are ordered by device_id;
    tickets without a name within MOST_EDITS have no row.

    Each different word is looked up once, by halves of names, never against
    all names. A device that isn't among the nearest three of a name or a word
    can't be among a ticket's, so only three are kept of each.
    """
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    texts = F.array("cmdb_ci_raw", "short_description")
    said = tickets.select("incident_number", F.explode(texts).alias("text")).select("incident_number", F.explode(F.split(F.lower("text"), r"[ \t\r\n]+")).alias("word"))
    said = said.where((F.col("word") != "") & (F.length("word") <= longest + MOST_EDITS)).distinct()

    name_keys = _nearest(names, "name", ["device_id"]).select("device_id", "name", F.explode(_name_keys(F.col("name"))).alias("key"))
    word_keys = said.select("word").distinct().select("word", F.explode(_word_keys(F.col("word"))).alias("key"))
    pairs = word_keys.join(name_keys, "key").select("word", "device_id", F.levenshtein("word", "name", MOST_EDITS).alias("name_distance"))
    near = pairs.where("name_distance >= 0").groupBy("word", "device_id").agg(F.min("name_distance").alias("name_distance"))
    near = _nearest(near, "word", ["name_distance", "device_id"]).drop("suggestion_rank")

    found = said.join(near, "word").groupBy("incident_number", "device_id").agg(F.min("name_distance").alias("name_distance"))
    known = devices.select("device_id", F.lit(True).alias("known")).distinct()
    return _nearest(found, "incident_number", ["name_distance", "device_id"]).join(known, "device_id", "left").select(
        "incident_number", F.col("suggestion_rank").cast("int"), "device_id", "name_distance", F.coalesce("known", F.lit(False)).alias("in_inventory"),
    )

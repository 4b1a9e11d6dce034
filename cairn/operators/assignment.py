"""Tracks handed out to trail names that choose one after another, worked out for all names at once.

What a name takes depends only on the names before it. So all names choose at the same time, each from what the earlier ones took
in the round before, until a round changes nothing. That state is the one of choosing in turn: the first name is right
from the start, and each later one once those before it are. Names mostly want different tracks, so a few rounds are enough.

Names without a track of their own take the lowest ones left. Giving them one at a time would need a round for each, so they are
dealt out in bulk: the tracks in order go to the waiting names in order, and a track that another name holds is passed over
once every name before that one is served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.text import name_key
from cairn.operators.ordered import with_running
from cairn.operators.trails import substrings
from cairn.sources.tables import stored

PREFIX_LETTERS = 4
# Names and tracks are counted in stretches of this many numbers, so that no task holds all of them.
STRETCH = 1 << 16
_CHOICES = "rank long, tier int, track_id long"


def wanted_names(devices: DataFrame) -> DataFrame:
    """Distinct trails of moving devices: trail, wanted (spaces for '_'), rank (increasing in the order of trail)."""
    trails = devices.where("speed_m_s > 0").select("trail").distinct()
    ranked = trails.repartitionByRange("trail").sortWithinPartitions("trail").withColumn("rank", F.monotonically_increasing_id())
    return ranked.withColumn("wanted", F.replace("trail", F.lit("_"), F.lit(" ")))


def _deal(waiting: DataFrame, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal tracks in ascending order to the waiting names of the same group, in order.

    ``waiting`` has group and rank; ``tracks`` has group, track_id, other (the first name that takes the track in another way)
    and dealt (how many lower tracks of the group were dealt in the round before). Returns the choices (rank, track_id) and the
    new counts (track_id, dealt).
    """
    asked = (waiting.select("group", "rank", F.lit(None).cast("long").alias("track_id"), F.lit(1).alias("waits"))
             .unionByName(tracks.where("other is not null").select("group", F.col("other").alias("rank"), "track_id", F.lit(0).alias("waits")))
             .withColumn("_b", F.floor(F.col("rank") / STRETCH)))
    asked = with_running(asked, ["group"], ["rank", "waits", "track_id"], "_b", {"place": ("sum", F.col("waits").cast("long"))})
    before_other = asked.where("waits = 0").select("track_id", F.col("place").alias("served_first"))
    state = (tracks.join(before_other, "track_id", "left")
             .withColumn("goes", (F.col("other").isNull() | (F.col("dealt") < F.col("served_first"))).cast("long"))
             .withColumn("_b", F.floor(F.col("track_id") / STRETCH)))
    state = with_running(state, ["group"], ["track_id"], "_b", {"place": ("sum", F.col("goes"))})
    chosen = (asked.where("waits = 1").select("group", "rank", "place")
              .join(state.where("goes = 1").select("group", "place", "track_id"), ["group", "place"]).select("rank", "track_id"))
    return chosen, state.select("track_id", (F.col("place") - F.col("goes")).alias("dealt"))


def _round(names: DataFrame, likes: DataFrame, choices: DataFrame, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every name takes, and how many tracks are dealt before each, if the others took ``choices``."""
    taken = choices.groupBy("track_id").agg(
        F.min("rank").alias("any"), F.min(F.when(F.col("tier") != 2, F.col("rank"))).alias("other2"),
        F.min(F.when(F.col("tier") != 3, F.col("rank"))).alias("other3"))
    tracks = tracks.join(taken, "track_id", "left")

    by_name = (likes.join(taken.select("track_id", "any"), "track_id", "left").where("any is null or any >= rank")
               .groupBy("rank").agg(F.min("track_id").alias("track_id")))
    rest = stored(names.join(by_name, "rank", "left_anti"), "names-without-match")
    by_prefix, dealt2 = _deal(rest.where("prefix is not null").select(F.col("prefix").alias("group"), "rank"),
                              tracks.select(F.col("prefix").alias("group"), "track_id", F.col("other2").alias("other"), F.col("dealt2").alias("dealt")))
    by_prefix = stored(by_prefix, "names-by-prefix")
    left = rest.join(by_prefix, "rank", "left_anti").select(F.lit("").alias("group"), "rank")
    by_turn, dealt3 = _deal(left, tracks.select(F.lit("").alias("group"), "track_id", F.col("other3").alias("other"), F.col("dealt3").alias("dealt")))

    tiers = [found.select("rank", F.lit(tier).alias("tier"), "track_id") for tier, found in enumerate((by_name, by_prefix, by_turn), 1)]
    counts = (tracks.select("track_id", "prefix").join(dealt2.withColumnRenamed("dealt", "dealt2"), "track_id")
              .join(dealt3.withColumnRenamed("dealt", "dealt3"), "track_id"))
    return stored(tiers[0].union(tiers[1]).union(tiers[2]), "choices"), stored(counts, "tracks-dealt")


def _state(table: DataFrame) -> tuple:
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def assign_tracks(devices: DataFrame, points: DataFrame) -> DataFrame:
    """One row per trail that moving devices are registered for: trail, track_id, tier.

    Names choose in the order of their characters. Each takes, of the tracks not yet taken, the lowest whose name contains it
    (tier 1), else the lowest whose name starts with its first four letters (2), else the lowest left (3); without any left,
    track_id and tier are null. A track without a name is called 'unnamed'.
    """
    names = stored(wanted_names(devices), "wanted-names")
    # Tracks that start with a shorter name contain it too, so a second look would find nothing new.
    prefix = F.when(F.length("wanted") >= PREFIX_LETTERS, F.substring("wanted", 1, PREFIX_LETTERS))
    called = points.groupBy("track_id").agg(F.min("track").alias("track")).select(
        "track_id", F.coalesce(name_key("track"), F.lit("unnamed")).alias("called"))
    called = stored(called, "track-names")
    lengths = [r[0] for r in names.select(F.length("wanted")).distinct().collect()]
    if not lengths:
        return names.select("trail", F.lit(None).cast("long").alias("track_id"), F.lit(None).cast("int").alias("tier"))
    found = substrings(called, "called", lengths, ["track_id"])
    likes = stored(names.join(found, names["wanted"] == found["sub"]).select("rank", "track_id"), "tracks-by-name")

    ranks = names.select("rank", prefix.alias("prefix"))
    tracks = called.select("track_id", F.substring("called", 1, PREFIX_LETTERS).alias("prefix"),
                           F.lit(0).cast("long").alias("dealt2"), F.lit(0).cast("long").alias("dealt3"))
    choices, before = devices.sparkSession.createDataFrame([], _CHOICES), None
    while True:
        choices, tracks = _round(ranks, likes, choices, tracks)
        now = _state(choices), _state(tracks)
        if now == before:
            break
        before = now
    return names.join(choices, "rank", "left").select("trail", "track_id", "tier")

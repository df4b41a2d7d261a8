"""Playing styles: teams grouped by where on the pitch they have the ball."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.pitch import GRID_X, GRID_Y, clamp, pitch_bin
from touchline.operators.seasons import match_filing
from touchline.sources.sinks import materialise

STYLES = 6
MAX_PASSES = 1000
#: Decimals to which the groups' means are kept, so that the order of additions makes no difference.
_DECIMALS = 13


def touch_profiles(staged_events: DataFrame, match_dim: DataFrame) -> DataFrame:
    """Each team season's `touches` and `profile`: the share of them in each of the 30 start zones.

    Rows with equal ``id`` are one event.  A match filed under several seasons counts in each, an unlisted one
    under a NULL competition and season.
    """
    zone = (pitch_bin(clamp("x"), GRID_X) - 1) * GRID_Y + pitch_bin(clamp("y"), GRID_Y)
    touches = staged_events.where("is_touch AND match_id IS NOT NULL AND team_id IS NOT NULL").dropDuplicates(["match_id", "id"])
    names = [f"zone_{number}" for number in range(1, GRID_X * GRID_Y + 1)]
    played = touches.withColumn("zone", zone).groupBy("match_id", "team_id").agg(
        *[F.count_if(F.col("zone") == number).alias(name) for number, name in enumerate(names, 1)])
    totals = (played.join(match_filing(match_dim), F.col("match_id") == F.col("f_match_id"), "left")
              .groupBy("competition_name", "season_name", "team_id").agg(*[F.sum(name).alias(name) for name in names]))
    all_ = sum((F.col(name) for name in names[1:]), F.col(names[0]))
    return (totals.withColumn("touches", all_)
            .select("competition_name", "season_name", "team_id", "touches", F.array(*[F.col(name) / F.col("touches") for name in names]).alias("profile")))


def _distances(centres: list[list[float]]) -> Column:
    """The distance of `profile` to each centre."""
    apart = lambda centre: F.sqrt(F.aggregate(F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda sum_, x: sum_ + x))
    return F.transform(F.array(*[F.array(*map(F.lit, centre)) for centre in centres]), apart)


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> tuple[float, list[float]]:
    """The largest distance of a profile to its nearest centre, and that profile."""
    found = profiles.agg(F.max(F.struct(F.array_min(_distances(centres)).alias("distance"), "profile")).alias("far")).first()["far"]
    return found["distance"], list(found["profile"])


def playing_styles(profiles: DataFrame, styles: int = STYLES) -> DataFrame:
    """`profiles` (with `profile`) in groups, each profile in that with the nearest mean: `style` (from 1) and `distance` to the mean.

    The groups start at profiles far from each other, so that clearly separate groups are found, and move to the
    means of their members until none changes.  With fewer different profiles than groups, each is its own.
    """
    profiles = materialise(profiles)
    if profiles.isEmpty():
        return profiles.select("*", F.lit(1).alias("style"), F.lit(0.0).alias("distance")).drop("profile")
    width = len(profiles.first()["profile"])
    _, first = _farthest(profiles, [[1 / width] * width])
    centres = [first]
    while len(centres) < styles:
        distance, profile = _farthest(profiles, centres)
        if not distance:
            break
        centres.append(profile)
    for _ in range(MAX_PASSES):
        distances = _distances(centres)
        grouped = profiles.withColumn("distances", distances).withColumn("distance", F.array_min("distances")).withColumn(
            "style", F.array_position("distances", F.col("distance")).cast("int"))
        means = {row["style"]: [round(value, _DECIMALS) for value in row[1:]] for row in grouped.groupBy("style").agg(
            *[F.avg(F.get("profile", F.lit(number))).alias(f"mean_{number}") for number in range(width)]).collect()}
        moved = [means.get(style) for style in range(1, len(centres) + 1)]
        if None in moved:  # a group that lost all members starts again at the profile farthest from the others
            moved[moved.index(None)] = _farthest(profiles, [centre for centre in moved if centre])[1]
            moved = [centre or old for centre, old in zip(moved, centres)]
        if max(abs(new - old) for pair in zip(moved, centres) for new, old in zip(*pair)) <= 10 ** -_DECIMALS * 2:
            return grouped.drop("profile", "distances").select(*[name for name in profiles.columns if name != "profile"], "style", "distance")
        centres = moved
    raise RuntimeError("the playing styles did not settle")

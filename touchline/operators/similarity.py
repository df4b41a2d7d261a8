"""Players with the most similar playing style.

A player's profile is ten rates per touch, standardised over all players.  The nearest
profiles are found exactly: equal profiles are searched once, profiles are dealt into blocks
of neighbours, and a profile meets only those blocks whose box reaches within the distance
of the neighbours that its own block holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.sinks import materialise

STYLE_METRICS = ["passes_attempted", "passes_completed", "progressive_passes", "dribbles_completed", "shots_total",
                 "goals", "tackles", "interceptions", "clearances", "aerials_won"]

#: Profiles in a block, about, and profiles on which the blocks' borders are fitted, at most about.
BLOCK_PROFILES, SAMPLE_PROFILES = 1000, 50_000


def style_profiles(player_summary: DataFrame) -> DataFrame:
    """`player_id` and `profile`: the standardised rates of each player with touches, over all matches."""
    totals = (player_summary.where("player_id IS NOT NULL").groupBy("player_id")
              .agg(F.sum("touches").alias("touches"), *[F.sum(name).alias(name) for name in STYLE_METRICS]).where("touches > 0"))
    rates = materialise(totals.select("player_id", *[(F.coalesce(name, F.lit(0)) / F.col("touches")).alias(name) for name in STYLE_METRICS]))
    spread = rates.agg(*[F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation"), (F.min(name) < F.max(name)).alias("differs"))
                         .alias(name) for name in STYLE_METRICS]).first()
    scaled = [(F.col(name) - spread[name]["mean"]) / spread[name]["deviation"] if spread[name]["differs"] else F.lit(0.0)
              for name in STYLE_METRICS]
    return rates.select("player_id", F.array(*scaled).alias("profile"))


def _borders(sample: np.ndarray, most: int) -> tuple | None:
    """A tree of (dimension, middle, lower part, upper part) with at most `most` of the sample in a leaf, where values differ."""
    if len(sample) <= most:
        return None
    for dimension in np.argsort(-sample.std(0), kind="stable"):
        middle = np.median(sample[:, dimension])
        above = sample[:, dimension] > middle
        if above.any():
            return int(dimension), float(middle), _borders(sample[~above], most), _borders(sample[above], most)
    return None


def _blocks_of(profiles: np.ndarray, tree: tuple | None, name: int = 1) -> np.ndarray:
    """The leaf of each profile; the parts of block n are 2 n and 2 n + 1."""
    if tree is None or not len(profiles):
        return np.full(len(profiles), name)
    dimension, middle, lower, upper = tree
    above = profiles[:, dimension] > middle
    found = np.empty(len(profiles), dtype=np.int64)
    found[~above] = _blocks_of(profiles[~above], lower, 2 * name)
    found[above] = _blocks_of(profiles[above], upper, 2 * name + 1)
    return found


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data).reshape(rows, -1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(left), len(right)))
    for dimension in range(left.shape[1]):
        squares += (left[:, dimension, None] - right[None, :, dimension]) ** 2
    return np.sqrt(squares)


def nearest_profiles(profiles: DataFrame, k: int, block_profiles: int = BLOCK_PROFILES) -> DataFrame:
    """Each player's `k` nearest others (all, if fewer): `player_id`, `rank`, `similar_player_id`, `distance`.

    `profiles` has one `player_id` and `profile` per row.  Equal distances go to the smaller id.
    """
    spark = profiles.sparkSession
    smallest = F.row_number().over(Window.partitionBy("profile").orderBy("player_id"))
    distinct = materialise(profiles.withColumn("place", smallest).where(F.col("place") <= k + 1)
                           .groupBy("profile").agg(F.array_sort(F.collect_list("player_id")).alias("ids")))
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "player_id bigint, rank int, similar_player_id bigint, distance double")
    drawn = distinct.where(F.pmod(F.xxhash64("profile"), F.lit(1_000_000)) <= SAMPLE_PROFILES * 1_000_000 // total)
    sample = np.array([row["profile"] for row in drawn.select("profile").collect()]).reshape(-1, len(distinct.first()["profile"]))
    tree = _borders(sample, max(1, len(sample) * block_profiles // total))

    @F.pandas_udf("bigint")
    def block_of(rows: pd.Series) -> pd.Series:
        return pd.Series(_blocks_of(np.stack(rows), tree) if len(rows) else [], dtype="int64")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        """A block as one row, with the distance within which each profile has k others in its block."""
        own = np.stack(rows["profile"])
        near = np.sort(_distances(own, own), axis=1)[:, k] if len(own) > k else np.full(len(own), np.inf)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [[list(ids) for ids in rows["ids"]]], "profiles": [own.tobytes()],
                             "reach": [near.tolist()], "low": [own.min(0).tolist()], "high": [own.max(0).tolist()]})

    # Blocks that the borders can't split far enough are cut by hash, so that no task gets a larger one.
    placed = distinct.withColumn("leaf", block_of("profile"))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (4 * block_profiles)).alias("cuts"))
    dealt = placed.join(F.broadcast(sizes), "leaf").withColumn("block", F.xxhash64("leaf", F.pmod(F.xxhash64("profile"), "cuts")))
    blocks = materialise(dealt.groupBy("block").applyInPandas(
        pack, "block bigint, ids array<array<bigint>>, profiles binary, reach array<double>, low array<double>, high array<double>"))
    boxes = blocks.select("block", "low", "high").toPandas()  # a row for each block
    low, high = np.stack(boxes["low"]), np.stack(boxes["high"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """To each block, the profiles of others that may have neighbours there."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, first = _matrix(row.profiles, len(row.ids)), np.array([ids[0] for ids in row.ids])
                for number, block in enumerate(boxes["block"]):
                    gap = np.maximum(np.maximum(low[number] - own, own - high[number]), 0)
                    wanted = np.sqrt((gap ** 2).sum(1)) <= np.asarray(row.reach) * (1 + 1e-9)
                    if wanted.any():
                        yield pd.DataFrame({"block": [block], "keys": [first[wanted]], "asked": [own[wanted].tobytes()]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The k + 1 nearest players of a block for each profile, itself included."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                away = _distances(_matrix(row.asked, len(row.keys)), _matrix(row.profiles, len(row.ids)))
                players, repeats = np.concatenate(list(row.ids)).astype(np.int64), [len(ids) for ids in row.ids]
                for key, own in zip(row.keys, away):
                    own = np.repeat(own, repeats)
                    best = np.lexsort((players, own))[:k + 1]
                    yield pd.DataFrame({"key": key, "similar_player_id": players[best], "distance": own[best]})

    found = (blocks.select("ids", "profiles", "reach").mapInPandas(send, "block bigint, keys array<bigint>, asked binary")
             .join(blocks.select("block", "ids", "profiles"), "block").select("keys", "asked", "ids", "profiles")
             .mapInPandas(compare, "key bigint, similar_player_id bigint, distance double"))
    rank = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("distance", "similar_player_id"))
    best = found.withColumn("rank", rank("key")).where(F.col("rank") <= k + 1).drop("rank")
    keys = distinct.select("profile", F.col("ids")[0].alias("key"))
    return (profiles.join(keys, "profile").join(best, "key").where("similar_player_id <> player_id")
            .withColumn("rank", rank("player_id")).where(F.col("rank") <= k)
            .select("player_id", "rank", "similar_player_id", "distance"))

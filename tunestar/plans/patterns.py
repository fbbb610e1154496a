"""What often goes together: songs within a session, and paths through the pages of the service."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.udfs import HASHES, PLANES, set_sketches
from tunestar.plans.builders import songplay_rows
from tunestar.plans.star import facts
from tunestar.session import materialize

# The miners round a share up to a number of sessions; this keeps them from rounding past the exact limit.
SLACK = 1e-9
# No path is this long, so paths of every length are found.
LONGEST_PATH = 1_000_000


def session_song_rules(events: DataFrame, songs: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """Rules from songs heard in a session to a further song, with their confidence and lift.

    The song sets that at least ``min_support`` of all sessions hold are written first.
    """
    sessions = facts(events, songs).groupBy("user_id", "session_id").agg(F.collect_set("song_id").alias("items"))
    sessions = materialize(sessions.select("items"), "session-songs")
    total = sessions.count()
    frequent = FPGrowth(itemsCol="items", minSupport=max(min_support - SLACK, 0)).fit(sessions).freqItemsets
    sets = frequent.where(F.col("freq") >= min_support * total).select(F.array_sort("items").alias("items"), F.col("freq").alias("sessions"))
    sets = materialize(sets, "frequent-song-sets")
    # Every part of a frequent set is frequent too, so all counts are in the table.
    rules = sets.where(F.size("items") > 1).select("items", "sessions", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    heard = sets.select(F.col("items").alias("antecedent"), F.col("sessions").alias("heard"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("sessions").alias("alone"))
    confidence = F.col("sessions") / F.col("heard")
    return (
        rules.join(heard, "antecedent").join(single, "consequent").where(confidence >= min_confidence)
        .select("antecedent", "consequent", "sessions", confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(total))).alias("lift"))
    )


def frequent_page_paths(events: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Lists of pages that at least ``min_share`` of all sessions visit in that order, other pages between them allowed."""
    visits = events.where("userId <> ''").distinct().select("userId", "sessionId", "ts", "itemInSession", "page")
    ordered = F.array_sort(F.collect_list(F.struct("ts", "itemInSession", "page")))["page"]
    sessions = visits.groupBy("userId", "sessionId").agg(ordered.alias("pages"))
    # Equal pages in direct succession count as one.
    turns = F.filter("pages", lambda page, i: (i == 0) | (page != F.get("pages", i - 1)))
    sessions = materialize(sessions.select(F.transform(turns, lambda page: F.array(page)).alias("sequence")), "page-sequences")
    total = sessions.count()
    if not total:
        return sessions.select(F.flatten("sequence").alias("path"), F.lit(0).cast("bigint").alias("sessions"), F.lit(0.0).alias("share"))
    miner = PrefixSpan(minSupport=max(min_share - SLACK, 0), maxPatternLength=LONGEST_PATH)
    share = F.col("freq") / F.lit(total)
    found = miner.findFrequentSequentialPatterns(sessions).where(F.col("freq") >= min_share * total)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), share.alias("share"))


def band_rows(min_similarity: float) -> int:
    """How many MinHash values form a band, so that at least 95% of the pairs at ``min_similarity`` agree in some band."""
    return next((r for r in (3, 2) if 1 - (1 - min_similarity**r) ** (HASHES // r) >= 0.95), 1)


def matching_accounts(events: DataFrame, songs: DataFrame, min_songs: int = 5, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of listeners who play much the same songs, with the songs they share of all that either plays.

    Listeners meet in a bucket if the MinHash values of their song sets agree in a whole band. Pairs whose sizes or
    sketches rule out ``min_similarity`` are dropped as they meet, and the others are confirmed on the full sets.
    Over nine tenths of all such pairs are found.
    """
    heard = songplay_rows(events, songs).where("user_id IS NOT NULL").select("user_id", "song_id").distinct()
    heard = heard.groupBy("user_id").agg(F.collect_list("song_id").alias("songs"))
    heard = materialize(heard.where(F.size("songs") >= min_songs), "listener-songs")
    hashes = F.transform("songs", lambda song: F.xxhash64(song))
    sketched = heard.select("user_id", F.size("songs").alias("n"), set_sketches(band_rows(min_similarity))(hashes).alias("s"))
    words_each = HASHES // 64
    words = [F.col("s.sketch")[i].alias(f"w{i}") for i in range(PLANES * words_each)]
    buckets = materialize(sketched.select("user_id", "n", *words, F.explode("s.buckets").alias("bucket")), "listener-buckets")
    others = buckets.select("bucket", *[F.col(c).alias(f"other_{c}") for c in buckets.columns if c != "bucket"])
    # A MinHash value differs where either of its bits does. Equal values are as frequent as common songs, others agree by chance.
    differing = [reduce(Column.bitwiseOR, (F.col(f"w{i + k * words_each}").bitwiseXOR(F.col(f"other_w{i + k * words_each}")) for k in range(PLANES))) for i in range(words_each)]
    share = (1 - min_similarity) * (1 - 0.5**PLANES)
    most = HASHES * share + 3 * (HASHES * share * (1 - share)) ** 0.5
    alike = (F.least("n", "other_n") >= min_similarity * F.greatest("n", "other_n")) & (reduce(Column.__add__, map(F.bit_count, differing)) <= most)
    pairs = buckets.join(others, "bucket").where((F.col("user_id") < F.col("other_user_id")) & alike)
    pairs = pairs.select("user_id", "other_user_id").distinct()
    others = heard.select(F.col("user_id").alias("other_user_id"), F.col("songs").alias("other_songs"))
    common = F.size(F.array_intersect("songs", "other_songs")).cast("bigint")
    both = pairs.join(heard, "user_id").join(others, "other_user_id").withColumn("common_songs", common)
    similarity = F.col("common_songs") / (F.size("songs") + F.size("other_songs") - F.col("common_songs"))
    return both.select("user_id", "other_user_id", "common_songs", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)

"""Catalogue songs for plays whose texts match none exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.udfs import folded
from tunestar.operators import plays_of, with_ids
from tunestar.session import materialize

MIN_SIMILARITY = 0.5


def with_trigrams(texts: DataFrame) -> DataFrame:
    """Distinct (text, grams): runs of three characters of the text, folded for loose comparison."""
    folds = texts.distinct().withColumn("folded", folded("text"))
    size = F.char_length("folded")
    starts = F.sequence(F.lit(1), F.greatest(size - 2, F.lit(1)))
    return folds.select("text", F.array_distinct(F.transform(starts, lambda i: F.substring("folded", i, 3))).alias("grams"))


def with_marks(texts: DataFrame, least: float) -> DataFrame:
    """Distinct texts with their trigrams, the rarest few of them and a checksum of 64 bits.

    Two texts that share at least ``least`` of their trigrams have one in common among the rarest few of either. Each
    trigram flips one bit of the checksum, so checksums differ in no more bits than texts do in trigrams.
    """
    grams = with_trigrams(texts)
    single = grams.select("text", F.explode("grams").alias("gram"))
    ranked = single.join(single.groupBy("gram").count(), "gram").groupBy("text").agg(
        F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("ranked"),
        F.expr("bit_xor(shiftleft(1L, CAST(pmod(xxhash64(gram), 64) AS INT)))").alias("bits"),
    )
    size = F.size("ranked")
    rare = F.slice(F.col("ranked.gram"), 1, (size - F.ceil(size * least - 1e-9) + 1).cast("int"))
    return ranked.select("text", F.col("ranked.gram").alias("grams"), rare.alias("rare"), "bits")


def similar_rows(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """All pairs of distinct ``left`` and ``right`` rows similar in each column, with the least of their similarities.

    Columns are texts and correspond by position. Rows meet where they share a rare trigram in every column at once, as
    many are similar in only one. Checksums then rule out most pairs before any trigrams are compared.
    """
    columns = range(len(left.columns))
    marks = []
    for a, b in zip(left.columns, right.columns):
        texts = left.select(F.col(a).alias("text")).unionAll(right.select(F.col(b).alias("text")))
        marks.append(materialize(with_marks(texts, least), "text-marks"))
    sides, keys = [], []
    for side, rows in enumerate((left, right)):
        marked = with_ids(rows.distinct(), f"id{side}")
        for i, column in enumerate(rows.columns):
            own = marks[i].select(F.col("text").alias(column), *(F.col(c).alias(f"{c}{side}{i}") for c in ("grams", "rare", "bits")))
            marked = marked.join(own.withColumn(f"size{side}{i}", F.size(f"grams{side}{i}")).hint("merge"), column)
        marked = materialize(marked, "marked-rows")
        sides.append(marked.select(f"id{side}", *rows.columns, *(f"grams{side}{i}" for i in columns)))
        for i in columns:
            marked = marked.withColumn(f"gram{i}", F.explode(f"rare{side}{i}")).drop(f"rare{side}{i}")
        narrow = [f"{c}{side}{i}" for i in columns for c in ("bits", "size")]
        keys.append(marked.select(F.xxhash64(*(f"gram{i}" for i in columns)).alias("key"), f"id{side}", *narrow))

    # These tables are far larger in memory than in their files, so none is sent to every task whole.
    pairs = keys[0].join(keys[1].hint("merge"), "key")
    for i in columns:
        apart = F.bit_count(F.col(f"bits0{i}").bitwiseXOR(F.col(f"bits1{i}")))
        pairs = pairs.where(apart <= (F.col(f"size0{i}") + F.col(f"size1{i}")) * ((1 - least) / (1 + least)) + 1e-9)
    pairs = pairs.select("id0", "id1").distinct()
    for side in (0, 1):
        pairs = pairs.join(sides[side].hint("merge"), f"id{side}")
    similarity = []
    for i in columns:
        common = F.size(F.array_intersect(f"grams0{i}", f"grams1{i}"))
        similarity.append(common / (F.size(f"grams0{i}") + F.size(f"grams1{i}") - common))
    smaller = F.least(*similarity) if len(similarity) > 1 else similarity[0]
    return pairs.select(*left.columns, *right.columns, smaller.alias("similarity")).where(F.col("similarity") >= least)


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b, similarity) of texts that share at least ``least`` of their trigrams."""
    return similar_rows(left.select(F.col("text").alias("a")), right.select(F.col("text").alias("b")), least)


def suggest_song_matches(events: DataFrame, songs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Catalogue songs whose title and artist name are both similar to the texts of unmatched plays."""
    known = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    texts = plays_of(events).where("song IS NOT NULL AND artist IS NOT NULL").select("song", "artist").distinct()
    texts = texts.join(known, ["song", "artist"], "left_anti")
    records = songs.select("title", "artist_name", "song_id").where("title IS NOT NULL AND artist_name IS NOT NULL").distinct()
    pairs = similar_rows(texts, records.select("title", "artist_name"), min_similarity)
    return pairs.join(records, ["title", "artist_name"]).groupBy("song", "artist", "song_id").agg(F.max("similarity").alias("similarity"))

"""The caller with the most similar contacts, to find second lines and customers who came back under a new number.

Two callers can only match over contacts that they share, so callers are joined
on contacts, rarest first. A rare contact has few callers and gives few pairs.
Most callers are settled by these: whoever they have not met shares only popular
contacts with them and so cannot come closer than the best match found. The
others meet over popular contacts, but as patterns: all callers with the same
popular contacts differ for a match only in how many contacts they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .graph import call_graph_rows

MIN_SHARED = 2


def _candidate(shared: Column, size: Column, other_size: Column, other: Column) -> Column:
    """Sorts the better match first: greater similarity, then the smaller number."""
    similarity = shared / (size + other_size - shared)
    return F.struct((-similarity).alias("rank"), other.alias("match"), shared.alias("shared"))


def _over_rare_contacts(contacts: DataFrame, callers: DataFrame) -> DataFrame:
    """(number, best) over all callers that share a rare contact with the number."""
    # Contacts of one caller make no pairs, and a caller matches no one over a single contact.
    able = callers.where(F.col("common") >= MIN_SHARED).select("number", (F.col("popular") > 0).alias("more"))
    rare = materialize(join_groups(contacts.where(F.col("common") & ~F.col("popular")).select("number", "contact"), able, "number"))
    # Most pairs share a single rare contact. They only count if both callers have popular contacts too.
    pairs = (
        rare.select("contact", F.col("number").alias("a"), F.col("more").alias("a_more"))
        .join(rare.select("contact", F.col("number").alias("b"), F.col("more").alias("b_more")), "contact")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b", (F.col("a_more") & F.col("b_more")).alias("more"))
        .agg(F.count(F.lit(1)).alias("rare"))
        .where(F.col("more") | (F.col("rare") >= MIN_SHARED))
        .drop("more")
    )
    one, other = (
        callers.select(F.col("number").alias(side), F.col("size").alias(f"{side}_size"), F.col("popular").alias(f"{side}_popular"))
        for side in "ab"
    )
    pairs = materialize(join_groups(join_groups(pairs, one, "a"), other, "b"))
    # Popular contacts in common are looked up from the side that has fewer of them.
    few = F.col("a_popular") <= F.col("b_popular")
    popular = contacts.where("popular").select("number", "contact")
    asked = pairs.where((F.col("a_popular") > 0) & (F.col("b_popular") > 0)).select(
        "a", "b", F.when(few, F.col("a")).otherwise(F.col("b")).alias("number"), F.when(few, F.col("b")).otherwise(F.col("a")).alias("many")
    )
    common = (
        asked.join(popular, "number")
        .join(popular.withColumnRenamed("number", "many"), ["many", "contact"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    shared = F.col("rare") + F.coalesce("common", F.lit(0))
    found = pairs.join(common, ["a", "b"], "left").withColumn("shared", shared).where(F.col("shared") >= MIN_SHARED)
    sides = [
        found.select(
            F.col(x).alias("number"), _candidate(F.col("shared"), F.col(f"{x}_size"), F.col(f"{y}_size"), F.col(y)).alias("best")
        )
        for x, y in ("ab", "ba")
    ]
    return sides[0].unionByName(sides[1]).groupBy("number").agg(F.min("best").alias("best"))


def _over_popular_contacts(contacts: DataFrame, callers: DataFrame, unsettled: DataFrame) -> DataFrame:
    """(number, best) for unsettled callers, over callers that share only popular contacts with them."""
    popular = contacts.where("popular")
    pattern = F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("contact")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "contact")).alias("b")
    )
    patterns = popular.groupBy("number").agg(pattern.alias("pattern")).where(F.col("pattern.n") >= MIN_SHARED)
    members = materialize(patterns.join(callers.select("number", "size"), "number"))
    # Of one pattern, the caller with the fewest contacts is the best match; the second serves the first itself.
    smallest = Window.partitionBy("pattern").orderBy("size", "number")
    nearest = materialize(members.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= 2))
    tokens = materialize(
        nearest.where(F.col("place") == 1).select("number", "pattern").join(popular.select("number", "contact"), "number").drop("number")
    )
    asking = materialize(members.join(unsettled.select("number"), "number", "left_semi"))
    asked = tokens.join(asking.select("pattern").distinct(), "pattern", "left_semi")
    met = (
        asked.join(tokens.withColumnRenamed("pattern", "other"), "contact")
        .groupBy("pattern", "other")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= MIN_SHARED)
    )
    others = nearest.select(F.col("pattern").alias("other"), F.col("number").alias("match"), F.col("size").alias("match_size"))
    offers = asking.select("pattern", "size").distinct().join(met, "pattern").join(others, "other").select(
        "pattern", "size", _candidate(F.col("shared"), F.col("size"), F.col("match_size"), F.col("match")).alias("best")
    )
    first = Window.partitionBy("pattern", "size").orderBy("best")
    offers = offers.withColumn("place", F.row_number().over(first)).where(F.col("place") <= 2).drop("place")
    return (
        asking.join(offers.hint("rebalance"), ["pattern", "size"])
        .where(F.col("best.match") != F.col("number"))
        .groupBy("number")
        .agg(F.min("best").alias("best"))
    )


def second_line_candidates(calls: DataFrame, popular_callers: int = 100) -> DataFrame:
    """Per caller the one with the most similar contacts: (number, match, shared, similarity).

    Similarity is the share of contacts in common among the distinct contacts
    of both; at least two must be shared. ``popular_callers`` is the number of
    callers from which a contact counts as popular: it changes the work, not the
    result.
    """
    pairs = call_graph_rows(calls).where(F.col("src") != F.col("dst")).select(F.col("src").alias("number"), F.col("dst").alias("contact")).distinct()
    pairs = materialize(pairs)
    n = F.count(F.lit(1))
    shared = pairs.groupBy("contact").agg((n > 1).alias("common"), (n > popular_callers).alias("popular"))
    contacts = materialize(join_groups(pairs, shared, "contact"))
    callers = materialize(
        contacts.groupBy("number").agg(n.alias("size"), F.count_if("common").alias("common"), F.count_if("popular").alias("popular"))
    )
    rare = materialize(_over_rare_contacts(contacts, callers))
    # Whoever shares only popular contacts with a caller shares at most all that the caller has.
    most = F.col("popular") / F.col("size")
    unsettled = callers.join(rare, "number", "left").where(
        (F.col("popular") >= MIN_SHARED) & F.coalesce(-F.col("best.rank") <= most, F.lit(True))
    )
    best = rare.unionByName(_over_popular_contacts(contacts, callers, unsettled)).groupBy("number").agg(F.min("best").alias("best"))
    return best.select("number", "best.match", "best.shared", (-F.col("best.rank")).alias("similarity"))

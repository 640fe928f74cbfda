"""Exact set similarity join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.joins import join_aggregate


def spanning_overlaps(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as `overlapping_sets`.

    Identical sets are deduplicated by a 128-bit checksum and linked to the one with the lowest id,
    which alone enters the similarity join. So n identical sets yield O(n) edges, not O(n^2).
    """
    md5_halves = [
        F.substring(F.md5(F.col("element").cast("string")), pos, 16) for pos in (1, 17)
    ]
    checksum = F.struct(
        F.count("*").alias("size"), *(F.bit_xor(F.xxhash64(h)) for h in md5_halves)
    )
    sets = (
        members.groupBy("set")
        .agg(checksum.alias("checksum"))
        .filter("checksum.size > 1")
    )
    canonical_ids = sets.groupBy("checksum").agg(F.min("set").alias("one"))
    id_mapping = storage.materialize(
        join_aggregate(sets, canonical_ids, ["checksum"]).select("one", "set")
    )
    canonical_members = members.join(id_mapping.filter("one = set"), "set", "left_semi")
    edges = overlapping_sets(canonical_members, min_jaccard).select("one", "other")
    return edges.union(id_mapping.filter("one != set"))


def overlapping_sets(
    members: DataFrame, min_jaccard: Fraction, sets_per_block: int = 1000
) -> DataFrame:
    """Find set pairs `one` < `other` with at least two `shared` elements that meet `min_jaccard`.

    `members` must contain distinct (`set`, `element`) rows; it is read several times.

    Uses prefix filtering. Two sets that share two elements still share one after each has withheld
    its most frequent element, so candidates are generated from the remaining elements only, and
    only between sets of comparable size. An element that occurs in a third of all sets is withheld
    by all of them and generates no pairs. Sets sharing any other frequent element are compared in
    blocks of `sets_per_block`, in separate tasks. One lookup per candidate then accounts for the
    withheld element.
    """
    frequencies = members.groupBy("element").agg(F.count("*").alias("popularity"))
    with_frequency = storage.materialize(
        join_aggregate(members, frequencies, ["element"])
    )
    set_stats = with_frequency.groupBy("set").agg(
        F.count("*").alias("size"),
        F.max(F.struct("popularity", "element")).alias("withheld"),
    )
    prefixes = join_aggregate(with_frequency, set_stats, ["set"]).filter(
        "element != withheld.element"
    )
    set_info = F.struct("withheld", "set", "size")
    num_blocks = F.ceil(F.col("popularity") / sets_per_block)
    salted = prefixes.select("element", F.pmod(F.xxhash64("set"), num_blocks), set_info)
    replicated = prefixes.select(
        "element", F.explode(F.sequence(F.lit(0), num_blocks - 1)), set_info
    )

    def meets_threshold(overlap: Column) -> Column:
        union_size = F.col("a.size") + F.col("b.size") - overlap
        return (overlap >= 2) & (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )

    # Since a < b, b's withheld element either equals a's withheld element or is not in a at all.
    candidates = (
        salted.toDF("element", "block", "a")
        .join(replicated.toDF("element", "block", "b"), ["element", "block"])
        .filter(
            (F.col("a") < F.col("b")) & meets_threshold(F.least("a.size", "b.size"))
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("seen"))
        .filter(meets_threshold(F.col("seen") + 1))
    )
    member_lookup = members.select(
        F.col("set").alias("holder"), F.col("element").alias("held")
    )
    b_contains_withheld = (F.col("holder") == F.col("b.set")) & (
        F.col("held") == F.col("a.withheld.element")
    )
    return (
        candidates.join(member_lookup, b_contains_withheld, "left")
        .withColumn("shared", F.col("seen") + F.col("held").isNotNull().cast("int"))
        .filter(meets_threshold(F.col("shared")))
        .select(
            F.least("a.set", "b.set").alias("one"),
            F.greatest("a.set", "b.set").alias("other"),
            "shared",
        )
    )

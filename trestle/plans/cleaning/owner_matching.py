"""Finding owners that are recorded under several spellings.

Candidates are names that agree once at most one letter is taken out of each, case
and blanks aside, so names are never compared all with all. Whether two candidates
are one owner is then weighed by probabilistic record linkage: of the candidates
with equally close spellings, how many share an address or parcel, and how many
would by chance. Both numbers come from the table. Sharing a value that few names
have is rarely chance, so it says more than sharing a common one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.sources import new_target, write_new_table

#: Pairs less likely than this to be one owner are not returned.
LEAST_PROBABILITY = 0.5
#: Steps in which rarity is counted for each halving of a value's share of names.
FINENESS = 4
#: Unrelated candidates imagined beside those of the table, since a small one may show none.
IMAGINED = 0.1

#: Slips, rarity of a shared address, rarity of a shared parcel; None where none is shared.
Pattern = tuple[int, int | None, int | None]


def folded_name(name: str) -> Column:
    """``name`` in upper case without any blanks."""
    return F.upper(F.regexp_replace(name, r"\s+", ""))


def name_candidates(sales: DataFrame) -> DataFrame:
    """Pairs of different names that agree with at most one letter taken out of each.

    That covers a letter changed, missing, extra or moved. Columns: owner_name,
    other_name (the larger), slips: 0, 1, or 2 for a moved letter or two slips.
    """
    names = sales.select("OwnerName", folded_name("OwnerName").alias("plain")).where("plain != ''").distinct()
    length = F.length("plain")
    shortened = F.transform(
        F.sequence(F.lit(1), length),
        lambda at: F.concat(F.substring(F.col("plain"), F.lit(1), at - 1), F.substring(F.col("plain"), at + 1, length)),
    )
    keyed = names.select("OwnerName", "plain", F.explode(F.array_distinct(F.array_append(shortened, F.col("plain")))).alias("key"))
    one = keyed.select(F.col("OwnerName").alias("owner_name"), F.col("plain").alias("one"), "key")
    other = keyed.select(F.col("OwnerName").alias("other_name"), F.col("plain").alias("other"), "key")
    pairs = one.join(other, "key").where("owner_name < other_name").select("owner_name", "other_name", "one", "other").distinct()
    return pairs.withColumn("slips", F.levenshtein("one", "other")).where(
        F.col("slips") * 3 <= F.greatest(F.length("one"), F.length("other"))
    ).select("owner_name", "other_name", "slips")


def shared_rarity(pairs: DataFrame, sales: DataFrame, col: str, name: str) -> tuple[DataFrame, dict[int | None, float]]:
    """Per pair that shares values of ``col``: how rare the rarest is, as ``name``.

    0 stands for a value that all names have; FINENESS steps halve the share of names
    that have it. Also returns how likely two unrelated names are to share a value of
    each rarity, and (None) to share none.
    """
    held = sales.where(F.col(col).isNotNull() & F.col("OwnerName").isNotNull()).select("OwnerName", F.col(col).alias("value")).distinct()
    everyone = max(sales.agg(F.count_distinct("OwnerName")).head()[0], 1)
    share = F.count(F.lit(1)) / F.lit(everyone)
    values = held.groupBy("value").agg(share.alias("share")).withColumn("rarity", F.round(-F.log2("share") * FINENESS).cast("int"))
    # One row per rarity, of which there are as many as the logarithm of the table allows.
    by_rarity = values.groupBy("rarity").agg(F.sum(F.col("share") * F.col("share")).alias("chance")).collect()
    chances: dict[int | None, float] = {row["rarity"]: row["chance"] for row in by_rarity}
    chances[None] = max(1 - sum(chances.values()), 0.01)
    one = held.select(F.col("OwnerName").alias("owner_name"), "value")
    other = held.select(F.col("OwnerName").alias("other_name"), "value")
    shared = pairs.select("owner_name", "other_name").join(one, "owner_name").join(other, ["other_name", "value"])
    rarest = shared.join(values, "value").groupBy("owner_name", "other_name").agg(F.max("rarity").alias(name))
    return rarest, chances


def match_probabilities(
    counts: Mapping[Pattern, int], by_address: Mapping[int | None, float], by_parcel: Mapping[int | None, float]
) -> dict[Pattern, float]:
    """How sure candidates of each pattern are one owner, given how many there are.

    Candidates that share nothing show how many unrelated names are as close in
    spelling. Of these, ``by_address`` and ``by_parcel`` expect some to share
    something by chance; what is seen beyond that are matches. Patterns that share
    nothing give no evidence and are left out.
    """
    found = {}
    for pattern, seen in counts.items():
        slips, address, parcel = pattern
        if address is None and parcel is None:
            continue
        unrelated = (counts.get((slips, None, None), 0) + IMAGINED) / (by_address[None] * by_parcel[None])
        found[pattern] = 1 - min(unrelated * by_address[address] * by_parcel[parcel] / seen, 1.0)
    return found


def matched_owner_names(sales: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """Pairs of names that probably mean one owner, and how sure that is.

    Names are only matched if they share a parcel or an address: spelling alone never
    suffices. NULL and blank names are left out.

    Columns: owner_name, other_name (the larger in binary order), match_probability.
    """
    spark = sales.sparkSession
    pairs = write_new_table(name_candidates(sales), new_target(spark, "name-candidates"))
    both, kinds = ["owner_name", "other_name"], ["slips", "address", "parcel"]
    addresses, by_address = shared_rarity(pairs, sales, "OwnerAddress", "address")
    parcels, by_parcel = shared_rarity(pairs, sales, "ParcelID", "parcel")
    compared = write_new_table(
        pairs.join(addresses, both, "left").join(parcels, both, "left"), new_target(spark, "name-comparisons")
    )
    counts = {tuple(row)[:3]: row["count"] for row in compared.groupBy(*kinds).count().collect()}
    judged = [(*pattern, sure) for pattern, sure in match_probabilities(counts, by_address, by_parcel).items() if sure >= least]
    scores = spark.createDataFrame(judged, "own_slips int, own_address int, own_parcel int, match_probability double")
    same = F.col("slips") == F.col("own_slips")
    for kind in kinds[1:]:
        same = same & F.col(kind).eqNullSafe(F.col(f"own_{kind}"))
    return compared.join(scores, same).select(*both, "match_probability")

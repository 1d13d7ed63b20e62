"""Provider successions: flags, chain resolution and merger-adjusted series.

When providers merge, the successor absorbs the predecessor's list, which in
raw series looks like sudden backlog growth at the successor. Restating the
history under successor codes removes those jumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.exact import share_pct
from waitwise.operators.transform import succession_entries
from waitwise.session import materialize
from waitwise.sources.tables import broadcast_if_bounded


def merger_flags(raw: DataFrame, successions: DataFrame, register_bound: int) -> DataFrame:
    """Every distinct provider code of the rows with its succession entry, if any."""
    codes = raw.where(F.col("provider_code").isNotNull()).select("provider_code").distinct()
    entries = broadcast_if_bounded(succession_entries(successions), register_bound)
    joined = codes.join(entries, codes["provider_code"] == entries["predecessor_code"], "left")
    return joined.select(
        "provider_code",
        F.col("predecessor_code").isNotNull().alias("is_pre_merger_code"),
        F.col("successor_code").alias("successor_org_code"),
        "change_type")


def _jump_to_the_end(links: DataFrame, n_links: int) -> DataFrame:
    """Follow ``links`` (code, next) from every code as far as they go: code, end, hops, more.

    Every round joins the jumps with themselves, which doubles their length, so a
    chain of n links takes about log2(n) rounds. ``more`` stays true where a walk
    goes round in a cycle: after ``n_links`` hops it still has not ended.
    """
    jumps = materialize(links.select("code", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")))
    reach = 1
    while True:
        onward = jumps.select(F.col("code").alias("_code"), F.col("end").alias("_end"), F.col("hops").alias("_hops"))
        longer = jumps.join(onward, F.col("end") == F.col("_code"), "left")
        if reach >= n_links or longer.where(F.col("_code").isNotNull()).isEmpty():
            return longer.select("code", "end", "hops", F.col("_code").isNotNull().alias("more"))
        jumps = materialize(longer.select("code", F.coalesce("_end", "end").alias("end"),
                                          (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops")))
        reach *= 2


def resolve_successor_chains(successions: DataFrame, register_bound: int) -> DataFrame:
    """Follow each predecessor's succession links to the code that finally answers for it.

    A walk moves along links with a non-null successor until the current code
    has no such link. ``ends_in_closure``: the stopping code's own link is a
    closure. A walk that reaches a code it visited before stops there with
    ``cyclic`` true and a null ``final_code``. ``register_bound`` is at least the
    number of links.
    """
    entries = materialize(succession_entries(successions).select(
        F.col("predecessor_code").alias("code"), F.col("successor_code").alias("next")))
    links = entries.where(F.col("next").isNotNull())
    walks = materialize(_jump_to_the_end(links, register_bound))
    # The many hops of an endless walk lead into its cycle, and from every code of the cycle to another one of it.
    on_cycle = materialize(walks.where("more").select("end").distinct())
    if on_cycle.isEmpty():
        cyclic = walks.where("more").select("code", "hops")
    else:
        cyclic = _hops_until_revisit(links, walks.where("more").select("code"), on_cycle, register_bound)
    closures = entries.where(F.col("next").isNull()).select(F.col("code").alias("closed"))
    ended = entries.join(walks.where("NOT more"), "code", "left").join(cyclic.select("code"), "code", "left_anti").select(
        "code", F.coalesce("end", "code").alias("final_code"), F.coalesce("hops", F.lit(0)).cast("int").alias("hops"))
    ended = ended.join(closures, ended["final_code"] == closures["closed"], "left").select(
        F.col("code").alias("predecessor_code"), "final_code", "hops", F.col("closed").isNotNull().alias("ends_in_closure"),
        F.lit(False).alias("cyclic"))
    return ended.unionByName(cyclic.select(
        F.col("code").alias("predecessor_code"), F.lit(None).cast("string").alias("final_code"), F.col("hops").cast("int"),
        F.lit(False).alias("ends_in_closure"), F.lit(True).alias("cyclic")))


def _hops_until_revisit(links: DataFrame, endless: DataFrame, on_cycle: DataFrame, n_links: int) -> DataFrame:
    """Hops of each endless walk up to the first code that it visits again: those into its cycle and once around it."""
    cycle = on_cycle.select(F.col("end").alias("code"))
    around = links.join(cycle, "code", "left_semi")
    # The least code of a cycle names it; the codes with one name are the cycle.
    least = materialize(around.select("code", "next", F.least("code", "next").alias("name")))
    reach = 1
    while reach < n_links:
        onward = least.select(F.col("code").alias("next"), F.col("next").alias("_next"), F.col("name").alias("_name"))
        least = materialize(least.join(onward, "next").select("code", F.col("_next").alias("next"), F.least("name", "_name").alias("name")))
        reach *= 2
    lengths = least.groupBy("name").agg(F.count(F.lit(1)).alias("length"))
    length_of = least.join(lengths, "name").select(F.col("code").alias("entry"), "length")
    # Without the links of the cycles, a walk ends where it enters one.
    entries = _jump_to_the_end(links.join(endless, "code", "left_semi").join(cycle, "code", "left_anti"), n_links)
    into = entries.select("code", F.col("end").alias("entry"), "hops").unionByName(
        cycle.select("code", F.col("code").alias("entry"), F.lit(0).cast("long").alias("hops")))
    return into.join(length_of, "entry").select("code", (F.col("hops") + F.col("length")).alias("hops"))


ADJUSTED_KEYS = ["provider_code", "specialty_code", "rtt_part", "period_date"]


def merger_adjusted_series(facts: DataFrame) -> DataFrame:
    """Monthly facts restated under successor codes (one step, whole history).

    One row per (adjusted provider, specialty, part, month) with summed
    counts, the exact share within 18 weeks and the number of original codes.
    """
    adjusted = facts.withColumn("_orig", F.col("provider_code")).withColumn(
        "provider_code", F.coalesce(F.col("successor_org_code"), F.col("provider_code")))
    g = adjusted.groupBy(*ADJUSTED_KEYS).agg(
        F.sum("total_waiting").alias("total_waiting"),
        F.sum("gt18_weeks").alias("gt18_weeks"),
        F.sum("gt52_weeks").alias("gt52_weeks"),
        F.sum("within_18_weeks").alias("within_18_weeks"),
        F.count_distinct("_orig").alias("n_source_codes"))
    return g.select(*ADJUSTED_KEYS, "total_waiting", "gt18_weeks", "gt52_weeks", "within_18_weeks",
                    share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "even").alias("pct_within_18wk"),
                    "n_source_codes")


def adjusted_backlog_growth(adjusted: DataFrame) -> DataFrame:
    """Month-on-month growth over the merger-adjusted series (all parts in one sequence)."""
    seq = Window.partitionBy("provider_code", "specialty_code").orderBy("period_date", "rtt_part")
    prev = F.lag("total_waiting").over(seq)
    return adjusted.select(*ADJUSTED_KEYS, "total_waiting",
                           F.when(prev != 0, (F.col("total_waiting") / prev - F.lit(1.0)) * F.lit(100.0))
                           .alias("backlog_mom_pct"))

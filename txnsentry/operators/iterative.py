"""Operators that iterate to a fixed point.

Each round is a DataFrame plan; the driver only decides whether to go on, from
a count.  Every round's state is cut from its lineage with a reliable
``checkpoint()`` into the cluster's checkpoint folder, so plans stay small and
a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.exact import cents, outside_band
from txnsentry.operators.baseline import debit_stats, is_debit
from txnsentry.operators.skew import DEFAULT_TARGET_ROWS, hot_from_counts, salted_join
from txnsentry.session import ensure_checkpoint_dir


def iterative_trimmed_outliers(txn: DataFrame, k: float = 2.0) -> DataFrame:
    """Repeatedly remove debits outside ``k`` deviations of the remaining debits.

    Only accounts that lost a debit in a round can change in the next, so each
    round rescans only those accounts' remaining debits.
    """
    ensure_checkpoint_dir(txn.sparkSession)
    remaining = txn.where(is_debit()).select(
        "account_number", "tran_number", "transaction_amount", "transaction_type").checkpoint()
    removed_parts = []
    active = remaining
    round_no = 0
    while True:
        round_no += 1
        stats = debit_stats(active)
        scored = active.join(stats, "account_number")
        out = outside_band(cents(F.col("transaction_amount")), F.col("n"), F.col("S"), F.col("Q"), k)
        flagged = scored.select("account_number", "tran_number", "transaction_amount",
                                "transaction_type", out.alias("_out")).checkpoint()
        removed = flagged.where("_out").drop("_out")
        if removed.isEmpty():
            break
        removed_parts.append(removed.select("account_number", "tran_number", "transaction_amount",
                                            F.lit(round_no).alias("round")))
        touched = removed.select("account_number").distinct()
        active = flagged.where(~F.col("_out")).drop("_out") \
            .join(touched, "account_number", "left_semi").checkpoint()
    if not removed_parts:
        schema = "account_number bigint, tran_number int, transaction_amount decimal(10,2), round int"
        return txn.sparkSession.createDataFrame([], schema)
    result = removed_parts[0]
    for part in removed_parts[1:]:
        result = result.unionByName(part)
    return result


def connected_components(edges: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Connected components of an undirected graph given as ``(u, v)`` long pairs.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set stops
    changing; every vertex then points at the smallest vertex of its component.
    Vertices with more than ``target_rows`` neighbours are spread over several tasks.
    Returns ``vertex``, ``component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct().checkpoint()
    while True:
        after_large = _large_star(current, target_rows).checkpoint()
        after_small = _small_star(after_large, target_rows).checkpoint()
        stable = (after_small.join(current, ["u", "v"], "left_anti").isEmpty()
                  and current.join(after_small, ["u", "v"], "left_anti").isEmpty())
        current = after_small
        if stable:
            break
    # At the fixed point each edge joins a vertex to its component's minimum.
    pointed = current.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
    roots = current.select(F.col("u").alias("vertex"), F.col("u").alias("component"))
    return pointed.unionByName(roots).groupBy("vertex").agg(F.min("component").alias("component"))


def _both_directions(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_least(links: DataFrame, least: DataFrame, target_rows: int) -> DataFrame:
    """Links of ``u`` with its least neighbour ``m``; ``least`` also counts the links."""
    hot = hot_from_counts(least, ["u"], "links", target_rows)
    return salted_join(links, least.drop("links"), ["u"], ["v"], hot=hot)


def _large_star(e: DataFrame, target_rows: int) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the minimum of ``u``'s closed neighbourhood."""
    sym = _both_directions(e)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("links"))
    out = _with_least(sym.where(F.col("v") > F.col("u")), mins, target_rows) \
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame, target_rows: int) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the minimum of those."""
    sym = _both_directions(e)
    lower = sym.where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("links"))
    linked = _with_least(lower, mins, target_rows).select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_link = mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = linked.unionByName(self_link)
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()


def _with_sizes(comps: DataFrame, target_rows: int) -> DataFrame:
    """Components with their number of vertices as ``size``."""
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    hot = hot_from_counts(sizes, ["component"], "size", target_rows)
    return salted_join(comps, sizes, ["component"], ["vertex"], hot=hot)


def shared_merchant_components(txn: DataFrame, min_accounts: int = 2, max_accounts: int = 5,
                               target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Accounts linked through small merchants (used by 2 to 5 accounts), grouped into components.

    Each small merchant links its accounts as a star around its smallest
    account, which keeps connectivity without emitting every pair.
    """
    usage = txn.where(F.col("merchant_number").isNotNull()) \
        .select("merchant_number", "account_number").distinct()
    sizes = usage.groupBy("merchant_number").agg(F.count(F.lit(1)).alias("accounts"),
                                                 F.min("account_number").alias("hub"))
    small = sizes.where(F.col("accounts").between(min_accounts, max_accounts))
    hot = hot_from_counts(sizes, ["merchant_number"], "accounts", target_rows)
    edges = salted_join(usage, small, ["merchant_number"], ["account_number"], hot=hot) \
        .where(F.col("account_number") != F.col("hub")) \
        .select(F.col("hub").alias("u"), F.col("account_number").alias("v"))
    return _with_sizes(connected_components(edges, target_rows), target_rows).select(
        F.col("vertex").alias("account_number"), "component", "size")


def holder_identity_groups(accounts: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Accounts whose holders share a social security number, e-mail address or mobile number.

    Numbers are compared by their digits alone and addresses without outer spaces and
    case; a value with nothing left links nothing.  The accounts of a value are linked
    as a star around the smallest one.  ``shared`` names the columns that an account
    has in common with another; the values themselves are not returned.
    """
    digits = lambda name: F.regexp_replace(name, "[^0-9]", "")
    compared = {"email_address": F.lower(F.trim("email_address")), "mobile_number": digits("mobile_number"), "ssn": digits("ssn")}
    values = accounts.select("account_number", F.explode(F.array(*[
        F.struct(F.lit(name).alias("kind"), value.alias("value")) for name, value in compared.items()])).alias("_v")) \
        .select("account_number", "_v.*").where(F.col("value") != "").distinct()
    holders = values.groupBy("kind", "value").agg(F.min("account_number").alias("hub"), F.count(F.lit(1)).alias("holders"))
    hot = hot_from_counts(holders, ["kind", "value"], "holders", target_rows)
    linked = salted_join(values, holders.where("holders > 1").drop("holders"), ["kind", "value"], ["account_number"], hot=hot)
    groups = _with_sizes(connected_components(linked.select(F.col("hub").alias("u"), F.col("account_number").alias("v")), target_rows), target_rows)
    shared = linked.groupBy("account_number").agg(F.array_sort(F.collect_set("kind")).alias("shared"))
    return shared.join(groups.withColumnRenamed("vertex", "account_number"), "account_number").select(
        "account_number", F.col("component").alias("group_id"), F.col("size").alias("accounts"), "shared")

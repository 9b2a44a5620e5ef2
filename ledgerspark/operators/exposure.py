"""Exposure to groups of connected borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.components import smallest_linked
from ledgerspark.operators.skew import join_groups


def _links(deals: DataFrame) -> DataFrame:
    """Edges from each client to the smallest client that shares an account with it."""
    pairs = deals.select("account_rk", "client_rk").dropna().distinct().checkpoint()
    hubs = pairs.groupBy("account_rk").agg(F.min("client_rk").alias("hub"), F.count(F.lit(1)).alias("clients"))
    joined = join_groups(pairs, hubs.where("clients > 1"), "account_rk", "clients", pairs.count(), F.xxhash64("client_rk"))
    return joined.where("hub < client_rk").select(F.col("client_rk").alias("a"), F.col("hub").alias("b"))


def _current_deals(deals: DataFrame) -> DataFrame:
    """Each deal's client and sum by its latest version; ties go to the largest sum, then to the smallest client."""
    rank = F.struct("effective_from_date", "deal_sum", F.col("client_rk").isNotNull().alias("known"),
                    F.bitwise_not("client_rk").alias("smallest"), "client_rk")
    return deals.groupBy("deal_rk").agg(F.max(rank).alias("v")).select("v.client_rk", "v.deal_sum")


def connected_borrower_exposure(deals: DataFrame) -> DataFrame:
    """Each client with its group and the group's clients, deals and total deal sum.

    Clients named for the same account, in any deal version, are linked, and a group is everyone reachable over such links.
    Its id is its smallest client. A NULL account links nobody.
    """
    groups = smallest_linked(_links(deals)).withColumnRenamed("node", "client_rk")
    own = _current_deals(deals).groupBy("client_rk").agg(F.count(F.lit(1)).alias("deals"), F.sum("deal_sum").alias("total"))
    clients = deals.select("client_rk").dropna().distinct().join(groups, "client_rk", "left").join(own, "client_rk", "left")
    clients = clients.select("client_rk", F.coalesce("root", "client_rk").alias("group_id"), "deals", "total").checkpoint()
    totals = clients.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_clients"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("group_deals"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(33,8)").alias("group_sum"),
    )
    return join_groups(clients.select("client_rk", "group_id"), totals, "group_id", "group_clients", clients.count(), F.xxhash64("client_rk"))

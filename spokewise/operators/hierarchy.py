"""The staff management hierarchy: chains to the top, report counts and team roll-ups.

The hierarchy is walked level by level with joins: each step moves every
unfinished walk one manager up.  The number of steps is the depth of the
hierarchy, not its size, and lineage is cut by a reliable checkpoint every
few steps so that deep hierarchies keep a short plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.money import rounded_ratio, round2
from spokewise.plans.measures import REVENUE, fulfillment_status, order_totals
from spokewise.schemas import Tables
from spokewise.session import checkpoint_dir

CHECKPOINT_EVERY = 4


def managers(staffs: DataFrame) -> DataFrame:
    """One row per distinct non-null staff id with its manager (smallest non-null manager id)."""
    return staffs.where(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.min("manager_id").alias("manager_id")
    )


def management_walks(staffs: DataFrame) -> DataFrame:
    """For each staff id: the ids visited walking up (``path``), how the walk ended and its depth.

    A walk stops when the manager is null, names no staff member
    (``broken_link``) or is already on the path (``in_cycle``).
    """
    spark = staffs.sparkSession
    edges = managers(staffs)
    up = edges.select(F.col("staff_id").alias("__m"), F.col("manager_id").alias("__next"))
    walks = edges.select(
        "staff_id",
        F.array("staff_id").alias("path"),
        F.col("manager_id").alias("next"),
        F.lit(False).alias("done"),
        F.lit(False).alias("broken_link"),
        F.lit(False).alias("in_cycle"),
    )
    step = 0
    while True:
        active = walks.where(~F.col("done"))
        if active.limit(1).count() == 0:
            break
        moved = active.join(up, F.col("next") == F.col("__m"), "left")
        stop_top = F.col("next").isNull()
        stop_broken = F.col("next").isNotNull() & F.col("__m").isNull()
        stop_cycle = F.col("__m").isNotNull() & F.array_contains("path", F.col("next"))
        finished = stop_top | stop_broken | stop_cycle
        advanced = moved.select(
            "staff_id",
            F.when(finished, F.col("path")).otherwise(F.concat("path", F.array("next"))).alias("path"),
            F.when(finished, F.col("next")).otherwise(F.col("__next")).alias("next"),
            finished.alias("done"),
            stop_broken.alias("broken_link"),
            stop_cycle.alias("in_cycle"),
        )
        walks = walks.where(F.col("done")).unionByName(advanced)
        step += 1
        if step % CHECKPOINT_EVERY == 0:
            checkpoint_dir(spark)
            walks = walks.checkpoint(eager=True)
    return walks.select(
        "staff_id", "path", (F.size("path") - 1).alias("depth"), "broken_link", "in_cycle"
    )


def staff_management_chain(t: Tables) -> DataFrame:
    """Every staff member's chain of managers up to the top, as ``id>id>...`` text."""
    return management_walks(t.staffs).select(
        "staff_id",
        F.col("depth").cast("int"),
        F.element_at("path", -1).alias("top_id"),
        F.array_join(F.transform("path", lambda x: x.cast("string")), ">").alias("chain"),
        "broken_link",
        "in_cycle",
    )


def reporting_pairs(staffs: DataFrame) -> DataFrame:
    """``(manager_id, report_id)`` for every staff id reaching a manager by walking up (self excluded)."""
    walks = management_walks(staffs)
    return walks.select(
        F.col("staff_id").alias("report_id"), F.posexplode("path").alias("pos", "manager_id")
    ).where(F.col("pos") > 0).select("manager_id", "report_id").distinct()


def staff_direct_reports(t: Tables) -> DataFrame:
    """Direct and indirect report counts of every staff id that manages someone else."""
    edges = managers(t.staffs)
    staff_ids = edges.select(F.col("staff_id").alias("manager_id"))
    direct = (
        edges.where(F.col("manager_id") != F.col("staff_id"))
        .join(staff_ids, "manager_id")
        .groupBy("manager_id")
        .agg(F.count_distinct("staff_id").alias("direct_reports"))
    )
    indirect = reporting_pairs(t.staffs).groupBy("manager_id").agg(F.count(F.lit(1)).alias("all_reports"))
    return direct.join(indirect, "manager_id", "left").select(
        F.col("manager_id").alias("staff_id"),
        F.col("direct_reports").cast("long"),
        F.coalesce("all_reports", F.lit(0)).cast("long").alias("all_reports"),
    )


def team_revenue_rollup(t: Tables) -> DataFrame:
    """Own sales revenue and whole-team revenue (everyone reaching the person) per staff id."""
    edges = managers(t.staffs)
    per_order = order_totals(t).select("order_id", REVENUE)
    own = (
        t.store_orders.select("order_id", "staff_id")
        .join(per_order, "order_id")
        .groupBy("staff_id")
        .agg(F.sum(REVENUE).alias("own"))
    )
    people = edges.select("staff_id").join(own, "staff_id", "left").withColumn(
        "own", F.coalesce("own", F.lit(0).cast("decimal(38,8)"))
    )
    members = reporting_pairs(t.staffs).unionByName(
        edges.select(F.col("staff_id").alias("manager_id"), F.col("staff_id").alias("report_id"))
    )
    team = (
        members.join(people.select(F.col("staff_id").alias("report_id"), F.col("own").alias("member_own")), "report_id")
        .groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("team_size"), F.sum("member_own").alias("team"))
    )
    return people.join(team, people["staff_id"] == team["manager_id"]).select(
        "staff_id", F.col("team_size").cast("long"), round2("own").alias("own_revenue"), round2("team").alias("team_revenue")
    )


def manager_team_fulfillment(t: Tables) -> DataFrame:
    """On-time, late and unshipped orders of each staff member's whole team, and the late share.

    The team is the person plus everyone reaching them up the hierarchy (as
    in the team revenue roll-up); orders are the fulfillment rows (known
    store and status) taken by a team member.  ``late_pct`` is 100 × late ÷
    shipped, rounded; null when nothing shipped.
    """
    edges = managers(t.staffs)
    lookup = F.broadcast(t.order_status_lookup)  # four rows
    status = fulfillment_status(F.col("shipped_date"), F.col("required_date"))
    per_staff = (
        t.store_orders.join(t.stores.select("store_id"), "store_id")
        .join(lookup, F.col("order_status") == F.col("status_id"))
        .groupBy(F.col("staff_id").alias("report_id"))
        .agg(
            F.count_if(status == "On Time").alias("on_time"),
            F.count_if(status == "Late").alias("late"),
            F.count_if(status == "Not Shipped").alias("not_shipped"),
        )
    )
    members = reporting_pairs(t.staffs).unionByName(
        edges.select(F.col("staff_id").alias("manager_id"), F.col("staff_id").alias("report_id"))
    )
    team = members.join(per_staff, "report_id", "left").groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("on_time", "late", "not_shipped")],
    )
    return team.select(
        F.col("manager_id").alias("staff_id"),
        F.col("team_size").cast("long"),
        "on_time",
        "late",
        "not_shipped",
        round2(rounded_ratio("late", F.col("on_time") + F.col("late"), 100)).alias("late_pct"),
    )

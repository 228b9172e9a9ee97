"""Access scope: which dryers and areas each user may see.

A grant names an area or a dryer. Active admins see everything; other active
users see the dryers their grants name directly or through the dryer's area;
inactive users see nothing. Scope is a relation ``(app_user_id, dry_id)`` that
queries join against, never a list of ids pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.sources.tables import Tables


def active_users(t: Tables) -> DataFrame:
    return t.app_user.where(F.col("is_active"))


def active_admins(t: Tables) -> DataFrame:
    return t.app_user.where(F.col("is_active") & F.col("is_admin"))


def active_operators(t: Tables) -> DataFrame:
    """Active users without admin rights."""
    return t.app_user.where(F.col("is_active") & ~F.col("is_admin"))


def granted_dryers(t: Tables) -> DataFrame:
    """(app_user_id, dry_id) reached through the grants of active users.

    A grant naming both an area and a dryer counts for both; one naming
    neither grants nothing; unknown dryers and areas give nothing. The area
    and dryer paths are two equi-joins unioned, not one OR join.
    """
    grants = t.user_scope.join(active_users(t).select("app_user_id"), "app_user_id", "left_semi")
    dryers = t.dryer.select("dry_id", "area_id")
    direct = (grants.where(F.col("dry_id").isNotNull()).select("app_user_id", "dry_id")
              .join(dryers.select("dry_id"), "dry_id", "inner")
              .select("app_user_id", "dry_id"))
    by_area = (grants.where(F.col("area_id").isNotNull()).select("app_user_id", "area_id")
               .join(dryers, "area_id", "inner")
               .select("app_user_id", "dry_id"))
    return direct.unionByName(by_area).distinct()


def operator_dryers(t: Tables) -> DataFrame:
    """accessible dryers of active non-admin users."""
    return granted_dryers(t).join(active_operators(t).select("app_user_id"), "app_user_id",
                                  "left_semi")


def accessible_dryers(t: Tables) -> DataFrame:
    """One row per distinct (app_user_id, dry_id) a user may see.

    The admin part is by definition every (admin, dryer) pair: the product of
    the active admins with the dryer table, two dimension tables.
    """
    everything = active_admins(t).select("app_user_id").crossJoin(t.dryer.select("dry_id"))
    return everything.unionByName(operator_dryers(t)).distinct()


def dryers_of(t: Tables, app_user_id: int) -> DataFrame:
    """The dryers one user may see, as ``dry_id``."""
    return accessible_dryers(t).where(F.col("app_user_id") == app_user_id).select("dry_id")


def with_access(df: DataFrame, t: Tables, user_col: str, dry_col: str,
                out: str = "has_access") -> DataFrame:
    """Add boolean ``out``: the user in ``user_col`` may act on the dryer in
    ``dry_col`` (active admin, or active with a grant naming the dryer or its
    area). Unknown users or dryers give false.
    """
    users = t.app_user.select(F.col("app_user_id").alias("_acc_user"),
                              (F.col("is_active") & F.col("is_admin")).alias("_acc_admin"))
    granted = granted_dryers(t).select(F.col("app_user_id").alias("_acc_guser"),
                                       F.col("dry_id").alias("_acc_gdry"),
                                       F.lit(True).alias("_acc_granted"))
    out_df = (df.join(users, F.col(user_col) == F.col("_acc_user"), "left")
              .join(granted, (F.col(user_col) == F.col("_acc_guser"))
                    & (F.col(dry_col) == F.col("_acc_gdry")), "left"))
    access = (F.coalesce(F.col("_acc_admin"), F.lit(False))
              | F.coalesce(F.col("_acc_granted"), F.lit(False)))
    return (out_df.withColumn(out, access)
            .drop("_acc_user", "_acc_admin", "_acc_guser", "_acc_gdry", "_acc_granted"))


def with_access_at(df: DataFrame, t: Tables, user_col: str, dry_col: str, ts_col: str,
                   out: str = "has_access") -> DataFrame:
    """``with_access``, or active with a grant since revoked that held at ``ts_col``."""
    past = (t.dryer_opening.select(F.col("dry_id").alias("_past_dry"), F.explode("past_grants").alias("g"))
            .groupBy("_past_dry", F.col("g.app_user_id").alias("_past_user"))
            .agg(F.collect_list(F.struct("g.granted_at", "g.revoked_at")).alias("_past"))
            .join(active_users(t).select(F.col("app_user_id").alias("_past_user")), "_past_user"))
    held = F.exists("_past", lambda g: (g["granted_at"] <= F.col(ts_col))
                    & (g["revoked_at"].isNull() | (F.col(ts_col) < g["revoked_at"])))
    return (with_access(df, t, user_col, dry_col, out)
            .join(past, (F.col(user_col) == F.col("_past_user")) & (F.col(dry_col) == F.col("_past_dry")),
                  "left")
            .withColumn(out, F.col(out) | F.coalesce(held, F.lit(False)))
            .drop("_past_user", "_past_dry", "_past"))


def visible_areas(t: Tables) -> DataFrame:
    """(app_user_id, area_id, area_name): admins see every area row, empty ones
    included; other users see areas holding a dryer they can access."""
    areas = t.area.select("area_id", "area_name")
    admin_rows = active_admins(t).select("app_user_id").crossJoin(areas)
    operator_rows = (operator_dryers(t)
                     .join(t.dryer.select("dry_id", "area_id"), "dry_id")
                     .select("app_user_id", "area_id").distinct()
                     .join(areas, "area_id")
                     .select("app_user_id", "area_id", "area_name"))
    return admin_rows.unionByName(operator_rows)


def user_grants(t: Tables) -> DataFrame:
    """Each user with their grants ordered by scope_id, repeats kept."""
    grants = F.array_sort(F.coalesce(F.col("grants"), F.array()))
    return (t.app_user.select("app_user_id", "app_user_name", "email", "is_admin", "is_active",
                              grants.alias("grants"))
            .withColumn("grant_count", F.size("grants")))


def keep_visible(df: DataFrame, visible: DataFrame, dry_col: str,
                 keep_unattributed: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose dryer is in ``visible`` (one column ``dry_id``).

    With ``keep_unattributed``, rows for which that column is true are kept
    as well, provided ``visible`` is not empty: a user with no dryer sees
    nothing at all.
    """
    vis = visible.select(F.col("dry_id").alias("_vis_dry")).distinct()
    scoped = df.join(vis, F.col(dry_col) == F.col("_vis_dry"), "left_semi")
    if keep_unattributed is None:
        return scoped
    loose = df.where(keep_unattributed).join(vis.limit(1), how="left_semi")
    return scoped.unionByName(loose)


def matching(df: DataFrame, since=None, until=None, **wanted) -> DataFrame:
    """Rows whose columns equal the ``wanted`` values and whose ``created_at`` lies between
    ``since`` and ``until``, both included; None asks for nothing."""
    for name, value in wanted.items():
        if value is not None:
            df = df.where(F.col(name) == value)
    if since is not None:
        df = df.where(F.col("created_at") >= F.lit(since).cast("timestamp"))
    if until is not None:
        df = df.where(F.col("created_at") <= F.lit(until).cast("timestamp"))
    return df

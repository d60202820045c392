"""Customer profile versions: latest state, type-2 history and as-of lookup.

Versions of one customer are ordered by ``updated_at`` and, among equal
times, by ``source, gender, nationality_group, age, loyalty_member``
ascending with NULLs first; exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.session import ensure_checkpoint_dir

TRACKED = ["age", "gender", "nationality_group", "loyalty_member"]
TIE_ORDER = ["source", "gender", "nationality_group", "age", "loyalty_member"]


def _version_order():
    return F.struct(F.col("updated_at"), *[F.col(c) for c in TIE_ORDER])


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per customer: the last version in version order, plus the count of distinct versions.

    A single aggregate per customer (``max_by`` over the version order), so
    no window holds a customer's versions.
    """
    distinct = profiles.distinct()
    row = F.struct(*[F.col(c) for c in profiles.columns if c != "user_id"])
    agg = distinct.groupBy("user_id").agg(F.max_by(row, _version_order()).alias("v"),
                                          F.count("*").cast("bigint").alias("versions"))
    return agg.select("user_id", "v.updated_at", "v.age", "v.gender", "v.nationality_group",
                      "v.loyalty_member", "v.email_domain", "versions")


def profile_history(versions: DataFrame) -> DataFrame:
    """Type-2 history: a new row whenever a tracked attribute changes.

    ``valid_from`` is the time of the version that started the row,
    ``valid_to`` the start of the next row (NULL for the current one).
    Windows are per customer over that customer's profile versions.  The
    starting version's ``source`` is kept so the rows can be walked again
    in the same order when more versions are merged in.
    """
    distinct = versions.select("user_id", "updated_at", *TIE_ORDER).distinct()
    order = Window.partitionBy("user_id").orderBy(
        F.col("updated_at").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in TIE_ORDER])
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    starts = (distinct.withColumn("is_first", F.row_number().over(order) == 1)
              .withColumn("changed", changed)
              .where(F.col("is_first") | F.col("changed")))
    starts_order = Window.partitionBy("user_id").orderBy(
        F.col("updated_at").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in TIE_ORDER])
    return starts.select(
        "user_id", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(starts_order).alias("valid_to"),
        *[F.col(c) for c in TRACKED],
        F.row_number().over(starts_order).alias("seq"),
        F.count("*").over(Window.partitionBy("user_id")).alias("n_rows"),
        F.col("source"),
    ).select("user_id", "valid_from", "valid_to", "age", "gender", "nationality_group",
             F.col("loyalty_member").cast("int").alias("loyalty_member"),
             (F.col("seq") == F.col("n_rows")).alias("is_current"), "source")


def history_as_versions(history: DataFrame) -> DataFrame:
    """Turn history rows back into versions (one per row start) for re-merging."""
    return history.select("user_id", F.col("valid_from").alias("updated_at"), *TRACKED, "source")


def profile_intervals(profiles: DataFrame) -> DataFrame:
    """Validity intervals of profile versions: ``[valid_from, valid_to)`` per customer.

    Among versions with equal ``updated_at`` the last in version order wins.
    """
    row = F.struct(*[F.col(c) for c in profiles.columns if c not in ("user_id", "updated_at")])
    tie = F.struct(*[F.col(c) for c in TIE_ORDER])
    per_time = (profiles.where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
                .groupBy("user_id", "updated_at").agg(F.max_by(row, tie).alias("v")))
    nxt = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    return per_time.select("user_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"), "v.*")


def as_of_profiles(lines: DataFrame, profiles: DataFrame, timestamp: str = "order_datetime") -> DataFrame:
    """Attach to each line the profile version valid at the line's ``timestamp``.

    An interval join: equality on ``user_id`` plus ``valid_from <= t <
    valid_to``, so each line matches at most one version and no pairs are
    emitted beyond that.  Lines without customer or time skip the join (and
    so never pile up under a NULL key).  The intervals are checkpointed, so that
    both inputs of the join are plain shuffles and adaptive execution can split
    a customer with very many lines.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    intervals = profile_intervals(profiles).select(
        F.col("user_id").alias("p_user_id"), "valid_from", "valid_to",
        F.col("valid_from").alias("profile_updated_at"),
        F.col("gender").alias("profile_gender"),
        F.col("nationality_group").alias("profile_nationality_group"),
        F.col("loyalty_member").cast("int").alias("profile_loyalty_member")).checkpoint()
    keyed = F.col("user_id").isNotNull() & F.col(timestamp).isNotNull()
    matchable = lines.where(keyed)
    cond = ((F.col("user_id") == F.col("p_user_id")) & (F.col(timestamp) >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(timestamp) < F.col("valid_to"))))
    profile_cols = ["profile_updated_at", "profile_gender", "profile_nationality_group", "profile_loyalty_member"]
    joined = matchable.join(intervals, cond, "left").drop("p_user_id", "valid_from", "valid_to")
    rest = lines.where(~keyed).select(
        "*", F.lit(None).cast("timestamp_ntz").alias("profile_updated_at"),
        F.lit(None).cast("string").alias("profile_gender"),
        F.lit(None).cast("string").alias("profile_nationality_group"),
        F.lit(None).cast("int").alias("profile_loyalty_member"))
    return joined.select(*lines.columns, *profile_cols).unionByName(rest)

"""Customer master-data jobs: current profiles, profile history, enriched lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.operators import profiles as profile_ops
from retail_lens.session import output_folder
from retail_lens.sources import storage, tables


#: Versions recorded before this time form the first state of the current-customer table.
PROFILE_CUTOFF = "2024-01-01 00:00:00"


def customer_profile_latest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest profile version per customer, kept as an upserted current-customer table.

    The table first holds the state as of a cutoff; then every customer with
    a version recorded after it is upserted by ``user_id`` with the latest
    version over all of its versions.  Customers without newer versions keep
    their row.
    """
    versions = tables.customer_profiles(spark, tables_dir)
    cutoff = F.lit(PROFILE_CUTOFF).cast("timestamp_ntz")
    root = f"{output_folder(spark, 'customers', output_dir)}/current"
    if storage.read_current(spark, root) is None:
        storage.upsert(spark, root, profile_ops.latest_profiles(versions.where(F.col("updated_at") < cutoff)),
                       ["user_id"])
    changed = versions.where(F.col("updated_at") >= cutoff).select("user_id").distinct()
    updates = profile_ops.latest_profiles(versions.join(changed, "user_id", "left_semi"))
    return storage.upsert(spark, root, updates, ["user_id"])


_LAST_VERSION = ("updated_at DESC NULLS LAST, source DESC NULLS LAST, gender DESC NULLS LAST, "
                 "nationality_group DESC NULLS LAST, age DESC NULLS LAST, loyalty_member DESC NULLS LAST")

CUSTOMER_PROFILE_LATEST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_profiles)
SELECT user_id, updated_at, age, gender, nationality_group, loyalty_member, email_domain, CAST(versions AS BIGINT)
  AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_LAST_VERSION}) AS rn,
             count(*) OVER (PARTITION BY user_id) AS versions FROM d)
WHERE rn = 1"""


def merge_history(spark: SparkSession, root: str, new_versions: DataFrame) -> DataFrame:
    """Merge profile versions into the type-2 history table at ``root``.

    Customers without new versions keep their rows.  For the others, the
    rows already in the table (each the start of a period) are walked again
    together with the new versions, which closes a superseded current row
    and opens the new one.  Versions must arrive in time order (a batch
    never holds versions older than the table's for the same customer).
    """
    current = storage.read_current(spark, root)
    if current is None:
        merged = profile_ops.profile_history(new_versions)
    else:
        touched = new_versions.select("user_id").distinct()
        kept = current.join(touched, "user_id", "left_anti")
        old = profile_ops.history_as_versions(current.join(touched, "user_id", "left_semi"))
        walk = old.unionByName(new_versions.select(*old.columns))
        merged = kept.unionByName(profile_ops.profile_history(walk))
    versions = storage.list_versions(spark, root)
    target = f"{root}/version={(versions[-1] + 1 if versions else 1):08d}"
    return storage.write_table(merged, target)


def customer_profile_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type-2 history of customer attributes, merged into the history table in two time-ordered batches."""
    versions = tables.customer_profiles(spark, tables_dir)
    cutoff = F.lit(PROFILE_CUTOFF).cast("timestamp_ntz")
    root = f"{output_folder(spark, 'customers', output_dir)}/history"
    merge_history(spark, root, versions.where(F.col("updated_at") < cutoff))
    history = merge_history(spark, root, versions.where(F.col("updated_at") >= cutoff))
    return history.select("user_id", "valid_from", "valid_to", "age", "gender", "nationality_group",
                          "loyalty_member", "is_current")


_ORDER = ("updated_at ASC NULLS FIRST, source ASC NULLS FIRST, gender ASC NULLS FIRST, "
          "nationality_group ASC NULLS FIRST, age ASC NULLS FIRST, loyalty_member ASC NULLS FIRST")

CUSTOMER_PROFILE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, updated_at, source, gender, nationality_group, age, loyalty_member
           FROM customer_profiles),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS rn,
             lag(age) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS p_age,
             lag(gender) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS p_gender,
             lag(nationality_group) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS p_nat,
             lag(loyalty_member) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS p_loy
      FROM d),
s AS (SELECT * FROM w WHERE rn = 1 OR age IS DISTINCT FROM p_age OR gender IS DISTINCT FROM p_gender
                         OR nationality_group IS DISTINCT FROM p_nat OR loyalty_member IS DISTINCT FROM p_loy)
SELECT user_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS valid_to,
       age, gender, nationality_group, loyalty_member,
       row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER}) = count(*) OVER (PARTITION BY user_id) AS is_current
FROM s"""


def enriched_lines_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales line with the customer profile version valid at purchase time."""
    lines = tables.order_lines(spark, tables_dir).select("order_id", "line_no", "ingested_at", "user_id",
                                                          "order_datetime")
    enriched = profile_ops.as_of_profiles(lines, tables.customer_profiles(spark, tables_dir))
    return enriched.select("order_id", "line_no", "ingested_at", "user_id", "profile_updated_at",
                           "profile_gender", "profile_nationality_group", "profile_loyalty_member")


ENRICHED_LINES_WITH_PROFILES_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY {_LAST_VERSION}) AS rn
                          FROM customer_profiles WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1)
SELECT l.order_id, l.line_no, l.ingested_at, l.user_id, v.updated_at AS profile_updated_at,
       v.gender AS profile_gender, v.nationality_group AS profile_nationality_group,
       CAST(v.loyalty_member AS INTEGER) AS profile_loyalty_member
FROM order_lines l ASOF LEFT JOIN v ON l.user_id = v.user_id AND l.order_datetime >= v.updated_at"""

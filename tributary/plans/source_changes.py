"""Jobs that change the source tables the way the load generator does.

Inserts, updates and deletes run as set-based plans over a whole table
version, publish the change events they imply to a topic log, and return the
new version. The log is a new folder below the session's shared folder unless
the caller names one. Constraint checks list every violating row instead of
failing on the first one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import mutations as M
from tributary.plans.capture import CUT_TS_MS, publish_events
from tributary.plans.inputs import customers_a, customers_b, products_b
from tributary.session import new_run_dir

log = logging.getLogger(__name__)

CUT_TIME = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
ID_GAP = 1000

# Rules of the source DDL: not-null columns, character limits, the decimal
# range of DECIMAL(8,2) and unique columns, e-mail compared ignoring case,
# accents and trailing blanks as the source collation does.
CUSTOMER_RULES = M.ConstraintRules(
    not_null=("id", "first_name", "last_name", "email"),
    max_length={"first_name": 50, "last_name": 50, "email": 100},
    unique={"id": None, "email": "UNICODE_CI_AI_RTRIM"},
)
PRODUCT_RULES = M.ConstraintRules(
    not_null=("id", "name"),
    max_length={"name": 100},
    ranges={"weight": ("-999999.99", "999999.99")},
    unique={"id": None},
)


def insert_rows(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Customers at A plus B's new customers under fresh auto-increment ids; publishes
    one create event per inserted row."""
    a = customers_a(spark, tables_dir)
    b = customers_b(spark, tables_dir)
    new_rows = b.join(a.select("id"), "id", "left_anti").select("id", "first_name", "last_name", "email")
    next_id = a.agg(F.max("id")).first()[0] + ID_GAP
    insertion = M.insert_rows(a, new_rows, "id", next_id, CUT_TIME, "customers", CUT_TS_MS)
    publish_events(insertion.events, log_dir or new_run_dir(spark, "insert-topics"), "customers")
    return insertion.table


def update_rows(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Customers at A after the e-mail and first-name update rules; publishes one update
    event per changed row."""
    a = customers_a(spark, tables_dir)
    rules = {
        "email": ((F.col("id") % 10) == 1, F.concat(F.lit("updated_"), F.col("email"))),
        "first_name": ((F.col("id") % 10) == 3, F.concat(F.col("first_name"), F.lit("-MOD"))),
    }
    update = M.update_rows(a, rules, CUT_TIME, "customers", CUT_TS_MS)
    publish_events(update.events, log_dir or new_run_dir(spark, "update-topics"), "customers")
    return update.table


def delete_rows(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Customers at A that survive deleting ids ending in 2 above 100; publishes one delete
    event per deleted row and logs their number."""
    a = customers_a(spark, tables_dir)
    deletion = M.delete_rows(a, (F.col("id") % 10) == 2, F.col("id") > 100, "customers", CUT_TS_MS)
    publish_events(deletion.events, log_dir or new_run_dir(spark, "delete-topics"), "customers")
    log.info("deleted %d customers", deletion.deleted.count())
    return deletion.table.select("id", "first_name", "email")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of both source tables at B."""
    customers = M.check_constraints(customers_b(spark, tables_dir), "customers", CUSTOMER_RULES)
    products = M.check_constraints(products_b(spark, tables_dir), "products", PRODUCT_RULES)
    return customers.unionByName(products)


def random_rows(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """``k`` customers at B with id above 100, picked at random but repeatably.

    Rows are ranked by a seeded 64-bit hash of the key, so every row is
    equally likely and the same seed gives the same rows; the top ``k`` are
    kept per partition before the single final merge.
    """
    t = customers_b(spark, tables_dir).filter(F.col("id") > 100)
    ranked = t.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("id")))
    return ranked.orderBy("_draw", "id").limit(k).select("id", "first_name", "email")

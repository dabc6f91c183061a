"""Erase the data of athletes who withdrew their authorization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.paths import folder
from stridelake.sinks.tables import publish_table
from stridelake.sources.tables import read_table

LOGS = ("api_responses", "resumed_responses")


def _folder_owner(path: str) -> Column:
    return F.when(F.col(path).contains("/"), folder(path))


# What ties a row of each table to its owner, as text.
OWNERS: dict[str, Callable[[], Column]] = {
    "athletes": lambda: F.col("athlete_id").cast("string"),
    "api_responses": lambda: F.col("account_id").cast("string"),
    "resumed_responses": lambda: F.col("account_id").cast("string"),
    # all versions of an activity go together, those without an owner too
    "activities": lambda: F.coalesce(F.concat(F.lit("activity "), "id"), F.col("athlete_id").cast("string")),
    "activity_streams": lambda: _folder_owner("file_path"),
    "landed_files": lambda: _folder_owner("path"),
}


def revoked(logs: list[DataFrame]) -> DataFrame:
    """Accounts whose latest profile request, over all logs, was answered 401."""
    columns = ["account_id", "endpoint", "requested_at", "response_id", "status"]
    profile = [log.select(columns).where("endpoint = '/athlete' and account_id is not null") for log in logs]
    answers = profile[0]
    for more in profile[1:]:
        answers = answers.union(more)
    return (answers.groupBy("account_id").agg(F.max_by("status", F.struct("requested_at", "response_id")).alias("status"))
            .where("status = 401").select("account_id"))


def owned_keys(name: str, table: DataFrame, accounts: DataFrame) -> DataFrame:
    """(``account_id``, ``owner``): the row keys of table ``name`` that belong to ``accounts``."""
    if name != "activities":
        return accounts.select("account_id", F.col("account_id").cast("string").alias("owner"))
    return (table.select(F.col("athlete_id").alias("account_id"), OWNERS[name]().alias("owner"))
            .join(accounts, "account_id").distinct())


def without_owners(name: str, table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of table ``name`` that none of ``keys`` owns, unchanged.  Later loads skip purged accounts with it."""
    rows = table.select(F.struct("*").alias("row"), OWNERS[name]().alias("owner"))
    return rows.join(keys.select("owner").distinct(), "owner", "left_anti").select("row.*")


def purge(tables: dict[str, DataFrame]) -> DataFrame:
    """Publish all tables without the revoked accounts' rows; rows removed per account and table.

    The accounts are published as ``purged_accounts``.  Raises if a published copy still holds a row of theirs.
    """
    accounts = publish_table(revoked([tables[log] for log in LOGS]), "purged", "purged_accounts")
    removed = []
    for name, table in tables.items():
        keys = owned_keys(name, table, accounts)
        counts = (table.groupBy(OWNERS[name]().alias("owner")).count().join(keys, "owner")
                  .groupBy("account_id").agg(F.sum("count").alias("n_removed")))
        removed.append(accounts.join(counts, "account_id", "left")
                       .select("account_id", F.lit(name).alias("table_name"), F.coalesce("n_removed", F.lit(0)).alias("n_removed")))
        kept = publish_table(without_owners(name, table, keys), "purged", name)
        if not kept.select(OWNERS[name]().alias("owner")).join(keys, "owner", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds rows of purged accounts")
    certificate = removed[0]
    for more in removed[1:]:
        certificate = certificate.union(more)
    return publish_table(certificate, "purged", "certificate")


def revoked_data_purge(spark: SparkSession, root: str) -> DataFrame:
    return purge({name: read_table(spark, root, name) for name in OWNERS})


REVOKED_DATA_PURGE_SQL = """
WITH log AS (SELECT account_id, endpoint, requested_at, response_id, status FROM api_responses
             UNION ALL SELECT account_id, endpoint, requested_at, response_id, status FROM resumed_responses),
gone AS (SELECT account_id FROM log WHERE endpoint = '/athlete' GROUP BY account_id
         HAVING arg_max(status, (requested_at, response_id)) = 401),
ids AS (SELECT DISTINCT account_id, id FROM activities JOIN gone ON athlete_id = account_id),
found AS (
  SELECT athlete_id AS account_id, 'athletes' AS table_name FROM athletes
  UNION ALL SELECT account_id, 'api_responses' FROM api_responses
  UNION ALL SELECT account_id, 'resumed_responses' FROM resumed_responses
  UNION ALL SELECT account_id, 'activities' FROM activities JOIN ids USING (id)
  UNION ALL SELECT account_id, 'activity_streams' FROM activity_streams JOIN gone ON starts_with(file_path, account_id || '/')
  UNION ALL SELECT account_id, 'landed_files' FROM landed_files JOIN gone ON starts_with(path, account_id || '/'))
SELECT g.account_id, t.table_name, count(f.account_id) AS n_removed
FROM gone g CROSS JOIN (SELECT unnest(['athletes', 'api_responses', 'resumed_responses', 'activities', 'activity_streams',
                                       'landed_files']) AS table_name) t
LEFT JOIN found f ON f.account_id = g.account_id AND f.table_name = t.table_name
GROUP BY ALL
"""

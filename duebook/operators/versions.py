"""Resolve the current version of each receivable.

Versions are ordered by cut-off date, with `feed_seq` as the tiebreaker. A null cut-off sorts as oldest, and an initial
ledger row, whose `feed_seq` is null, ranks below any message with the same cut-off. Because this is a total order,
merging is idempotent and independent of how messages are batched or ordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from duebook.functions.dates import cutoff_date
from duebook.operators.lookup import semi_join_keys, anti_join_keys
from duebook.sources.scratch import stage_as_parquet

VERSION_COLUMNS = ("id_cxc", "fecha_corte", "feed_seq")
DEBT_KEY_COLUMNS = ("num_cta", "cod_trn", "f_creacion", "vlr_original")


def as_initial_versions(df: DataFrame) -> DataFrame:
    """Set `feed_seq` to null to mark rows as coming from the initial load rather than the feed."""
    return df.withColumn("feed_seq", lit(None).cast("bigint"))


def with_cutoff(df: DataFrame) -> DataFrame:
    """Add `fecha_corte` to raw ledger or feed rows, so that their versions can be compared."""
    return df.withColumn("fecha_corte", cutoff_date())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each receivable. The input must contain `VERSION_COLUMNS`.

    Spark also applies the rank filter before the shuffle, so each task shuffles one row per receivable.
    """
    rank = expr(
        "row_number() OVER (PARTITION BY id_cxc ORDER BY fecha_corte DESC, feed_seq DESC)"
    )
    return versions.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def get_superseding_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest incoming version of each receivable, if it is newer than all existing versions.

    The `replaced` struct holds the superseded version and is null for a new receivable. `existing` is shuffled, so
    filter it to the incoming receivables first.
    """
    current = get_latest_versions(existing)
    joined = get_latest_versions(incoming).join(
        current.selectExpr("id_cxc", "struct(*) AS replaced"), "id_cxc", "left"
    )
    is_newer = "struct(fecha_corte, feed_seq) > struct(replaced.fecha_corte, replaced.feed_seq)"
    return joined.filter(f"replaced IS NULL OR {is_newer}")


def merge_versions(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ledger with the feed merged in, including the `feed_seq` of each applied message."""
    initial = as_initial_versions(ledger)
    existing = with_cutoff(semi_join_keys(initial, feed.select("id_cxc"))).select(
        *VERSION_COLUMNS
    )
    updates = stage_as_parquet(
        get_superseding_versions(with_cutoff(feed), existing).select(*initial.columns)
    )
    return anti_join_keys(initial, updates.select("id_cxc")).union(updates)


def with_later_version(receivables: DataFrame, feed: DataFrame) -> DataFrame:
    """Add a `later` struct with the latest amounts from the feed, or null if the feed has no later cut-off."""
    feed_versions = with_cutoff(feed).select(
        *VERSION_COLUMNS, "vlr_pagado", "vlr_pendiente_pago"
    )
    latest = get_latest_versions(feed_versions).selectExpr(
        "id_cxc", "struct(fecha_corte, vlr_pagado, vlr_pendiente_pago) AS later"
    )
    joined = receivables.join(latest, "id_cxc", "left")
    return joined.withColumn(
        "later", expr("if(later.fecha_corte > fecha_corte, later, NULL)")
    )


def deduplicate_snapshot_debts(ledger: DataFrame) -> DataFrame:
    """Deduplicate debts across snapshots, keeping the latest state of each to avoid double-counting balances.

    Rows are duplicates if they match on all `DEBT_KEY_COLUMNS`. A row with a null key column counts as a distinct debt.
    """
    has_null_key = " OR ".join(f"{name} IS NULL" for name in DEBT_KEY_COLUMNS)
    debts = with_cutoff(ledger).groupBy(
        *DEBT_KEY_COLUMNS, expr(f"if({has_null_key}, id_cxc, NULL) AS _own_id")
    )
    return debts.agg(
        expr("max(struct(fecha_corte, id_cxc, vlr_pendiente_pago)) AS latest"),
        expr("min(fecha_corte) AS first_cutoff"),
        expr("count(*) AS n_rows"),
    ).selectExpr(
        "latest.id_cxc",
        *DEBT_KEY_COLUMNS,
        "latest.vlr_pendiente_pago",
        "first_cutoff",
        "latest.fecha_corte AS last_cutoff",
        "n_rows",
    )

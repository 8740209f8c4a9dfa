"""Streaming jobs that audit, store, score and raise alerts on feed messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from duebook.functions import payments
from duebook.model.features import LABEL, with_unseen_row_features
from duebook.model.payment_model import PaymentModel
from duebook.operators.accounts import account_totals
from duebook.operators.quality import AUDIT_COUNTS
from duebook.operators.receivables import enrich_receivables
from duebook.operators.totals import AdditiveAggregates
from duebook.plans.ledger_jobs import merge_feed
from duebook.session import run_concurrently
from duebook.sources.schemas import SCORE_COLUMNS, SNAPSHOT_COLUMNS
from duebook.sources.scratch import staged
from duebook.sources.stored_table import StoredTable, get_or_create_lookup_table
from duebook.streaming.feed import FeedJob


def build_snapshot_audit_job(messages_df: DataFrame, path: str) -> FeedJob:
    """Build a job that maintains deduplicated message and audit counts per UTC send date and snapshot.

    Processed sequence numbers must be retained indefinitely, so they are stored in a table instead of streaming state.
    """
    sent_day = expr(
        "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400))) AS sent_day"
    )
    group_keys = ["sent_day", *SNAPSHOT_COLUMNS]
    metrics = AdditiveAggregates(registros="count(*)", **AUDIT_COUNTS)
    audit_table = StoredTable(messages_df.sparkSession, path)
    processed_table = StoredTable(messages_df.sparkSession, f"{path}/_counted_messages")

    def count_new_messages(batch_df: DataFrame) -> None:
        new_df = _deduplicate_messages(batch_df, processed_table)
        # Counts commit before sequence numbers. If the audit table is ahead, the job stopped between the two commits.
        if audit_table.version == processed_table.version:
            counts_df = metrics.of(new_df, [sent_day, *SNAPSHOT_COLUMNS])
            audit_table.replace(
                metrics.roll_up(audit_table.read().union(counts_df), group_keys)
                if audit_table.exists()
                else counts_df
            )
        processed_table.upsert(new_df.select("feed_seq"), key="feed_seq")

    return FeedJob(messages_df, count_new_messages, audit_table)


def build_current_versions_job(messages_df: DataFrame, path: str) -> FeedJob:
    """Build a job that merges the latest version of each receivable in the feed into a ledger table."""
    ledger_table = StoredTable(messages_df.sparkSession, path)
    return FeedJob(messages_df, partial(merge_feed, ledger_table), ledger_table)


def first_default_alerts(
    messages_df: DataFrame, ledger_df: DataFrame, path: str
) -> FeedJob:
    """Build a job that alerts on the earliest open-balance message for each account with no open ledger balance."""
    open_accounts_table = get_or_create_lookup_table(
        ledger_df.filter(payments.is_open()).select("num_cta").distinct(),
        "num_cta",
        f"{path}/_owing",
    )
    earliest_df = (
        messages_df.filter(payments.is_open() & isnotnull("num_cta"))
        .groupBy("num_cta")
        .agg(
            expr(
                "min(struct(sent_at, feed_seq, id_cxc, vlr_pendiente_pago)) AS message"
            )
        )
        .select(
            "num_cta",
            "message.feed_seq",
            "message.id_cxc",
            "message.sent_at",
            "message.vlr_pendiente_pago",
        )
    )
    alerts_table = StoredTable(messages_df.sparkSession, path)

    def upsert_alerts(updates_df: DataFrame) -> None:
        with staged(updates_df) as batch_df:
            alerts_table.upsert(
                batch_df.join(
                    open_accounts_table.lookup(batch_df.select("num_cta")),
                    "num_cta",
                    "left_anti",
                ),
                key="num_cta",
            )

    return FeedJob(earliest_df, upsert_alerts, alerts_table, output_mode="update")


def score_new_receivables(
    messages_df: DataFrame,
    ledger_df: DataFrame,
    model_path: str,
    path: str,
    totals_df: DataFrame | None = None,
) -> FeedJob:
    """Build a job that applies the saved model once to each message whose receivable is not in the ledger.

    Account history comes only from the ledger, so scores do not depend on earlier messages. Pass the ledger's
    `history_totals` as `totals_df` if already computed.
    """
    spark = ledger_df.sparkSession
    model = PaymentModel.load(spark, model_path)
    if totals_df is None:
        totals_df = account_totals(enrich_receivables(ledger_df))
    known_ids_table, accounts_table = run_concurrently(
        spark,
        [
            lambda: get_or_create_lookup_table(
                ledger_df.select("id_cxc"), "id_cxc", f"{path}/_known"
            ),
            lambda: get_or_create_lookup_table(
                totals_df, "num_cta", f"{path}/_accounts"
            ),
        ],
    )
    scores_table = StoredTable(spark, path)

    def upsert_scores(batch_df: DataFrame) -> None:
        # Each scan of a micro-batch decodes all its columns, so stage the filtered messages for downstream steps.
        with (
            staged(known_ids_table.unknown(batch_df, "id_cxc")) as new_df,
            staged(
                accounts_table.lookup(new_df.select("num_cta").distinct())
            ) as history_df,
        ):
            enriched_df = enrich_receivables(
                _deduplicate_messages(new_df, scores_table)
            )
            features_df = with_unseen_row_features(
                enriched_df, history_df, row_id="feed_seq"
            )
            scored_df = model.score(features_df, row_id="feed_seq").withColumns(
                payments.money_estimates()
            )
            scores_table.upsert(
                scored_df.select("feed_seq", "id_cxc", LABEL, *SCORE_COLUMNS.names),
                key="feed_seq",
            )

    return FeedJob(messages_df, upsert_scores, scores_table)


def _deduplicate_messages(
    batch_df: DataFrame, processed_table: StoredTable
) -> DataFrame:
    """Deduplicate messages on `feed_seq` and drop those already in `processed_table`."""
    deduplicated_df = batch_df.dropDuplicates(["feed_seq"])
    if not processed_table.exists():
        return deduplicated_df
    return deduplicated_df.join(
        processed_table.lookup(batch_df.select("feed_seq")), "feed_seq", "left_anti"
    )

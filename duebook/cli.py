"""Accounts-receivable analytics and payment-probability scoring on Apache Spark."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import MissingInputError, SchemaError, ValidationError
from duebook.model.experiment import Trial
from duebook.operators.receivables import assign_receivable_ids, enrich_receivables
from duebook.plans import (
    dashboard_job,
    end_to_end_job,
    ledger_jobs,
    payment_model_job,
    reports,
    wide_table_job,
)
from duebook.plans.datasets import Datasets
from duebook.plans.forecast_jobs import forecast_recovery, republish_recalibrated
from duebook.plans.model_upkeep_jobs import (
    MAX_AUC_DROP,
    renew_model,
    validate_by_account,
)
from duebook.plans.outputs import Outputs
from duebook.session import build_session
from duebook.sources import schemas
from duebook.sources.csv_files import write_csv
from duebook.sources.extract_files import read_extract_files
from duebook.sources.inputs import FORMATS, read_table, repartition_small_scan
from duebook.sources.scratch import stage_as_parquet
from duebook.streaming import live_totals, messages
from duebook.streaming.feed import FeedJob, read_feed_stream

log = logging.getLogger("duebook")

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "ledger": {"required": True, "help": "the ledger table"},
    "ledger-format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "'stored' is a table that a job here wrote",
    },
    "assign-ids": {
        "action": "store_true",
        "help": "number the rows of a ledger that has no id_cxc column",
    },
    "feed": {"required": True, "help": "Parquet file or folder of messages"},
    "scores": {"required": True, "help": "Parquet table of id_cxc and prob_pago"},
    "extracts": {"required": True, "help": "raw CSV extract, or a folder of them"},
    "output": {
        "required": True,
        "help": "folder that the jobs publish to and read each other's results from",
    },
    "strict": {
        "action": "store_true",
        "help": "stop at an invalid row instead of setting it aside",
    },
    "only": {"choices": list(end_to_end_job.STAGES), "help": "run just this stage"},
    "holdout-share": {
        "type": Fraction,
        "default": Trial.holdout_share,
        "help": "share of rows that is not trained on",
    },
    "threshold": {
        "type": float,
        "default": Trial.threshold,
        "help": "score from which the metrics predict a payment",
    },
    "max-auc-drop": {
        "type": float,
        "default": MAX_AUC_DROP,
        "help": "refit once the holdout AUC has fallen further",
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop once caught up"
    },
    "files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "statement": {
        "required": True,
        "help": "Spark SQL over ar_ledger, ar_prior_scores and the named datasets",
    },
    "save-as": {
        "help": "new CSV folder for the whole result; by default the first rows are shown"
    },
}
LEDGER_OPTIONS = ("ledger", "ledger-format", "assign-ids")
EVALUATION_OPTIONS = ("holdout-share", "threshold")
STREAM_OPTIONS = ("feed", "output", "every", "files-per-batch")


class Run:
    """Holds the session and arguments of one CLI invocation, with one method per command."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    @property
    def outputs(self) -> Outputs:
        return Outputs(self.spark, self.args.output)

    def _ledger(self) -> DataFrame:
        path = self.args.ledger
        file_format = self.args.ledger_format
        if self.args.assign_ids:
            return stage_as_parquet(
                assign_receivable_ids(
                    read_table(self.spark, path, schemas.SOURCE_RECORD, file_format)
                )
            )
        ledger_df = read_table(self.spark, path, schemas.LEDGER, file_format)
        return (
            ledger_df
            if file_format == "stored"
            else repartition_small_scan(ledger_df, "id_cxc")
        )

    def _feed(self) -> DataFrame:
        return read_table(self.spark, self.args.feed, schemas.FEED)

    def _messages(self) -> DataFrame:
        return read_feed_stream(self.spark, self.args.feed, self.args.files_per_batch)

    def _scores(self) -> DataFrame:
        return read_table(self.spark, self.args.scores, schemas.SCORES)

    def _trial(self) -> Trial:
        return Trial(self.args.holdout_share, self.args.threshold)

    def _follow(self, job: FeedJob) -> None:
        log.info("maintaining %s", job.table.path)
        job.start(self.args.every).awaitTermination()

    def run_all(self) -> None:
        """Run wide-table, payment-model and dashboard in turn, skipping stages that are up to date."""
        options = {
            "only": self.args.only,
            "strict": self.args.strict,
            "trial": self._trial(),
        }
        end_to_end_job.run_stages(self._ledger(), self.outputs, **options)

    def wide_table(self) -> None:
        """Audit the ledger and publish the wide table with its KPI and exploration reports."""
        wide_table_job.publish_wide_table(
            self._ledger(), self.outputs, strict=self.args.strict
        )

    def payment_model(self) -> None:
        """Select, evaluate and save the payment model, and score the published wide table."""
        payment_model_job.train_and_score(self.outputs, trial=self._trial())

    def dashboard(self) -> None:
        """Join the predictions to the wide table and export the dashboard dataset."""
        dashboard_job.export_dashboard_dataset(self.outputs, strict=self.args.strict)

    def kpis(self) -> None:
        """Export only the five KPI reports."""
        reports.export_kpis(enrich_receivables(self._ledger()), self.outputs)

    def explore(self) -> None:
        """Export only the numeric summary and the chart tables, computed over all ledger rows."""
        reports.export_exploration(enrich_receivables(self._ledger()), self.outputs)

    def ingest(self) -> None:
        """Load raw CSV extracts into a stored ledger, quarantining malformed lines."""
        ledger_jobs.ingest_extracts(
            read_extract_files(self.spark, self.args.extracts), self.outputs
        )

    def upsert(self) -> None:
        """Upsert a feed into the stored ledger, initializing it from --ledger on the first run."""
        ledger_jobs.upsert_ledger(self._ledger(), self._feed(), self.outputs)

    def refresh(self) -> None:
        """Refresh the published wide table from a feed."""
        wide_table_job.refresh_wide_table(self._feed(), self.outputs)

    def rescore(self) -> None:
        """Score the ledger with the saved model before and after applying a feed, and replace the predictions."""
        payment_model_job.rescore_portfolio(self._ledger(), self._feed(), self.outputs)

    def renew_model(self) -> None:
        """Evaluate the saved model after applying a feed, retrain if its AUC dropped, and replace the predictions."""
        renew_model(
            self._ledger(),
            self._feed(),
            self.outputs,
            self._trial(),
            self.args.max_auc_drop,
        )

    def validate_accounts(self) -> None:
        """Evaluate boosted trees on accounts held out from training."""
        validate_by_account(enrich_receivables(self._ledger()), self.outputs)

    def recalibrate(self) -> None:
        """Recalibrate stored probabilities against the outcomes in a feed, and publish them for open receivables."""
        republish_recalibrated(
            self._ledger(), self._scores(), self._feed(), self.outputs
        )

    def forecast(self) -> None:
        """Forecast total expected recovery: as stored, recalibrated, and including partial payments."""
        forecast_recovery(self._ledger(), self._scores(), self._feed(), self.outputs)

    def sql(self) -> None:
        """Run ad hoc SQL against the ledger and the named datasets."""
        result_df = Datasets(
            self._ledger(), self._scores() if self.args.scores else None
        ).sql(self.args.statement)
        if self.args.save_as:
            write_csv(result_df, self.args.save_as, replace=False)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=40)

    def stream_audit(self) -> None:
        """Incrementally update message counts and data quality findings per send date and snapshot."""
        self._follow(
            messages.build_snapshot_audit_job(
                self._messages(), self.outputs.table_path("feed_audit")
            )
        )

    def stream_ledger(self) -> None:
        """Maintain the latest version of each receivable in the feed."""
        self._follow(
            messages.build_current_versions_job(
                self._messages(), self.outputs.table_path("delivered_ledger")
            )
        )

    def stream_kpis(self) -> None:
        """Incrementally update the monthly recovery KPIs."""
        self._follow(
            live_totals.cohort_kpis(
                self._messages(), self._ledger(), self.outputs.table_path("cohort_kpis")
            )
        )

    def stream_accounts(self) -> None:
        """Incrementally update each account's payment history."""
        path = self.outputs.table_path("account_history")
        self._follow(
            live_totals.account_history(self._messages(), self._ledger(), path)
        )

    def stream_exposure(self) -> None:
        """Incrementally update the open exposure per probability band."""
        path = self.outputs.table_path("exposure_by_band")
        self._follow(
            live_totals.exposure_by_band(
                self._messages(), self._ledger(), self._scores(), path
            )
        )

    def stream_alerts(self) -> None:
        """Raise an alert when an account with a clean payment history has its first unpaid receivable."""
        path = self.outputs.table_path("first_default_alerts")
        self._follow(
            messages.first_default_alerts(self._messages(), self._ledger(), path)
        )

    def stream_scores(self) -> None:
        """Score new receivables with the saved model as they arrive."""
        path = self.outputs.table_path("new_receivable_scores")
        self._follow(
            messages.score_new_receivables(
                self._messages(), self._ledger(), self.outputs.model_path, path
            )
        )


# Maps each command to its options. A trailing "?" makes a required option optional.
COMMANDS = {
    Run.run_all: (*LEDGER_OPTIONS, "output", "strict", "only", *EVALUATION_OPTIONS),
    Run.wide_table: (*LEDGER_OPTIONS, "output", "strict"),
    Run.payment_model: ("output", *EVALUATION_OPTIONS),
    Run.dashboard: ("output", "strict"),
    Run.kpis: (*LEDGER_OPTIONS, "output"),
    Run.explore: (*LEDGER_OPTIONS, "output"),
    Run.ingest: ("extracts", "output"),
    Run.upsert: (*LEDGER_OPTIONS, "feed", "output"),
    Run.refresh: ("feed", "output"),
    Run.rescore: (*LEDGER_OPTIONS, "feed", "output"),
    Run.renew_model: (
        *LEDGER_OPTIONS,
        "feed",
        "output",
        *EVALUATION_OPTIONS,
        "max-auc-drop",
    ),
    Run.validate_accounts: (*LEDGER_OPTIONS, "output"),
    Run.recalibrate: (*LEDGER_OPTIONS, "scores", "feed", "output"),
    Run.forecast: (*LEDGER_OPTIONS, "scores", "feed", "output"),
    Run.sql: (*LEDGER_OPTIONS, "scores?", "statement", "save-as"),
    Run.stream_audit: STREAM_OPTIONS,
    Run.stream_ledger: STREAM_OPTIONS,
    Run.stream_kpis: (*LEDGER_OPTIONS, *STREAM_OPTIONS),
    Run.stream_accounts: (*LEDGER_OPTIONS, *STREAM_OPTIONS),
    Run.stream_exposure: (*LEDGER_OPTIONS, "scores", *STREAM_OPTIONS),
    Run.stream_alerts: (*LEDGER_OPTIONS, *STREAM_OPTIONS),
    Run.stream_scores: (*LEDGER_OPTIONS, *STREAM_OPTIONS),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            option, optional_marker, _ = option.partition("?")
            subparser.add_argument(
                f"--{option}",
                **OPTIONS[option] | ({"required": False} if optional_marker else {}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the input is missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(Run(build_session(), args))
    except (MissingInputError, SchemaError, ValidationError) as error:
        log.error("%s", error)
        return 1
    return 0

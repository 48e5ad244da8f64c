"""Run the monthly refresh end to end, from analyst correction sheets to verified search indexes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import VerificationError
from marketloom.plans.labels.backfill import backfill_labels
from marketloom.plans.labels.corrections import DEFAULT_RUN_TIME, record_sheets
from marketloom.plans.labels.dictionaries import rebuild_dictionaries
from marketloom.plans.labels.relabel import apply_label_dictionaries
from marketloom.plans.search.indexes import check_index_counts, publish_indexes
from marketloom.runtime.progress import ProgressStore
from marketloom.runtime.scratch import materialize, new_scratch_path, shuffle_cleanup
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_tables


@dataclass(frozen=True)
class MonthlyRefresh:
    """A refresh cycle identified by ``run_time``. Appends to the ``history`` table and writes all other output under ``root``."""

    landing: DataFrame
    summary: DataFrame
    history: str
    root: str
    run_time: datetime

    def run(self) -> DataFrame:
        """Run this cycle's remaining steps and return the verified count of each index.

        Every step is idempotent, so rerunning after an interruption at any point produces the same result.
        """
        progress = ProgressStore(self.summary.sparkSession, f"{self.root}/progress")
        cycle_id = self.run_time.isoformat()
        steps = (
            self.record_sheets,
            self.rebuild_dictionaries,
            self.relabel,
            self.backfill,
            self.publish,
        )
        for step_index in range(progress.read().get(cycle_id, 0), len(steps)):
            steps[step_index]()
            progress.write({cycle_id: step_index + 1})
        counts_df = materialize(
            check_index_counts(self._table("summary").read(), *self._index_paths())
        )
        if mismatch := counts_df.filter(F.col("status") != "match").first():
            progress.write({cycle_id: steps.index(self.publish)})
            raise VerificationError(
                f"the index of {mismatch.index_category} has the status {mismatch.status}"
            )
        return counts_df

    def record_sheets(self) -> None:
        """Append the sheets' rules to the history, replacing any written by an interrupted run of this cycle."""
        history_table = StoredTable(self.summary.sparkSession, self.history)
        is_current_cycle = F.col("create_time") == self.run_time
        if (
            history_table.exists()
            and not history_table.read().filter(is_current_cycle).isEmpty()
        ):
            history_table.replace(history_table.read().filter(~is_current_cycle))
        record_sheets(
            self.landing, self.history, f"{self.root}/unusable_lines", self.run_time
        )

    def rebuild_dictionaries(self) -> None:
        history_df = StoredTable(self.summary.sparkSession, self.history).read()
        rebuild_dictionaries(history_df, self._table("dictionaries").path).complete()

    def relabel(self) -> None:
        with shuffle_cleanup(self.summary.sparkSession):
            labelled_df = apply_label_dictionaries(
                self.summary, self._table("dictionaries").read()
            )
            self._table("summary", ["pt_ym"]).replace_verified(
                labelled_df, same_count_as=self.summary
            )

    def backfill(self) -> None:
        with shuffle_cleanup(self.summary.sparkSession):
            backfill_labels(
                self.summary.sparkSession,
                self._table("summary").path,
                f"{self.root}/chosen_labels",
            )

    def publish(self) -> None:
        publish_indexes(
            self._table("summary").read(), *self._index_paths(), run_time=self.run_time
        ).complete()

    def _table(self, name: str, partition_by: list[str] | None = None) -> StoredTable:
        return StoredTable(
            self.summary.sparkSession, f"{self.root}/{name}", partition_by
        )

    def _index_paths(self) -> tuple[str, str]:
        return f"{self.root}/indexes", f"{self.root}/index_metadata"


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full cycle of corrections, relabelling and publishing, and return each search index's verified count."""
    landing_df, summary_df, history_df = load_tables(
        spark, data_dir, "landing_lines", "market_summary", "mapping_history"
    )
    paths = create_working_copy(history_df, "history"), new_scratch_path(
        spark, "refresh"
    )
    return MonthlyRefresh(landing_df, summary_df, *paths, DEFAULT_RUN_TIME).run()

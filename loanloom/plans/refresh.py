"""Resumable full refresh pipeline, from a CSV delivery to the published reports."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.concurrency import run_concurrently
from loanloom.functions.text import case_when, literal
from loanloom.operators import quality
from loanloom.operators.budget import GROWTH_FACTOR
from loanloom.operators.delivery import get_valid_records
from loanloom.operators.measures import EXACT_BASE_METRICS
from loanloom.operators.sampling import SEED, YEARLY_CAP
from loanloom.operators.scoring import scored_fact
from loanloom.operators.star import BORROWER, GRADE, lean_fact
from loanloom.plans import modelling, publishing
from loanloom.plans.warehouse import BUDGET_TABLE, STAR_TABLES, Warehouse
from loanloom.rules import CALENDAR_RANGE, STANDARD_RULES, Rules
from loanloom.sources.deliveries import read_delivery
from loanloom.sources.folders import Folder
from loanloom.sources.scratch import staging_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshConfig:
    """Settings that, together with the input delivery, determine the output of a refresh."""

    rules: Rules = STANDARD_RULES
    strict: bool = False
    days: tuple[date, date] = CALENDAR_RANGE
    sample_cap: int = YEARLY_CAP
    sample_seed: int = SEED
    growth: float = GROWTH_FACTOR
    database: str | None = None


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that is either skipped or rerun in full on resume.

    ``steps`` yields at each safe stopping point, and ``is_intact`` checks that the output exists.
    """

    name: str
    steps: Callable[[], Iterator[None]]
    is_intact: Callable[[], bool]


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped on request. Rerun with ``resume`` to finish it."""


class StageJournal:
    """Tracks which run completed each stage in a JSON file alongside the output.

    Completed stages are reused only when resuming with the same inputs. A corrupt journal is
    treated as empty, which at worst repeats work.
    """

    def __init__(self, file: Folder):
        self._file = file
        try:
            state = json.loads(file.read_text()) if file.exists() else {}
        except ValueError:
            state = {}
        self.run: int = state.get("run", 0)
        self.inputs: str | None = state.get("inputs")
        self.finished: dict[str, int] = state.get("finished", {})

    def begin(self, input_fingerprint: str, reused_stages: Sequence[str]) -> None:
        """Start a new run, keeping completion records only for ``reused_stages``."""
        self.run += 1
        self.inputs = input_fingerprint
        self.finished = {stage: self.finished[stage] for stage in reused_stages}
        self._save()

    def finish(self, stage: str) -> None:
        """Mark ``stage`` as completed by the current run."""
        self.finished[stage] = self.run
        self._save()

    def _save(self) -> None:
        state = {"run": self.run, "inputs": self.inputs, "finished": self.finished}
        self._file.write_text(json.dumps(state, indent=2))


class RefreshPipeline:
    """Runs the extract, clean, star, export and analysis stages on the delivery at ``source``.

    Each downstream stage reads only what earlier stages wrote under ``output``, and every stage
    overwrites its own tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        settings: RefreshConfig = RefreshConfig(),
    ):
        self.source = Folder(spark, source)
        self.settings = settings
        self.warehouse = Warehouse(Folder(spark, output), settings.database)
        self._journal_file = self.warehouse.root / "_refresh.json"

    @staging_scope()
    def run(
        self, resume: bool = False, stop_if: Callable[[str], bool] | None = None
    ) -> None:
        """Run all stages or, with ``resume``, continue from the first incomplete stage.

        ``stop_if`` is called with the stage name after every step. If it returns True, e.g. at the
        end of a maintenance window, ``RefreshStopped`` is raised and that stage stays incomplete.
        """
        stages = self._stages()
        journal = StageJournal(self._journal_file)
        input_fingerprint = repr((self.source.fingerprint(), self.settings))

        reused_stages: list[str] = []
        if resume and journal.inputs == input_fingerprint:
            for stage in stages:
                if stage.name not in journal.finished or not stage.is_intact():
                    break
                reused_stages.append(stage.name)
        journal.begin(input_fingerprint, reused_stages)
        log.info(
            "run %d reuses: %s", journal.run, ", ".join(reused_stages) or "nothing"
        )

        for stage in stages[len(reused_stages) :]:
            for _ in stage.steps():
                if stop_if is not None and stop_if(stage.name):
                    raise RefreshStopped(f"stopped during the {stage.name} stage")
            journal.finish(stage.name)
            log.info("finished the %s stage", stage.name)

    def report(self, name: str) -> DataFrame:
        """Read a published report by name."""
        return publishing.read_report(name, self.warehouse)

    def inventory(self) -> DataFrame:
        """List each output table of a completed refresh, its row count and the run that wrote it."""
        warehouse = self.warehouse
        star, serving = warehouse.star, warehouse.serving
        tables = {
            "loans_slim": ("extract", warehouse.extract.read()),
            "loans_clean": ("clean", warehouse.clean.read()),
            **{name: ("star", star.release.read(name)) for name in STAR_TABLES},
            "fact_scored": ("export", serving.fact()),
            "fact_sample": ("export", warehouse.sample.read()),
            BUDGET_TABLE: ("analysis", serving.budget()),
        }
        run_by_stage = StageJournal(self._journal_file).finished
        run_expr = case_when(
            (f"table_name = {literal(name)}", run_by_stage[stage])
            for name, (stage, _) in tables.items()
        )
        table_dfs = {name: df for name, (_, df) in tables.items()}
        return quality.count_table_rows(table_dfs).selectExpr(
            "*", f"{run_expr} AS written_by_run"
        )

    def _stages(self) -> list[Stage]:
        warehouse = self.warehouse

        def is_export_complete() -> bool:
            return (
                all(map(warehouse.serving.release.is_intact, STAR_TABLES))
                and warehouse.sample.is_committed()
            )

        def is_analysis_complete() -> bool:
            reports_committed = all(
                (warehouse.reports / name).is_committed() for name in publishing.REPORTS
            )
            return reports_committed and warehouse.serving.release.is_intact(
                BUDGET_TABLE
            )

        return [
            Stage("extract", self._extract, warehouse.extract.is_committed),
            Stage("clean", self._clean, warehouse.clean.is_committed),
            Stage(
                "star",
                self._star,
                lambda: all(map(warehouse.star.release.is_intact, STAR_TABLES)),
            ),
            Stage("export", self._export, is_export_complete),
            Stage("analysis", self._analyse, is_analysis_complete),
        ]

    def _extract(self) -> Iterator[None]:
        delivery = read_delivery(self.source)
        self.warehouse.extract.write(
            get_valid_records(delivery.records, delivery.layout)
        )
        yield

    def _clean(self) -> Iterator[None]:
        extract_df = self.warehouse.extract.read()
        settings = self.settings
        modelling.store_clean(
            extract_df, self.warehouse, settings.rules, "record_id", settings.strict
        )
        yield

    def _star(self) -> Iterator[None]:
        modelling.write_star(
            self.warehouse.clean.read(), self.warehouse, self.settings.days
        )
        yield
        modelling.check_star(self.warehouse)
        yield

    def _export(self) -> Iterator[None]:
        warehouse = self.warehouse
        star = self.warehouse.star
        settings = self.settings
        scored_df = scored_fact(
            lean_fact(star.fact()), star.lookups(GRADE, BORROWER), settings.rules
        )
        # Sample by loan_id because source IDs may be null or duplicated.
        sample_args = settings.sample_cap, settings.sample_seed, "loan_id"
        with warehouse.serving.revised() as draft:
            publishing.copy_dimensions(star, draft)
            yield
            run_concurrently(
                warehouse.spark,
                lambda: publishing.report_control_totals(
                    draft.write_fact(scored_df), warehouse
                ),
                lambda: publishing.publish_sample(
                    lean_fact(star.fact()), warehouse, *sample_args
                ),
            )
        yield

    def _analyse(self) -> Iterator[None]:
        publishing.publish_analysis(
            self.warehouse, self.settings.growth, EXACT_BASE_METRICS
        )
        yield

"""One pipeline run over a folder of landed input tables.

A :class:`Workspace` knows where the inputs live and keeps the tables it
derives from them in the shared work folder. Each derived table is built once
by its job, written, and read back by every later step, so the dictionary,
warehouse and panel are computed once per run however many reports read them.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from rxtide.operators import events as ev
from rxtide.operators import features as ft
from rxtide.operators import identity as idn
from rxtide.operators.staging import stage_typed
from rxtide.plans import jobs
from rxtide.session import work_root
from rxtide.sources.approvals import load_approvals
from rxtide.sources.directory import flatten_directory
from rxtide.sources.replies import parse_code_status, parse_related_ingredients
from rxtide.sources.tables import input_states, read_claims, read_input

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple[str, str], "Workspace"] = {}

_CROSSWALK = ("drug_claims", "ndc_listings", "ndc_status_replies")
_WAREHOUSE = (*_CROSSWALK, "ingredient_replies")
_EVENTS = (*_WAREHOUSE, "drug_approvals")
#: The landed tables that each derived table is made from; those not named here depend on all.
MADE_FROM = {
    "staging": ("drug_claims",), "directory": ("ndc_listings",), "approvals": ("drug_approvals",),
    "code_history": _CROSSWALK, "crosswalk": _CROSSWALK, "concepts": _WAREHOUSE, "crosswalk_enriched": _WAREHOUSE,
    "warehouse": _WAREHOUSE, "generic_share": _EVENTS, "entry_fits": _EVENTS, "modeling_panel": _EVENTS,
}


def workspace(spark: SparkSession, source_dir: str) -> "Workspace":
    """The workspace of ``source_dir`` in this session's work folder.

    Every call looks for landed files. When a table's files change, what is derived
    from that table is built anew on its next use; the rest stays.
    """
    key = (work_root(spark), source_dir)
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None or ws.spark is not spark:
            ws = _WORKSPACES[key] = Workspace(spark, source_dir)
        ws.states = input_states(spark, source_dir)
        return ws


class Workspace:
    """Derived tables of one input folder, built on first use and then reused."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source = source_dir
        tag = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
        self.root = f"{work_root(spark)}/pipeline-{tag}-{uuid.uuid4().hex[:8]}"
        # Lookups are never repeated, so their history outlives sessions and changes of the inputs.
        self.lookups = f"{work_root(spark)}/lookups-{tag}"
        self.states: dict[str, str] = {}
        self._looked_up: set[str] = set()
        self._lock = threading.RLock()

    # ------------------------------------------------------------ helpers
    def path(self, name: str) -> str:
        """Where a derived table lies while the files that it is made from stay as they are."""
        states = [self.states.get(t, "") for t in MADE_FROM.get(name, sorted(self.states))]
        return f"{self.root}/{name}-{hashlib.sha1(' '.join(states).encode('utf-8')).hexdigest()[:12]}"

    def _materialized(self, name: str, build) -> DataFrame:
        path = self.path(name)
        with self._lock:
            if not jobs.table_ready(self.spark, path):
                build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------- inputs
    def raw_claims(self) -> DataFrame:
        return read_claims(self.spark, self.source)

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source, name)

    # ------------------------------------------------------------ staging
    def typed(self) -> DataFrame:
        return stage_typed(self.raw_claims())

    def staging_zone(self) -> str:
        zone = self.path("staging")
        with self._lock:
            if not jobs.table_ready(self.spark, zone):
                jobs.stage_claims(self.raw_claims(), zone)
        return zone

    def staged(self) -> DataFrame:
        return jobs.read_staged(self.spark, self.staging_zone())

    def quarantine(self) -> DataFrame:
        return jobs.read_quarantine(self.spark, self.staging_zone())

    # --------------------------------------------------------- dictionary
    def directory(self) -> DataFrame:
        return self._materialized("directory",
                                  lambda: flatten_directory(self.input("ndc_listings")))

    def approvals(self) -> DataFrame:
        return self._materialized("approvals",
                                  lambda: load_approvals(self.input("drug_approvals")))

    def code_status(self) -> DataFrame:
        return parse_code_status(self.input("ndc_status_replies"))

    def related(self) -> DataFrame:
        return parse_related_ingredients(self.input("ingredient_replies"))

    def worklist(self) -> DataFrame:
        return idn.unmatched_worklist(self.staged(), self.directory())

    def _looked(self, name: str, refresh) -> str:
        """The path of a stored lookup table, after adding what changed inputs ask for."""
        stored, asked = f"{self.lookups}/{name}", self.path(name)
        with self._lock:
            if asked not in self._looked_up:
                refresh(stored)
                self._looked_up.add(asked)
        return stored

    def history(self) -> DataFrame:
        path = self._looked("code_history", lambda p: jobs.refresh_code_history(self.worklist(), self.code_status(), p))
        return self.spark.read.schema(jobs.HISTORY).parquet(path)

    def crosswalk(self) -> DataFrame:
        path = self.path("crosswalk")
        with self._lock:
            if not jobs.table_ready(self.spark, path):
                return jobs.write_crosswalk(self.directory(), self.history(), path)
        return self.spark.read.parquet(path)

    def concepts(self) -> DataFrame:
        path = self._looked("concepts", lambda p: jobs.refresh_concepts(self.crosswalk(), self.related(), p))
        return self.spark.read.schema(jobs.CONCEPTS).parquet(path)

    def enriched(self) -> DataFrame:
        return self._materialized(
            "crosswalk_enriched", lambda: idn.enrich_crosswalk(self.crosswalk(), self.concepts()))

    # ---------------------------------------------------------- warehouse
    def warehouse(self) -> tuple[DataFrame, DataFrame]:
        root = self.path("warehouse")
        with self._lock:
            if not (jobs.table_ready(self.spark, f"{root}/dim_drug")
                    and jobs.table_ready(self.spark, f"{root}/fact_utilization")):
                jobs.build_warehouse(self.staged(), self.enriched(), root, fail_on_violation=False)
        return (self.spark.read.parquet(f"{root}/dim_drug"),
                self.spark.read.parquet(f"{root}/fact_utilization"))

    def dim(self) -> DataFrame:
        return self.warehouse()[0]

    def fact(self) -> DataFrame:
        return self.warehouse()[1]

    # ------------------------------------------------------------- events
    def candidates(self) -> DataFrame:
        return ev.loe_candidates(self.approvals())

    def totals(self) -> DataFrame:
        dim, fact = self.warehouse()
        return ev.molecule_quarter_totals(fact, dim)

    def approval_panel(self, min_pre_rx: float = 10000) -> DataFrame:
        return ev.approval_event_panel(self.totals(), self.candidates(), min_pre_rx)

    def shares(self) -> DataFrame:
        return self._materialized(
            "generic_share",
            lambda: ev.generic_share(self.staged(), self.enriched(), self.candidates()))

    def entries(self) -> DataFrame:
        return ev.observed_entry(self.shares())

    def entry_panel(self, min_pre_rx: float = 10000) -> DataFrame:
        return ev.entry_event_panel(self.shares(), self.entries(), min_pre_rx)

    def entry_fits(self) -> DataFrame:
        return self._materialized("entry_fits", lambda: ev.entry_erosion_fits(self.entry_panel()))

    # -------------------------------------------------------------- panel
    def panel(self) -> DataFrame:
        def build():
            dim, fact = self.warehouse()
            return ft.modeling_panel(fact, dim, self.entry_fits())
        return self._materialized("modeling_panel", build)

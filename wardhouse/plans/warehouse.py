"""The catalog of thirteen models, exposed as views over a data directory or materialised as tables."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.counted import with_unit_weight
from wardhouse.operators.frames import union_all
from wardhouse.operators.layout import cluster_by_range
from wardhouse.plans import marts, staging
from wardhouse.session import run_concurrently
from wardhouse.settings import CALENDAR_END, RUN_DATE
from wardhouse.sources.schemas import SOURCE_TABLES
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.sources.versioned import CommitMetadata

logger = logging.getLogger(__name__)

# A model reads only from the layer before its own; staging reads the landing tables.
LAYERS = ("staging", "marts")

# The visits table with all changes merged in, and the commit metadata key for the version the fact was built from.
VISITS_TABLE = "silver_visits"
VISITS_VERSION = "visits_version"

# The inputs that contribute only join fan-out and the patient key to a fact.
_NON_UNIQUE_INPUTS = ("stg_patients", "stg_doctors")


@dataclass(frozen=True)
class Model:
    """A table built by calling ``build`` with the tables named in ``inputs``."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()


def models(spark: SparkSession, run_date: date) -> dict[str, Model]:
    """Return the six staging and seven star schema models by name. ``dim_date`` covers the run date's year."""
    calendar_end = max(CALENDAR_END, date(run_date.year, 12, 31))
    return {
        "stg_patients": Model(
            "staging", partial(staging.stg_patients, run_date=run_date), ("patients",)
        ),
        "stg_doctors": Model("staging", staging.stg_doctors, ("doctors",)),
        "stg_departments": Model("staging", staging.stg_departments, ("departments",)),
        "stg_appointments": Model(
            "staging", staging.stg_appointments, ("appointments",)
        ),
        "stg_lab_results": Model("staging", staging.stg_lab_results, ("lab_results",)),
        "stg_billing": Model("staging", staging.stg_billing, ("billing",)),
        "dim_patient": Model("marts", marts.dim_patient, ("stg_patients",)),
        "dim_doctor": Model("marts", marts.dim_doctor, ("stg_doctors",)),
        "dim_department": Model("marts", marts.dim_department, ("stg_departments",)),
        "dim_date": Model("marts", partial(marts.dim_date, spark, end=calendar_end)),
        "fact_visits": Model(
            "marts",
            marts.fact_visits,
            ("stg_appointments", "stg_patients", "stg_doctors", "stg_departments"),
        ),
        "fact_billing": Model(
            "marts", marts.fact_billing, ("stg_billing", "stg_patients")
        ),
        "fact_lab_results": Model(
            "marts", marts.fact_lab_results, ("stg_lab_results", "stg_patients")
        ),
    }


class Warehouse:
    """Access to the tables and models in a data directory: ``Warehouse(spark, data_dir)["fact_visits"]``.

    Materialised models are read from the directory. Any other model is a view over its
    inputs, so a query computes only the columns and joins that it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_date: date = RUN_DATE):
        self.spark = spark
        self.data_dir = data_dir
        self.models = models(spark, run_date)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if view := self._unbuilt_model(name):
                self._frames[name] = view.build(*self.read(*view.inputs))
            else:
                self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def _unbuilt_model(self, name: str) -> Model | None:
        is_view = (
            name in self.models
            and not get_versioned_table(self.spark, self.data_dir, name).exists()
        )
        return self.models[name] if is_view else None

    def of_patients(
        self, name: str, patient_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a table or model restricted to the rows that ``patient_filter`` selects by ``patient_id``.

        The filter is applied to a view's source scans, because Spark does not push a semi-join below computed
        columns, and would stage and join the rows of all patients first.
        """
        if view := self._unbuilt_model(name):
            return view.build(
                *[self.of_patients(source, patient_filter) for source in view.inputs]
            )
        return (
            patient_filter(self[name])
            if "patient_id" in self[name].columns
            else self[name]
        )

    def counted(self, fact: str, *, patient_key: bool = True) -> DataFrame:
        """Return a fact as weighted rows for aggregation. For a view, this avoids fan-out from duplicate dimension rows.

        With ``patient_key=False``, multiple current versions of a patient also count as duplicates.
        """
        if view := self._unbuilt_model(fact):
            events, patients, *other_inputs = self.read(*view.inputs)
            if not patient_key:
                patients = patients.drop("effective_date")
            weighted_df = view.build(with_unit_weight(events), patients, *other_inputs)
        else:
            weighted_df = with_unit_weight(self[fact])
        return weighted_df if patient_key else weighted_df.drop("patient_key")

    def clustered(self, fact: str) -> DataFrame:
        """Return a fact range-partitioned and sorted by its cluster key. A view hashes its keys after the sort."""
        if view := self._unbuilt_model(fact):
            return view.build(
                *self.read(*view.inputs), cluster_by=marts.CLUSTER_KEYS[fact]
            )
        return cluster_by_range(self[fact], marts.CLUSTER_KEYS[fact])

    def unrepeated(self, fact: str) -> DataFrame:
        """Return a fact without ``patient_key``, for distinct counts. A view skips reading patients and doctors."""
        if view := self._unbuilt_model(fact):
            inputs = [
                self[name].limit(0) if name in _NON_UNIQUE_INPUTS else self[name]
                for name in view.inputs
            ]
            return view.build(*inputs).drop("patient_key")
        return self[fact].drop("patient_key")

    def read(self, *names: str) -> list[DataFrame]:
        """Return the given tables or models in the requested order."""
        return [self[name] for name in names]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the given tables or models, keyed by name."""
        return {name: self[name] for name in names}

    def landing(self) -> dict[str, DataFrame]:
        """Return the six landing tables."""
        return self.tables(SOURCE_TABLES)

    def marts(self) -> dict[str, DataFrame]:
        """Return the seven star schema tables."""
        return self.tables(self.model_names("marts"))

    def counted_marts(self) -> dict[str, DataFrame]:
        """Return the star schema tables, with facts as weighted rows."""
        return {
            name: self.counted(name) if name in marts.FACTS else self[name]
            for name in self.model_names("marts")
        }

    def model_names(self, layer: str) -> list[str]:
        """Return the model names in the ``staging`` or ``marts`` layer."""
        return [name for name, model in self.models.items() if model.layer == layer]

    def publish(self, name: str) -> DataFrame:
        """Register a table or model as a temporary view of the same name, and return it."""
        self[name].createOrReplaceTempView(name)
        return self[name]


class BuildFailedError(RuntimeError):
    """Raised when some models fail to build. All models that do not depend on them have been committed."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        super().__init__(
            f"failed: {', '.join(sorted(failed))}; skipped: {', '.join(sorted(skipped)) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def build_warehouse(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    run_date: date,
    run_id: str | None = None,
    *,
    cluster_facts: bool = False,
) -> Warehouse:
    """Materialise all models in ``output_dir`` layer by layer, committing each one atomically.

    An interrupted build is safe to rerun. Given the same ``run_id``, it resumes: models that
    this run has already committed are not rebuilt. ``cluster_facts`` costs one more shuffle
    per fact, and lets filtered reads and deletes skip most of its files.

    If changes have been merged into the silver visits table, ``fact_visits`` is built from that table.
    """
    catalog = models(spark, run_date)
    cluster_keys = marts.CLUSTER_KEYS if cluster_facts else {}
    failed: dict[str, Exception] = {}
    skipped: list[str] = []

    def read_source(source: str) -> DataFrame:
        return read_table(
            spark, output_dir if source in catalog else landing_dir, source
        )

    def resolve_inputs(name: str) -> tuple[list[DataFrame], CommitMetadata]:
        inputs = {source: read_source(source) for source in catalog[name].inputs}
        commit_metadata = {"run_id": run_id or ""}
        silver_table = get_versioned_table(spark, landing_dir, VISITS_TABLE)
        if name == "fact_visits" and (silver_version := silver_table.current()).number:
            inputs["stg_appointments"], commit_metadata[VISITS_VERSION] = (
                silver_table.read(silver_version),
                silver_version.number,
            )
        if name in marts.FACTS and not cluster_facts:
            # Use a sort-merge join: compressed file sizes greatly underestimate the broadcast size of the patients.
            # It also keeps each patient's rows adjacent, so the patient key compresses well.
            inputs["stg_patients"] = inputs["stg_patients"].hint("merge")
        return list(inputs.values()), commit_metadata

    def build_model(name: str) -> None:
        model = catalog[name]
        table = get_versioned_table(spark, output_dir, name)
        if any(source in failed or source in skipped for source in model.inputs):
            logger.warning(
                "model %s is skipped, because one of its inputs was not built", name
            )
            skipped.append(name)
        elif run_id and table.current().marks.get("run_id") == run_id:
            logger.info(
                "model %s is kept from an earlier attempt of run %s", name, run_id
            )
        else:
            try:
                inputs, commit_metadata = resolve_inputs(name)
                cluster_by = cluster_keys.get(name, ())
                model_df = (
                    model.build(*inputs, cluster_by=cluster_by)
                    if cluster_by
                    else model.build(*inputs)
                )
                table.replace(
                    model_df,
                    cluster_by=cluster_by,
                    presorted=True,
                    marks=commit_metadata,
                )
            except Exception as error:
                logger.error("model %s failed: %s", name, error)
                failed[name] = error

    for layer in LAYERS:
        run_concurrently(
            spark,
            [
                partial(build_model, name)
                for name, model in catalog.items()
                if model.layer == layer
            ],
        )
    if failed:
        raise BuildFailedError(failed, skipped) from next(iter(failed.values()))
    return Warehouse(spark, output_dir, run_date)


def summarise_models(warehouse: Warehouse) -> DataFrame:
    """Return the row, distinct key and null key counts of each model, using its first column as the key."""

    def summarise_model(name: str) -> DataFrame:
        key = F.col(warehouse[name].columns[0])
        return warehouse[name].agg(
            F.lit(name).alias("model_name"),
            F.lit(warehouse.models[name].layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count_if(key.isNull()).alias("null_keys"),
        )

    return union_all(summarise_model(name) for name in warehouse.models)

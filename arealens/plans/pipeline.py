"""The scoring pipeline from raw tables to the fact, in memory or through stored stages.

In memory, every stage is a lazy DataFrame and the suburb-grain star join is
checkpointed once so the statistics passes do not re-aggregate the sales. With a
`StageRun`, each stage is written whole to the store and read back; a resumed run
reads the stages it already committed and recomputes only the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arealens.config import PipelineParams
from arealens.plans import census, commute, dimension, fact, growth, offences, quality, sales
from arealens.sources.store import StageRun, ensure_checkpoint_dir
from arealens.sources.tables import RawTables

class AreaPipeline:
    """Lazily built stages of one refresh, keyed by stage name."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        params: PipelineParams = PipelineParams(),
        run: StageRun | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, tables_dir)
        self.params = params
        self.run = run
        self._frames: dict[str, DataFrame] = {}
        self._outcome: Observation | None = None

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._frames:
            if self.run is None:
                self._frames[name] = build()
            elif name in self.run.committed():
                self._frames[name] = self.run.read(name)
            else:
                self._frames[name] = self.run.write(name, build())
        return self._frames[name]

    @property
    def dimension(self) -> DataFrame:
        return self._stage(
            "dim_suburb", lambda: dimension.build_dimension(self.raw.area_shapes, self.params.region)
        )

    @property
    def valid_sales(self) -> DataFrame:
        return sales.valid_sales(self.raw.property_sales, self.params.sales)

    @property
    def staged_sales(self) -> DataFrame:
        def build() -> DataFrame:
            # A stored stage is written right away, so its outcome is there for the report.
            self._outcome = Observation() if self.run is not None else None
            return sales.stage_sales(
                self.raw.property_sales, self.dimension, self.params.as_of, self.params.sales, self._outcome
            )

        return self._stage("stg_vg_sales", build)

    def sales_report(self) -> DataFrame:
        """Counts and dates of the raw, valid and staged sales, from the pass that staged them."""
        staged = self.staged_sales
        return quality.sales_staging_report(self.raw.property_sales, staged, self.params.sales, self._outcome)

    @property
    def population(self) -> DataFrame:
        return self._stage(
            "stg_census_g01", lambda: census.stage_population(self.raw.census_g01, self.dimension)
        )

    @property
    def medians(self) -> DataFrame:
        return self._stage(
            "stg_census_g02", lambda: census.stage_medians(self.raw.census_g02, self.dimension)
        )

    @property
    def offence_totals(self) -> DataFrame:
        return offences.offence_totals(self.raw.offence_months, self.params.offences)

    @property
    def offences(self) -> DataFrame:
        return self._stage(
            "stg_crime",
            lambda: offences.stage_offences(
                self.offence_totals, self.dimension, self.population, self.params.offences
            ),
        )

    @property
    def commute(self) -> DataFrame:
        return self._stage(
            "stg_commute", lambda: commute.stage_commute(self.dimension, self.params.commute)
        )

    @property
    def growth(self) -> DataFrame:
        return self._stage(
            "stg_sales_agg",
            lambda: growth.price_growth(self.staged_sales, self.params.as_of, self.params.growth),
        )

    @property
    def star(self) -> DataFrame:
        if "star" not in self._frames:
            star = fact.join_star(
                self.dimension, self.population, self.medians, self.growth, self.offences, self.commute
            )
            self._frames["star"] = star if self.run is not None else self._cut(star)
        return self._frames["star"]

    def _cut(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of a suburb-grain table so that the statistics passes read it once."""
        # Persisting first lets the checkpoint write reuse the computed rows
        # instead of computing them a second time.
        ensure_checkpoint_dir(self.spark)
        cached = df.persist()
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out

    def fact_per(self, group: str, values: Column, growth: DataFrame) -> DataFrame:
        """One fact for each value of the array `values`, from the `growth` of that group's sales.

        `growth` has a column `group`. Each fact has its own scales and drops its own unpriced
        suburbs; whatever doesn't come from sales is the same in all."""
        dim = self.dimension.withColumn(group, F.explode(values))
        star = fact.join_star(dim, self.population, self.medians, growth, self.offences, self.commute, [group])
        return fact.build_fact(fact.score_pillars(self._cut(star), self.params.fact, [group]))

    @property
    def scored(self) -> DataFrame:
        """Raw and normalised pillars for every dimension row, before the price filter."""
        if "scored" not in self._frames:
            self._frames["scored"] = fact.score_pillars(self.star, self.params.fact)
        return self._frames["scored"]

    @property
    def fact(self) -> DataFrame:
        return self._stage("fact_suburb_metrics", lambda: fact.build_fact(self.scored))

    def build_all(self) -> DataFrame:
        """Build (or resume) every stage in dependency order and return the fact."""
        for stage in (
            "dimension",
            "staged_sales",
            "population",
            "medians",
            "offences",
            "commute",
            "growth",
        ):
            getattr(self, stage)
        return self.fact

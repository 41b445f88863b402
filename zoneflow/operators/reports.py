"""The shop's three top-ten reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from zoneflow.functions.times import as_date, week_start
from zoneflow.operators.joins import union_by_name
from zoneflow.operators.ranking import TOP_K, ranking_order, top


@dataclass(frozen=True)
class Report:
    """Ranks the values of one column of a cleansed dataset by an aggregate. Null is ranked like any other value."""

    name: str
    dataset: str
    item: str
    aggregate: str
    measure: str
    # The measure's key in the JSON output.
    json_key: str
    item_type: str = "bigint"
    measure_type: str = "double"

    def rank(
        self, cleansed: DataFrame, k: int = TOP_K, per: Sequence[str] = ()
    ) -> DataFrame:
        totals = cleansed.groupBy(*per, self.item).agg(
            expr(self.aggregate).alias(self.measure)
        )
        return self.rank_totals(totals, k, per)

    def rank_totals(
        self, totals: DataFrame, k: int = TOP_K, per: Sequence[str] = ()
    ) -> DataFrame:
        """Rank pre-aggregated rows with one measure per item."""
        return top(
            totals.select(*per, self.item, self.measure),
            ranking_order(self.measure, self.item),
            k,
            per,
        )

    def as_lines(self, ranked: DataFrame) -> DataFrame:
        """Convert a ranking to the schema shared by all reports."""
        return ranked.select(
            lit(self.name).alias("report"),
            *(name for name in ranked.columns if name not in (self.item, self.measure)),
            col(self.item).cast("string").alias("item"),
            col(self.measure).cast("double").alias("measure"),
        )


TOP_PRODUCTS = Report(
    name="top-products",
    dataset="transactions",
    item="product_id",
    aggregate="count(*)",
    measure="n_transactions",
    json_key="count",
    measure_type="bigint",
)
ADS_PERFORMANCE = Report(
    name="ads-performance",
    dataset="ads",
    item="ad_name",
    aggregate="avg(ctr)",
    measure="avg_ctr",
    json_key="avg(ctr)",
    item_type="string",
)
LOGS_SUMMARY = Report(
    name="logs-summary",
    dataset="logs",
    item="user_id",
    aggregate="avg(response_time)",
    measure="avg_response_time",
    json_key="avg(response_time)",
)
REPORTS = (TOP_PRODUCTS, ADS_PERFORMANCE, LOGS_SUMMARY)


def weekly_rankings(
    cleansed_tables: Mapping[str, DataFrame], k: int = TOP_K
) -> DataFrame:
    """Compute all three reports per week from cleansed tables keyed by name. Undated rows are excluded."""

    def rank_by_week(report: Report) -> DataFrame:
        df = cleansed_tables[report.dataset]
        event_date = (
            as_date(col("date")) if dict(df.dtypes)["date"] == "string" else col("date")
        )
        with_week = df.withColumn("week", week_start(event_date)).filter(
            isnotnull("week")
        )
        return report.as_lines(report.rank(with_week, k, per=["week"]))

    return union_by_name(map(rank_by_week, REPORTS))

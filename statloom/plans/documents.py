"""Reports shaped as JSON documents for publication.

Two shapes:

* a *chart document* ``{id, title, chartType, data}`` whose ``data`` is the
  report's rows in a given order;
* a *records document*: the rows as an array of records, optionally with
  upper-case keys and nested under one root key.

A report that feeds a document is small by construction (one row per team
and phase, or per season), so its rows are gathered into one array with
``collect_list`` inside a single aggregation and sorted with ``array_sort``;
nothing is collected to the driver.  Each document is written as a JSON text
file into a folder of this run and read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.plans import reports
from statloom.session import new_run_folder
from statloom.sources.store import TableStore

JSON_NULLS = {"ignoreNullFields": "false"}


def ordered_records(df: DataFrame, order: Sequence[str], fields: Sequence[tuple[str, Column]]) -> Column:
    """Aggregate: the rows of ``df`` as an array of ``fields`` structs sorted by ``order``."""
    keyed = F.struct(F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)]).alias("k"),
                     F.struct(*[c.alias(n) for n, c in fields]).alias("v"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["v"])


def chart_document(df: DataFrame, doc_id: str, title: str, chart_type: str, order: Sequence[str],
                   fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row ``id, title, chart_type, document`` with the chart as JSON text."""
    data = df.agg(ordered_records(df, order, fields).alias("data"))
    doc = F.struct(F.lit(doc_id).alias("id"), F.lit(title).alias("title"),
                   F.lit(chart_type).alias("chartType"), F.col("data"))
    return data.select(F.lit(doc_id).alias("id"), F.lit(title).alias("title"),
                       F.lit(chart_type).alias("chart_type"), F.to_json(doc, JSON_NULLS).alias("document"))


def records_document(df: DataFrame, root: str, order: Sequence[str],
                     fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row ``document``: ``{root: [records...]}``; no rows give an empty array."""
    data = df.agg(ordered_records(df, order, fields).alias("records"))
    return data.select(F.to_json(F.struct(F.col("records").alias(root)), JSON_NULLS).alias("document"))


def write_document(doc: DataFrame, folder: str, text_col: str = "document") -> DataFrame:
    """Write the single document of ``doc`` as one JSON text file under ``folder`` and
    return ``doc`` with the text read back from the file."""
    doc.select(text_col).coalesce(1).write.mode("error").text(folder)
    written = doc.sparkSession.read.text(folder).withColumnRenamed("value", text_col)
    rest = [c for c in doc.columns if c != text_col]
    if not rest:
        return written
    return doc.select(*rest).crossJoin(written).select(*doc.columns)


def win_rate_chart_document(spark: SparkSession, folder: str) -> DataFrame:
    """The moon-phase win-rate report as one ordered chart document."""
    report = reports.win_rate_by_moon_phase(spark, folder)
    fields = [("team_id", F.col("team_id")), ("phase", F.col("phase")),
              ("wins", F.col("wins").cast("bigint")), ("losses", F.col("losses").cast("bigint")),
              ("games", F.col("games").cast("bigint")), ("win_pct", F.col("win_pct").cast("decimal(4,3)"))]
    doc = chart_document(report, "win_rate_by_moon_phase", "Win rate by moon phase", "table",
                         ["team_id", "phase_order", "phase"], fields)
    return write_document(doc, new_run_folder(spark, "win-rate-document"))


def tracker_records_document(spark: SparkSession, folder: str) -> DataFrame:
    """The triple-double tracker as ``{"TRACKER": [...]}`` with upper-case keys and ISO dates."""
    tracker = reports.triple_double_tracker(spark, folder)
    fields = [("SEASON", F.col("season")), ("TRIPLE_DOUBLE_COUNT", F.col("triple_double_count")),
              ("MAX_GAME_DATE", F.date_format("max_game_date", "yyyy-MM-dd")),
              ("PLAYER_ID", F.col("player_id")), ("NAME", F.col("name"))]
    doc = records_document(tracker, "TRACKER", ["season"], fields)
    return write_document(doc, new_run_folder(spark, "tracker-document"))


@dataclass(frozen=True)
class Report:
    """A published report: the job that computes it, how it is shown and the order of its records."""

    job: Callable[[SparkSession, str], DataFrame]
    title: str
    chart_type: str
    order: tuple[Column | str, ...]


def site_reports() -> dict[str, Report]:
    """The site's reports by id.  Negated numbers sort in descending order."""
    return {
        "cohort_leaderboard": Report(
            reports.cohort_leaderboard, "Points by the players called something J", "bar",
            (-F.col("group_total"), F.col("pts").isNull(), -F.col("pts"), "f_name", "name")),
        "cumulative_points_by_state": Report(
            reports.cumulative_points_by_state, "Career points by state of birth", "line", ("year",)),
        "win_rate_by_moon_phase": Report(
            reports.win_rate_by_moon_phase, "Win rate by moon phase", "table", ("team_id", "phase_order", "phase")),
        "prime_score_leaders": Report(
            reports.prime_score_leaders, "Most games with a prime number of points", "bar",
            (-F.col("group_total"), "player_id")),
        "triple_double_tracker": Report(
            reports.triple_double_tracker, "Triple-doubles this season", "counter", ("season",)),
        "multi_overtime_matchups": Report(
            reports.multi_overtime_matchups, "Who met in two or more overtimes", "matrix", ("team_id", "member")),
    }


PUBLISHED_DDL = "id string, title string, chart_type string, records array<string>"


def report_document(report_id: str, report: Report, rows: DataFrame) -> DataFrame:
    """One row ``id, title, chart_type, records``: the rows as JSON texts in the report's order."""
    keys = [(F.col(k) if isinstance(k, str) else k).alias(f"k{i}") for i, k in enumerate(report.order)]
    record = F.to_json(F.struct(*rows.columns), JSON_NULLS).alias("record")
    records = F.transform(F.array_sort(F.collect_list(F.struct(F.struct(*keys), record))), lambda r: r["record"])
    return rows.agg(records.alias("records")).select(
        F.lit(report_id).alias("id"), F.lit(report.title).alias("title"), F.lit(report.chart_type).alias("chart_type"),
        "records")


def publish_reports_in(store: TableStore, spark: SparkSession, folder: str) -> DataFrame:
    """Replace all published reports in one write; a report without rows has no records."""
    documents = [report_document(name, report, report.job(spark, folder)) for name, report in site_reports().items()]
    store.replace("reports", reduce(DataFrame.unionByName, documents))
    return spark.read.schema(PUBLISHED_DDL).json(store.paths("reports"))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``report, position, record``: every published record, read back from the written documents."""
    published = publish_reports_in(TableStore(spark, new_run_folder(spark, "reports"), fmt="json"), spark, folder)
    return (published.select(F.col("id").alias("report"), F.posexplode("records").alias("place", "record"))
            .select("report", (F.col("place") + 1).cast("bigint").alias("position"), "record"))

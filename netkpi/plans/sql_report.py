"""The weekly report evaluated from one SQL statement with bound parameters.

The four inputs are exposed as temporary views and the statement in ``weekly_report.sql``
is run with its constants (period bounds, report cities and generations, feedback labels,
first week) bound as named parameters, never spliced into the text. Catalyst plans it
exactly like the DataFrame version.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.config import DEFAULT_CONFIG, ReportConfig
from netkpi.functions.weeks import first_day_of_week_key


def report_statement() -> str:
    """Text of the parameterised report statement."""
    return resources.files("netkpi.plans").joinpath("weekly_report.sql").read_text()


def report_parameters(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, object]:
    """Named parameters of the statement for ``config``."""
    return {
        "period_start": f"{config.period_start.isoformat()} 00:00:00",
        "period_end": f"{config.period_end.isoformat()} 00:00:00",
        "cities": F.array(*[F.lit(c) for c in config.cities]),
        "technologies": F.array(*[F.lit(t) for t in config.technologies]),
        "optimization": F.array(*[F.lit(v) for v in config.optimization_feedback]),
        "non_network": F.array(*[F.lit(v) for v in config.non_network_feedback]),
        "operation": F.array(*[F.lit(v) for v in config.operation_feedback]),
        "generations": F.create_map(*[F.lit(v) for pair in config.raw_technology_map for v in pair]),
        "first_week": F.lit(config.first_week),
        "first_day": f"{first_day_of_week_key(config.first_week).isoformat()} 00:00:00",
    }


def run_sql(
    spark: SparkSession, text: str, tables: dict[str, DataFrame], args: dict[str, object] | None = None
) -> DataFrame:
    """Evaluate ``text`` with ``tables`` exposed as temporary views and ``args`` bound.

    Parameters are referenced as ``:name`` in the text and bound as literals, so values
    never become part of the query text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def weekly_report_sql(
    spark: SparkSession,
    complaints: DataFrame,
    sites: DataFrame,
    outages: DataFrame,
    availability: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The weekly report from the parameterised statement over the four inputs."""
    tables = {
        "complaints": complaints,
        "sites": sites,
        "outages": outages,
        "availability": availability,
    }
    return run_sql(spark, report_statement(), tables, report_parameters(config))

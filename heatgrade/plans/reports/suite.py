"""User-defined reports made up of named SQL queries that share one set of parameters."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.access import authorise
from heatgrade.operators.joins import union_all
from heatgrade.parameters import ParameterError, Role, job
from heatgrade.plans.reports.custom_sql import (
    ParameterBinding,
    Parameter,
    ValueNotAllowed,
    literal,
    read_parameters,
)
from heatgrade.plans.reports.publishing import REQUEST, publish_all, with_generated_at
from heatgrade.sources.editions import drafting
from heatgrade.sources.sinks import FileFormat, create_empty_df
from heatgrade.sources.tables import Tables

REJECTED = "rejected"

OVERVIEW_SCHEMA = "request_no int, result string, label string, total bigint"


@dataclass(frozen=True)
class ReportDefinition:
    """The SQL query for each named result, and the parameters shared by the queries."""

    results: Mapping[str, str]
    parameters: Sequence[Parameter] = ()

    def __post_init__(self) -> None:
        for name in self.results:
            if name in (REQUEST, REJECTED) or not re.fullmatch(r"[^\W_][\w-]*", name):
                raise ParameterError(f"a result cannot be named {name!r}")

    @classmethod
    def from_folder(cls, path: str) -> "ReportDefinition":
        """Read a result from every `<name>.sql` of a folder, and its `parameters.json`, if any."""
        sql_files = sorted(Path(path).glob("*.sql"))
        queries = {file.stem: file.read_text(encoding="utf-8") for file in sql_files}
        return cls(queries, read_parameters(Path(path, "parameters.json")))


@job
def custom_report_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    definition: ReportDefinition,
    requests: Sequence[Mapping[str, Any]],
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Run a user-defined report once per request, where a request is a set of parameter values.

    Request n publishes its results and `request` metadata under `request_no=<n>`. A request with a
    disallowed value publishes nothing and withdraws any results left there by an earlier run. The
    returned overview has one `rejected` row for each such request. For other requests it has every
    written row, with the first column as `label` and the last as `total`.
    """
    tables = Tables(spark, data_dir)
    scope = authorise(tables, requester, plant_names)
    bindings = [
        ParameterBinding(tables, scope, definition.parameters, values)
        for values in requests
    ]
    overview_dfs = [create_empty_df(spark, OVERVIEW_SCHEMA)]
    for request_no, binding in enumerate(bindings, start=1):
        report_dir = f"{output_dir}/request_no={request_no}"
        try:
            binding.check_choices()
        except ValueNotAllowed:
            with drafting(spark, report_dir) as draft:
                draft.withdraw(*draft.results)
            request_dfs = [spark.range(1).select(F.lit(REJECTED).alias("result"))]
        else:
            published_dfs = _publish(
                spark, definition, binding, report_dir, file_format
            )
            request_dfs = [
                _to_overview_rows(name, published_dfs[name])
                for name in definition.results
            ]
        overview_dfs += [
            df.withColumn("request_no", F.lit(request_no)) for df in request_dfs
        ]
    return union_all(overview_dfs)


def _publish(
    spark: SparkSession,
    definition: ReportDefinition,
    binding: ParameterBinding,
    report_dir: str,
    file_format: FileFormat,
) -> dict[str, DataFrame]:
    """Analyse every query before publishing, so an invalid query leaves no partial output."""
    analysed_dfs = {
        name: binding.query(sql) for name, sql in definition.results.items()
    }
    builders = {name: lambda df=df: df for name, df in analysed_dfs.items()}
    parameters_struct = F.struct(
        *(literal(value).alias(name) for name, value in binding.values.items())
    )
    metadata = with_generated_at(
        {"parameters": F.to_json(parameters_struct, {"ignoreNullFields": "false"})}
    )
    return publish_all(spark, builders, metadata, report_dir, file_format)


def _to_overview_rows(result_name: str, df: DataFrame) -> DataFrame:
    label = df[0].cast("string")
    total = df[-1].cast("string").try_cast("long")
    return df.select(
        F.lit(result_name).alias("result"), label.alias("label"), total.alias("total")
    )

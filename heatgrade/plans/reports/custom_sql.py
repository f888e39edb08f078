"""User-defined reports written in Spark SQL with typed `:name` parameters."""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.times import start_of_day
from heatgrade.operators.access import Scope, authorise
from heatgrade.parameters import ParameterError, Role, check_type, job
from heatgrade.session import overridden
from heatgrade.sources.schemas import EVENT_TIME_COLUMNS, INSPECTION_MONTH, SCHEMAS
from heatgrade.sources.tables import Tables

# Populated from the request for every report. Neither the report nor its user can set them.
RESERVED_PARAMETERS = ("current_inspector_id", "plant_ids")

# Maps the type names used in a parameter declaration file to Python types.
PARAMETER_TYPES = {
    "string": str,
    "integer": int,
    "float": float,
    "boolean": bool,
    "date": date,
    "datetime": datetime,
    "list": list[str | int | float | date],
}
ANY_PARAMETER_TYPE = reduce(operator.or_, PARAMETER_TYPES.values())

# A period filter applies either to an event table, by its own event time, or to inspection steps,
# by the event time of their parent inspection.
INSPECTED_STEPS = "inspected_steps"
PERIOD_FILTER_TARGETS = (*EVENT_TIME_COLUMNS, INSPECTED_STEPS)

# Without this, Spark substitutes values into the SQL text, so `1-:n` with n = -1 starts a comment.
_CONSTANT_BINDING_CONF = {
    "spark.sql.legacy.parameterSubstitution.constantsOnly": "true"
}

_BINDING_ERRORS = ("UNBOUND_SQL_PARAMETER", "INVALID_QUERY_MIXED_QUERY_PARAMETERS")


class ValueNotAllowed(ParameterError):
    """Raised when a value is not one of the parameter's allowed choices."""


@dataclass(frozen=True)
class Parameter:
    """A parameter declaration. `kind` is a value of `PARAMETER_TYPES`, or any `list[...]`.

    Allowed values come from `choices` or from the single-column `choices_query`, which may
    reference any other parameter, including the reserved ones.

    A date parameter can be the lower bound (`opens`) or upper bound (`closes`) of the period for
    any of `PERIOD_FILTER_TARGETS`. Queries then only see the target's rows from the start of that
    day, or up to and including the following midnight. On an ingested copy, partitions for other
    months are pruned. A null value leaves that end of the period unbounded.
    """

    name: str
    kind: Any
    required: bool = False
    default: Any = None
    choices: Sequence[Any] | None = None
    choices_query: str | None = None
    opens: Sequence[str] = ()
    closes: Sequence[str] = ()

    def __post_init__(self) -> None:
        targets = {*self.opens, *self.closes}
        if targets and (
            self.kind is not date or not targets.issubset(PERIOD_FILTER_TARGETS)
        ):
            raise ParameterError(
                f"parameter {self.name}: only a date can bound {PERIOD_FILTER_TARGETS}"
            )

    def resolve(self, raw_value: Any) -> Any:
        """Validate and return the value to bind, falling back to the default and then to null."""
        value = self.default if raw_value is None else raw_value
        if value is None and not self.required:
            return None
        if self.kind in (date, datetime) and isinstance(value, str):
            value = self._from_iso(value)
        check_type(self.name, value, self.kind)
        if self.choices is not None and value not in self.choices:
            raise ValueNotAllowed(
                f"parameter {self.name} must be one of {list(self.choices)}"
            )
        return float(value) if self.kind is float else value

    def _from_iso(self, text: str) -> date:
        try:
            return self.kind.fromisoformat(text)
        except ValueError as error:
            raise ParameterError(f"parameter {self.name}: {error}") from error


def read_parameters(path: Path) -> list[Parameter]:
    """Read a JSON list of `Parameter` declarations, where `kind` is a key of `PARAMETER_TYPES`."""
    declarations = json.loads(path.read_bytes()) if path.exists() else []
    return [
        Parameter(**item | {"kind": PARAMETER_TYPES[item["kind"]]})
        for item in declarations
    ]


class ParameterBinding:
    """The typed parameter `values` of one request, reusable across any number of queries.

    Undeclared values are accepted, and values that a query does not reference are ignored.
    """

    def __init__(
        self,
        tables: Tables,
        scope: Scope,
        parameters: Sequence[Parameter],
        raw_values: Mapping[str, Any],
    ):
        self._tables = tables
        self._parameters = {
            name: Parameter(name, ANY_PARAMETER_TYPE) for name in raw_values
        }
        self._parameters |= {parameter.name: parameter for parameter in parameters}
        for name in RESERVED_PARAMETERS:
            if name in self._parameters:
                raise ParameterError(f"parameter {name} is reserved")
        self.values = {
            name: p.resolve(raw_values.get(name))
            for name, p in self._parameters.items()
        }
        self.values |= dict(
            zip(RESERVED_PARAMETERS, (scope.requester_id, list(scope.plants)))
        )

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query that references the source tables by name.

        The tables are prepended as CTEs, which restricts the statement to a query and leaves the
        session's own views untouched.
        """
        spark, tables = self._tables.spark, self._tables
        arguments = {name: literal(value) for name, value in self.values.items()}
        sources = {
            name: self._in_period(tables, name)
            for name in SCHEMAS
            if name in sql.lower()
        }
        sources = sources or {"plant": tables["plant"]}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in sources)
        query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        try:
            with overridden(spark, _CONSTANT_BINDING_CONF):
                return spark.sql(f"WITH {ctes} (\n{query}\n)", arguments, **sources)
        except AnalysisException as error:
            if _is_binding_error(error):
                raise ParameterError(
                    f"use only :name parameters with a value: {error}"
                ) from error
            raise

    def allowed_values(self, name: str) -> DataFrame:
        """Run a parameter's `choices_query` and return the result as a single `value` column."""
        choices = self.query(self._parameters[name].choices_query)
        if len(choices.columns) != 1:
            raise ParameterError(
                f"the choices of parameter {name} must be a single column"
            )
        return choices.toDF("value")

    def check_choices(self) -> None:
        """Raise `ValueNotAllowed` if a value or list item is not in its `choices_query` result."""
        for name, parameter in self._parameters.items():
            value = self.values[name]
            if parameter.choices_query is None or value is None:
                continue
            items = set(value) if isinstance(value, (list, tuple)) else {value}
            matches = self.allowed_values(name).filter(
                F.col("value").isin(*map(literal, items))
            )
            if items and matches.distinct().count() < len(items):
                raise ValueNotAllowed(f"parameter {name} cannot be {value!r}")

    def _in_period(self, tables: Tables, table_name: str) -> DataFrame:
        """Apply the period filters to a table. The result is independent of storage layout."""
        bounds = self._days(table_name)
        inspection_bounds = self._days(INSPECTED_STEPS)

        def filter_steps(subset: Tables) -> DataFrame:
            inspections = _filter_to_period(
                subset.between("inspection", *inspection_bounds),
                "inspection",
                *inspection_bounds,
            )
            steps = subset.between(table_name, *inspection_bounds, INSPECTION_MONTH)
            return steps.join(
                inspections, steps["inspection_id"] == inspections["id"], "left_semi"
            )

        if table_name == "inspection_step" and any(inspection_bounds):
            return _filter_to_period(
                tables.by_inspection(filter_steps), table_name, *bounds
            )
        return _filter_to_period(
            tables.between(table_name, *bounds), table_name, *bounds
        )

    def _days(self, target: str) -> tuple[date | None, date | None]:
        """Return the first and last day of the period declared for a filter target."""
        supplied = [
            (p, day)
            for name, p in self._parameters.items()
            if (day := self.values[name])
        ]
        return (
            max(
                (day for parameter, day in supplied if target in parameter.opens),
                default=None,
            ),
            min(
                (day for parameter, day in supplied if target in parameter.closes),
                default=None,
            ),
        )


@dataclass(frozen=True)
class SqlReport:
    """A SQL query and its parameter declarations."""

    text: str
    parameters: Sequence[Parameter] = ()

    @classmethod
    def from_file(cls, path: str) -> SqlReport:
        """Load a `.sql` file, with parameters from the `.json` file of the same name, if any."""
        sql_path = Path(path)
        return cls(
            sql_path.read_text(encoding="utf-8"),
            read_parameters(sql_path.with_suffix(".json")),
        )


@job
def custom_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report: SqlReport | str,
    values: Mapping[str, Any] | None = None,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
) -> DataFrame:
    """Run a user-defined SQL report with the given parameter values.

    `:current_inspector_id` and `:plant_ids` are bound from the request. No row-level access filter
    is applied to the tables, so the report's author is responsible for filtering on `:plant_ids`.
    """
    if isinstance(report, str):
        report = SqlReport(report)
    tables = Tables(spark, data_dir)
    scope = authorise(tables, requester, plant_names)
    binding = ParameterBinding(tables, scope, report.parameters, values or {})
    binding.check_choices()
    return binding.query(report.text)


def literal(value: Any) -> Column:
    """Convert a parameter value to a literal column."""
    if isinstance(value, (list, tuple)):
        return F.array(*map(literal, value))
    if isinstance(value, datetime):
        # The tables store wall-clock times, and `lit` would make the value time zone dependent.
        return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'")
    return F.lit(value)


def _filter_to_period(
    df: DataFrame, table_name: str, first_day: date | None, last_day: date | None
) -> DataFrame:
    if first_day is not None:
        df = df.filter(F.col(EVENT_TIME_COLUMNS[table_name]) >= start_of_day(first_day))
    if last_day is not None:
        df = df.filter(
            F.col(EVENT_TIME_COLUMNS[table_name])
            <= start_of_day(F.date_add(F.lit(last_day), 1))
        )
    return df


def _is_binding_error(error: AnalysisException) -> bool:
    """Check whether the error comes from an unbound `:name` or `?`, or from an unparsable `$1`."""
    error_token = (error.getMessageParameters() or {}).get("error")
    return error.getCondition() in _BINDING_ERRORS or error_token == "'$'"

"""Job parameters: their special values and their type checks."""

import enum
import functools
import inspect
import types
from collections.abc import Callable, Sequence
from datetime import date
from typing import (
    Any,
    Literal,
    ParamSpec,
    TypeVar,
    Union,
    get_args,
    get_origin,
    get_type_hints,
)

# The entry of the facility and folder lists that switches the filter off.
ALL = "-= ВСЕ =-"

P = ParamSpec("P")
R = TypeVar("R")


class ParameterError(ValueError):
    """A parameter is missing, has the wrong type or is not allowed."""


class Role(enum.Enum):
    """A requester named by role instead of by inspector id."""

    SUPERVISOR = "the inspector with the lowest id"


def has_type(value: Any, expected: Any) -> bool:
    """Tell whether `value` fits an annotation. A bool is no int and a datetime is no date."""
    origin = get_origin(expected)
    if origin in (Union, types.UnionType):
        return any(has_type(value, option) for option in get_args(expected))
    if origin is Literal:
        return value in get_args(expected)
    if origin in (Sequence, list):
        (item_type,) = get_args(expected)
        return isinstance(value, (list, tuple)) and all(
            has_type(v, item_type) for v in value
        )
    if expected is float:
        return type(value) in (int, float)
    if expected in (int, date):
        return type(value) is expected
    return isinstance(value, origin or expected)


def check_type(name: str, value: Any, expected: Any) -> None:
    """Raise `ParameterError` unless `value` fits the annotation `expected`."""
    if has_type(value, expected):
        return
    if value is None:
        raise ParameterError(f"parameter {name} is required")
    raise ParameterError(
        f"parameter {name} must be {inspect.formatannotation(expected)}, not {value!r}"
    )


def check_not_blank(**texts: str) -> None:
    """Raise `ParameterError` if one of the named texts is blank."""
    for name, text in texts.items():
        if not text.strip():
            raise ParameterError(f"parameter {name} is required")


def get_required_parameters(function: Callable) -> list[str]:
    """The keyword parameters of a job that have no default."""
    return [
        name
        for name, parameter in inspect.signature(function).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.default is parameter.empty
    ]


def job(function: Callable[P, R]) -> Callable[P, R]:
    """Mark an entry point: list it on the command line and check its keyword arguments."""
    annotations = get_type_hints(function)

    @functools.wraps(function)
    def checked(*args: P.args, **kwargs: P.kwargs) -> R:
        for name, value in kwargs.items():
            if name not in annotations:
                raise ParameterError(f"{function.__name__} has no parameter {name}")
            check_type(name, value, annotations[name])
        for name in get_required_parameters(function):
            if name not in kwargs:
                raise ParameterError(f"parameter {name} is required")
        return function(*args, **kwargs)

    checked.is_job = True
    return checked

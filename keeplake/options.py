"""Generate command-line options from a function's keyword-only parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable
from datetime import date, datetime, timedelta
from types import UnionType

from keeplake.functions.times import DAY, HOUR, MINUTE, SECOND, as_utc

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC unless it includes an offset."""
    return as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration such as 10s, 5m, 24h or 7d."""
    if text[-1:] not in _UNITS:
        raise argparse.ArgumentTypeError(
            f"{text!r} needs a unit: one of {', '.join(_UNITS)}"
        )
    return float(text[:-1]) * _UNITS[text[-1]]


_PARSERS = {datetime: moment, date: date.fromisoformat, timedelta: duration}


def as_typed(value: object) -> str:
    """Format a value as a command-line argument."""
    if isinstance(value, tuple):
        return ",".join(map(as_typed, value))
    if isinstance(value, timedelta):
        unit = next(
            (name for name in reversed(_UNITS) if not value % _UNITS[name]), "s"
        )
        return f"{value / _UNITS[unit]:g}{unit}"
    return value.isoformat() if isinstance(value, date) else str(value)


def add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per keyword-only parameter, or one per field for dataclass parameters."""
    for name, parameter in _get_keyword_only_parameters(function).items():
        if dataclasses.is_dataclass(parameter.annotation):
            for field, annotation in typing.get_type_hints(
                parameter.annotation
            ).items():
                _add_option(
                    parser, field, annotation, getattr(parameter.default, field)
                )
        else:
            _add_option(parser, name, parameter.annotation, parameter.default)


def options_to_kwargs(
    options: argparse.Namespace, function: Callable
) -> dict[str, object]:
    """Build keyword arguments for ``function`` from the options registered by ``add_options``."""
    option_values = vars(options)

    def resolve_argument(name: str, annotation: type) -> object:
        if dataclasses.is_dataclass(annotation):
            return annotation(
                **{
                    field.name: option_values[field.name]
                    for field in dataclasses.fields(annotation)
                }
            )
        return option_values[name]

    return {
        name: resolve_argument(name, p.annotation)
        for name, p in _get_keyword_only_parameters(function).items()
    }


def _get_keyword_only_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=_get_parser(annotation), required=True)
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif name == "now":
        parser.add_argument(flag, type=moment, help="default: the clock")
    else:
        help_text = None if default is None else f"default: {as_typed(default)}"
        parser.add_argument(
            flag, type=_get_parser(annotation), default=default, help=help_text
        )


def _get_parser(annotation: type) -> Callable[[str], object]:
    if isinstance(annotation, UnionType):
        return _get_parser(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is tuple:
        parse_item = _get_parser(typing.get_args(annotation)[0])

        def comma_separated(text: str) -> tuple:
            return tuple(map(parse_item, text.split(",")))

        return comma_separated
    return _PARSERS.get(annotation, annotation)

"""Content-based fingerprints of Python callables that are stable across processes.

A fingerprint covers a function's bytecode, defaults and closure, plus everything it references by name:
constants, word lists, patterns, helper functions and classes. Objects are hashed with their state. Source
location, comments and docstrings are ignored. Other installed packages are identified by name and
version. Anything a function reads from files or the environment at runtime is not captured.
"""

import copyreg
import dis
import hashlib
import inspect
import sys
from collections.abc import Iterator
from functools import cached_property, partial
from importlib import import_module
from types import (
    CodeType,
    EllipsisType,
    FunctionType,
    MappingProxyType,
    MethodType,
    ModuleType,
    NoneType,
)

_SCALARS = (NoneType, EllipsisType, bool, int, float, complex, str, bytes)


class Unreadable(TypeError):
    """Raised when part of a callable, such as an open file or a lock, cannot be fingerprinted."""


def fingerprint(value: object) -> str:
    """Return a digest of the value's code, state and dependencies. It varies with the Python minor version."""
    return _Fingerprinter(
        _get_package_name(value.func if isinstance(value, partial) else value)
    ).digest(value)


def _get_package_name(value: object) -> str:
    module = (
        value.__name__
        if isinstance(value, ModuleType)
        else getattr(value, "__module__", None)
    )
    return (module or "").partition(".")[0]


def _iter_instructions(code: CodeType) -> Iterator[dis.Instruction]:
    """Yield the bytecode instructions of a function, recursing into nested functions."""
    for instruction in dis.get_instructions(code):
        yield instruction
        if isinstance(instruction.argval, CodeType):
            yield from _iter_instructions(instruction.argval)


class _Fingerprinter:
    def __init__(self, own_package: str):
        self._own_package = own_package
        # Digest cache keyed by id. Holding the value prevents id reuse. Circular references get a placeholder.
        self._known: dict[int, tuple[object, str]] = {}

    def digest(self, value: object) -> str:
        if type(value) in _SCALARS:
            return repr(value)
        if id(value) not in self._known:
            self._known[id(value)] = (
                value,
                f"again {getattr(value, '__qualname__', '')}",
            )
            parts = [type(value).__qualname__, *map(self.digest, self._parts(value))]
            self._known[id(value)] = (
                value,
                hashlib.sha256(repr(parts).encode()).hexdigest(),
            )
        return self._known[id(value)][1]

    def _is_library(self, value: object) -> bool:
        package = _get_package_name(value)
        path = getattr(sys.modules.get(package), "__file__", None) or ""
        return package in sys.stdlib_module_names or (
            package != self._own_package and "-packages" in path
        )

    def _parts(self, value: object) -> list:
        if type(value) in (tuple, list):
            return list(value)
        if isinstance(value, (set, frozenset)):
            return sorted(map(self.digest, value))
        if type(value) in (dict, MappingProxyType):
            return list(value.items())
        if isinstance(value, CodeType):
            instructions = [
                (instr.opname, instr.argval) for instr in dis.get_instructions(value)
            ]
            return [
                value.co_varnames,
                getattr(value, "co_exceptiontable", b""),
                instructions,
            ]
        if isinstance(value, ModuleType) or (
            isinstance(value, (FunctionType, type)) and self._is_library(value)
        ):
            version = str(
                getattr(sys.modules.get(_get_package_name(value)), "__version__", "")
            )
            return [
                _get_package_name(value),
                version,
                getattr(value, "__qualname__", value.__name__),
                *self._closure(value),
            ]
        if isinstance(value, FunctionType):
            return [
                value.__code__,
                value.__defaults__,
                value.__kwdefaults__,
                vars(value),
                *self._reached(value),
            ]
        if isinstance(value, type):
            return [
                value.__bases__,
                *(
                    item
                    for item in vars(value).items()
                    if self._is_written_member(*item)
                ),
            ]
        if isinstance(value, MethodType):
            return [value.__func__, value.__self__]
        if isinstance(value, (property, cached_property)):
            return [value.fget if isinstance(value, property) else value.func]
        if self._is_library(type(value)) and hasattr(value, "__wrapped__"):
            return [value.__wrapped__]
        return self._state(value)

    @staticmethod
    def _is_written_member(name: str, member: object) -> bool:
        is_generated = name.startswith(("__", "_abc_")) or inspect.ismemberdescriptor(
            member
        )
        return isinstance(member, FunctionType) or not is_generated

    @staticmethod
    def _closure(function: object) -> list:
        return [
            cell.cell_contents for cell in getattr(function, "__closure__", None) or ()
        ]

    def _reached(self, function: FunctionType) -> list:
        """Return the values a function references, including the members it uses from non-library modules."""
        instructions = list(_iter_instructions(function.__code__))
        names = dict.fromkeys(
            instr.argval for instr in instructions if instr.opcode in dis.hasname
        )
        references = [*self._closure(function)]
        references += [
            function.__globals__.get(instr.argval)
            for instr in instructions
            if instr.opname == "LOAD_GLOBAL"
        ]
        try:
            references += [
                import_module(instr.argval)
                for instr in instructions
                if instr.opname == "IMPORT_NAME"
            ]
        except (ImportError, ValueError) as error:
            raise Unreadable(
                f"{function.__qualname__} has an import that cannot be followed"
            ) from error
        visited_modules = set()
        for value in references:
            if (
                isinstance(value, ModuleType)
                and value not in visited_modules
                and not self._is_library(value)
            ):
                visited_modules.add(value)
                references += [
                    vars(value)[name] for name in names if name in vars(value)
                ]
        return references

    @staticmethod
    def _state(value: object) -> list:
        """Return the value's state according to the pickle reduce protocol."""
        try:
            reduced = copyreg.dispatch_table.get(
                type(value), lambda obj: obj.__reduce_ex__(4)
            )(value)
        except TypeError as error:
            raise Unreadable(
                f"a {type(value).__name__} has no content to compare"
            ) from error
        if isinstance(reduced, str):
            return [_get_package_name(value), reduced]
        return [list(part) if isinstance(part, Iterator) else part for part in reduced]

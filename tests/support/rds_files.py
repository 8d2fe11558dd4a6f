"""Build RDS files byte by byte, following the serialization format in the R Internals manual."""

import gzip
import struct
from collections.abc import Callable
from datetime import date, datetime

# An item serializer takes the reference table, because repeated symbols are written as references.
Item = Callable[[list[str]], bytes]

_NA_INTEGER = -(2**31)
_NA_DOUBLE = bytes.fromhex("7ff00000000007a2")


def _ints(*values: int) -> bytes:
    return struct.pack(f">{len(values)}i", *values)


def _chars(text: str | None, encoding: str = "utf-8") -> bytes:
    if text is None:
        return _ints(9, -1)
    encoding_flag = {"utf-8": 1 << 15, "latin-1": 1 << 14}.get(encoding, 0)
    return _ints(9 | encoding_flag, len(text.encode(encoding))) + text.encode(encoding)


def _symbol(name: str, seen: list[str]) -> bytes:
    if name in seen:
        return _ints(255 | (seen.index(name) + 1) << 8)
    seen.append(name)
    return _ints(1) + _chars(name)


def _attributes(attributes: dict[str, Item], seen: list[str]) -> bytes:
    pairs = [
        _ints(0x402) + _symbol(name, seen) + item(seen)
        for name, item in attributes.items()
    ]
    return b"".join(pairs) + _ints(254)


def _vector(
    kind: int, size: int, body: Item, attributes: dict[str, Item] | None
) -> Item:
    if not attributes:
        return lambda seen: _ints(kind, size) + body(seen)
    return (
        lambda seen: _ints(kind | 0x300, size)
        + body(seen)
        + _attributes(attributes, seen)
    )


def strings(*values: str | None, encoding: str = "utf-8") -> Item:
    body = b"".join(_chars(value, encoding) for value in values)
    return _vector(16, len(values), lambda _: body, None)


def integers(
    *values: int | None, kind: int = 13, attributes: dict | None = None
) -> Item:
    body = _ints(*(_NA_INTEGER if value is None else value for value in values))
    return _vector(kind, len(values), lambda _: body, attributes)


def logicals(*values: bool | None) -> Item:
    return integers(*values, kind=10)


def doubles(*values: float | None, classes: tuple[str, ...] = ()) -> Item:
    body = b"".join(
        _NA_DOUBLE if value is None else struct.pack(">d", value) for value in values
    )
    return _vector(
        14, len(values), lambda _: body, classes and {"class": strings(*classes)}
    )


def long_integers(*values: int | None) -> Item:
    body = b"".join(
        struct.pack(">q", -(2**63) if value is None else value) for value in values
    )
    return _vector(14, len(values), lambda _: body, {"class": strings("integer64")})


def dates(*values: date | None) -> Item:
    epoch_days = [value and (value - date(1970, 1, 1)).days for value in values]
    return doubles(*epoch_days, classes=("Date",))


def factor(*values: str | None) -> Item:
    levels = sorted({value for value in values if value is not None})
    codes = [None if value is None else levels.index(value) + 1 for value in values]
    return integers(
        *codes, attributes={"levels": strings(*levels), "class": strings("factor")}
    )


def _altrep(class_name: str, state: Item) -> Item:
    def serialize(seen: list[str]) -> bytes:
        members = [_symbol(class_name, seen), _symbol("base", seen), integers(13)(seen)]
        class_info = b"".join(_ints(2) + member for member in members) + _ints(254)
        return _ints(238) + class_info + state(seen) + _ints(254)

    return serialize


def sequence(start: int, count: int) -> Item:
    """Build a compact ALTREP integer sequence, as stored by format version 3."""
    return _altrep("compact_intseq", doubles(count, start, 1))


def altrep_wrapper(class_name: str, item: Item) -> Item:
    """Wrap a vector in an ALTREP class, as R does after sorting or casting numbers to strings."""
    return _altrep(
        class_name, lambda seen: _ints(2) + item(seen) + integers(0, 0)(seen)
    )


def null(_: list[str]) -> bytes:
    return _ints(254)


def environment(**variables: Item) -> Item:
    """Build an environment enclosed by a package namespace. Both get a reference table entry."""

    def serialize(seen: list[str]) -> bytes:
        seen += ["<environment>", "<namespace>"]
        namespace = _ints(249, 0, 2) + _chars("stats") + _chars("4.3.0")
        return _ints(4, 0) + namespace + _attributes(variables, seen) + _ints(254, 254)

    return serialize


def formula(lhs: str, rhs: str, env: Item) -> Item:
    """Build the formula ``lhs ~ rhs``."""

    def serialize(seen: list[str]) -> bytes:
        attributes = _attributes(
            {"class": strings("formula"), ".Environment": env}, seen
        )
        symbols = (_symbol(name, seen) for name in ("~", lhs, rhs))
        return _ints(0x306) + attributes + _ints(2).join(symbols) + _ints(254)

    return serialize


def identity_function(seen: list[str]) -> bytes:
    """Serialize ``function(x) x``, defined in the global environment."""
    return (
        _ints(0x403, 253)
        + _attributes({"x": lambda _: _ints(251)}, seen)
        + _symbol("x", seen)
    )


def primitive_function(_: list[str]) -> bytes:
    return _ints(8, 3) + b"sum"


def s4_object(**slots: Item) -> Item:
    return lambda seen: _ints(0x10319) + _attributes(slots, seen)


def listed(*items: Item, attributes: dict | None = None) -> Item:
    return _vector(
        19, len(items), lambda seen: b"".join(item(seen) for item in items), attributes
    )


def posixlt(*times: datetime | None, zone: str = "", **extra_fields: Item) -> Item:
    """Build a POSIXlt object, which stores local times as a list of field vectors."""
    parts = [
        (
            (t.second, t.minute, t.hour, t.day, t.month - 1, t.year - 1900)
            if t
            else [None] * 6
        )
        for t in times
    ]
    seconds, *int_fields = zip(*parts)
    fields = (
        doubles(*seconds),
        *(integers(*values) for values in int_fields),
        *extra_fields.values(),
    )
    attributes = {
        "names": strings("sec", "min", "hour", "mday", "mon", "year", *extra_fields),
        "class": strings("POSIXlt", "POSIXt"),
        "tzone": strings(zone),
    }
    return listed(*fields, attributes=attributes)


def frame(row_count: int, row_names: Item | None = None, **columns: Item) -> Item:
    return frame_from_pairs(row_count, [*columns.items()], row_names)


def frame_from_pairs(
    row_count: int, columns: list[tuple], row_names: Item | None = None
) -> Item:
    """Build a data frame from (name, column) pairs, allowing duplicate column names."""
    default_row_names = integers(None, -row_count) if row_count else integers()
    attributes = {
        "names": strings(*(name for name, _ in columns)),
        "class": strings("tbl_df", "tbl", "data.frame"),
        "row.names": row_names or default_row_names,
    }
    return listed(*(item for _, item in columns), attributes=attributes)


def rds(
    item: Item,
    version: int = 3,
    compress: bool = True,
    native_encoding: bytes = b"UTF-8",
) -> bytes:
    """Serialize an item as a complete RDS file."""
    encoding_header = (
        _ints(len(native_encoding)) + native_encoding if version == 3 else b""
    )
    content = b"X\n" + _ints(version, 0x40300, 0x30500) + encoding_header + item([])
    return gzip.compress(content) if compress else content

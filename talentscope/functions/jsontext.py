"""JSON texts that Spark's own functions can't walk: which values they hold, and texts inside them."""

from __future__ import annotations

import json
import re

#: A string in a JSON text, and the colon after it if it is a key.
_STRING = re.compile(r'"(?:[^"\\]|\\.)*"(\s*:)?')


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def parse(text: str) -> object:
    """The value of a JSON text; raises a ValueError if it isn't one complete value.

    Numbers become floats, as only their kind matters here.  Values nested too deeply to be read
    (about a thousand levels) count as broken.
    """
    try:
        return json.loads(text, parse_int=float, parse_constant=_refuse)
    except RecursionError:
        raise ValueError("nested too deeply") from None


def kinds(text: str) -> list[tuple[str, str]]:
    """The distinct ``(path, kind)`` of all values in a JSON text, in order.

    A path joins keys by dots and adds ``[]`` for the elements of a list; the whole value has the empty
    path.  A text that isn't JSON has one value of the kind ``invalid``.
    """
    try:
        waiting = [("", parse(text))]
    except ValueError:
        return [("", "invalid")]
    found = set()
    while waiting:
        path, value = waiting.pop()
        match value:
            case dict():
                kind = "object"
                waiting += [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
            case list():
                kind = "array"
                waiting += [(f"{path}[]", v) for v in value]
            case str():
                kind = "string"
            case bool():
                kind = "boolean"
            case None:
                kind = "null"
            case _:
                kind = "number"
        found.add((path.encode("utf-8", "replace").decode(), kind))
    return sorted(found)


def replace_in_strings(text: str, pattern: re.Pattern, by: str) -> str:
    """Replace matches within the string values of a JSON text; keys and all other characters stay.

    A text that isn't JSON is treated as one string.
    """
    try:
        parse(text)
    except ValueError:
        return pattern.sub(by, text)

    def value(found: re.Match) -> str:
        if found[1]:
            return found[0]
        plain = json.loads(found[0])
        changed = pattern.sub(by, plain)
        return found[0] if changed == plain else json.dumps(changed)

    return _STRING.sub(value, text)

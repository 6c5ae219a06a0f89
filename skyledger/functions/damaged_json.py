"""Best-effort parsing of malformed or truncated JSON."""

import json
import re
from contextlib import suppress

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Require a delimiter after each value so truncated values are never accepted.
_TOKEN = re.compile(
    rf"(?P<name>{_STRING})\s*+:|(?P<value>{_STRING}|[\w.+-]++)(?=\s*+[,\]}}])"
    r"|(?P<opener>[{\[])|(?P<closer>[\]}])|[\w.+-]++|[^\s,]"
)


class JsonObject(dict):
    """A JSON object. `is_whole` is true if it was parsed through its closing brace."""

    is_whole = False


def _parse_scalar(token: str) -> str | None:
    if not token.startswith('"'):
        return None if token == "null" else token
    with suppress(ValueError):
        return json.loads(token, strict=False).encode(errors="replace").decode()
    return None


def extract_json_objects(text: str) -> list[JsonObject]:
    """Extract all objects at any depth, keeping only the fields that unambiguously belong to each.

    Scalars are returned as strings. Content after an invalid token, mismatched bracket or duplicate
    key may belong to another record, so no more fields are added to the objects open at that point.
    """
    objects = [JsonObject()]
    stack, pending_key = [objects[0]], None

    def reset_stack() -> None:
        objects.append(JsonObject())
        stack[:] = objects[-1:]

    for token in _TOKEN.finditer(text):
        container = stack[-1]
        token_type = token.lastgroup
        key = pending_key
        pending_key = None
        in_object = isinstance(container, JsonObject)
        if token_type == "name":
            pending_key = _parse_scalar(token["name"])
            if not in_object or key is not None or pending_key in container:
                reset_stack()
        elif token_type in ("value", "opener"):
            value = (
                {"{": JsonObject, "[": list}[token[0]]()
                if token_type == "opener"
                else _parse_scalar(token[0])
            )
            if not in_object:
                container.append(value)
            elif key is not None:
                container[key] = value
            else:
                reset_stack()
            if token_type == "opener":
                stack.append(value)
            if isinstance(value, JsonObject):
                objects.append(value)
        elif token[0] == ("}" if in_object else "]") and len(stack) > 1:
            if in_object:
                container.is_whole = True
            stack.pop()
        elif container or len(stack) > 1:
            reset_stack()
    return objects

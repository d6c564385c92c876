"""Expressions for inspecting and editing JSON strings with an unknown schema."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, try_parse_json

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEYS_AND_PUNCTUATION_PATTERN = rf'(?:[^"0-9-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+'
_NEXT_VALUE_PATTERN = rf'\G({_KEYS_AND_PUNCTUATION_PATTERN})(?:("){_STRING_BODY_PATTERN}"|[0-9-][0-9.eE+-]*+)'


def is_json_object(text: Column) -> Column:
    """Check whether the text is a valid JSON object (not truncated, an array or a scalar)."""
    return text.rlike(r"\A\s*+\{") & try_parse_json(text).isNotNull()


def json_shape(text: Column) -> Column:
    """Reduce valid JSON to its shape by replacing numbers with 0 and string values with "0"."""
    return regexp_replace(text, _NEXT_VALUE_PATTERN, r"$1$2\0$2")


def json_nodes(text: Column) -> Column:
    """Return the distinct ``[path, type]`` pairs of a valid JSON object, including nested fields.

    Spark has no recursive expression, so this uses a pandas UDF. Apply it to distinct shapes.
    """
    import pandas as pd

    # Defined locally so it is serialized with the task and executors don't need this library.
    def extract_path_types(document: str) -> list[list[str]]:
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        path_types = set()
        stack = list(json.loads(document).items())
        while stack:
            path, node = stack.pop()
            path_types.add(
                (
                    path.encode(errors="replace").decode(),
                    type_names.get(type(node), "number"),
                )
            )
            if isinstance(node, dict):
                stack.extend((f"{path}.{key}", child) for key, child in node.items())
            elif isinstance(node, list):
                stack.extend((f"{path}[]", child) for child in node)
        return [list(pair) for pair in sorted(path_types)]

    @pandas_udf("array<array<string>>")
    def extract_path_types_udf(documents: pd.Series) -> pd.Series:
        return documents.map(extract_path_types)

    return extract_path_types_udf(text)


def set_json_integers(
    text: Column, paths: Sequence[Sequence[str]], integers: Column
) -> Column:
    """Set existing paths in a valid JSON object to the given integers, skipping nulls.

    Spark cannot edit JSON with an unknown schema, so this uses a pandas UDF. Keep the input small.
    Other numeric literals are preserved exactly.
    """
    import pandas as pd

    class NumericLiteral(str):
        pass

    def serialize(node) -> str:
        if isinstance(node, dict):
            return (
                "{"
                + ",".join(f"{json.dumps(key)}:{serialize(node[key])}" for key in node)
                + "}"
            )
        if isinstance(node, list):
            return "[" + ",".join(map(serialize, node)) + "]"
        return node if isinstance(node, NumericLiteral) else json.dumps(node)

    def set_values(document: str, values: Sequence[str | None]) -> str:
        root = json.loads(
            document, parse_int=NumericLiteral, parse_float=NumericLiteral
        )
        for (*parent_keys, key), value in zip(paths, values):
            if value is not None:
                reduce(getitem, parent_keys, root)[key] = NumericLiteral(value)
        return serialize(root)

    @pandas_udf("string")
    def set_values_udf(documents: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(map(set_values, documents, values), dtype=object)

    return set_values_udf(text, integers.cast("array<string>"))

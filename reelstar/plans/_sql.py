"""Text templates shared by the DuckDB reference SQL of the plans.

The reference SQL states what each query returns in an independent engine;
tests run it over the same input tables and compare.
"""


def num(text: str) -> str:
    """A text as a finite DOUBLE, else NULL."""
    return f"(CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END)"


def whole(text: str) -> str:
    """A number text to BIGINT, truncating toward zero."""
    return f"CAST(trunc({num(text)}) AS BIGINT)"


def valid_list(cell: str) -> str:
    """TRUE when the cell is a JSON array whose elements are all objects."""
    return (
        f"COALESCE(json_valid({cell}) AND json_type({cell}) = 'ARRAY' AND "
        f"COALESCE(list_bool_and(list_transform(json_extract({cell}, '$[*]'), "
        f"lambda x: json_type(x) = 'OBJECT')), true), false)"
    )


def names(cell: str) -> str:
    """The 'name' values of a JSON list cell, in order."""
    return f"list_transform(from_json({cell}, '[{{\"name\":\"VARCHAR\"}}]'), lambda e: e.name)"

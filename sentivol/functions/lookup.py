"""In-expression lookups into dictionary tables.

Lexicons and lemma tables don't grow with the data.  Looking a token up with a
join would explode every text into token rows and shuffle them back together;
instead the table becomes a literal inside the expression.  A Spark map is
searched key by key, so the entries are spread over many small maps by
``hash(key)``, and a lookup reads one of them: on average a handful of
comparisons per token, whatever the number of entries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary_lookup(table: DataFrame, key: str, values: Sequence[str]) -> Callable[[Column], Column]:
    """Return ``f(col) -> struct(values...)`` looking ``col`` up in ``table`` by ``key``.

    Missing keys give null.  ``key`` holds strings without repeats or nulls.
    """
    value_type = table.select(*values).schema.simpleString()
    rows = table.select(key, F.hash(key).alias("hash"), F.to_json(F.struct(*values)).alias("value")).collect()
    buckets = max(1, len(rows) // 4)
    maps = [[] for _ in range(buckets)]
    for word, code, value in rows:
        maps[code % buckets].append(f"{json.dumps(word)}:{value}")
    # parsed once, when the plan is optimised
    literal = F.from_json(F.lit("[" + ",".join("{" + ",".join(m) + "}" for m in maps) + "]"),
                          f"array<map<string,{value_type}>>")

    def lookup(c: Column) -> Column:
        slot = (F.pmod(F.hash(c), F.lit(buckets)) + F.lit(1)).cast("int")
        return F.element_at(literal, slot)[c]

    return lookup

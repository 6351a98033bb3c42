"""The person id of a candidate: xxHash32 of the hash name.

Spark's built-in ``xxhash64`` is a different function, so this one step runs as an
Arrow-batched pandas UDF. Callers apply it to distinct names only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def xxh32_hex(text: pd.Series) -> pd.Series:
    """xxHash32 with seed 0 of the UTF-8 bytes, as eight lower-case hex digits."""
    import xxhash

    return text.map(
        lambda s: None if s is None else xxhash.xxh32_hexdigest(s.encode("utf-8"), seed=0)
    )


def candidate_id(hash_input: Column) -> Column:
    return xxh32_hex(hash_input)

"""Retract-and-add changelogs from successive results per key.

Spark has no retraction stream; a changelog is data: for every new result of
a key, a row with ``is_add = false`` carrying the key's previous result (when
there is one) and a row with ``is_add = true`` carrying the new one.  Upsert
sinks reduce such a log to the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.running import Agg, running


def changelog(results: DataFrame, key: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Expand successive results (one row per update, ``order`` unique per key) into a changelog.

    The previous result of a key comes from a two-level running ``last``, so a
    key with very many updates is still split across tasks.
    """
    key, values = list(key), list(values)
    aggs = [Agg(f"__prev_{v}", "last", v, inclusive=False) for v in values]
    aggs.append(Agg("__has_prev", "count", F.lit(1), inclusive=False))
    with_prev = running(results, order, aggs, by=key)
    new = F.struct(F.lit(True).alias("is_add"), *[F.col(v).alias(v) for v in values])
    old = F.struct(F.lit(False).alias("is_add"), *[F.col(f"__prev_{v}").alias(v) for v in values])
    changes = F.when(F.col("__has_prev") > 0, F.array(old, new)).otherwise(F.array(new))
    return with_prev.select(order, *key, F.explode(changes).alias("__c")).select(order, "__c.is_add", *key,
                                                                               *[f"__c.{v}" for v in values])

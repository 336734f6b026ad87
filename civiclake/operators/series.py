"""Build dense series from sparse counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_gaps(counts: DataFrame, key: str, step: str, steps: Column) -> DataFrame:
    """Return one row per key and element of the `steps` array, filling missing measures with 0.

    `counts` must have at most one row per key and step, and no steps outside `steps`, so the list
    collected per key is never longer than `steps`.
    """
    measures = counts.drop(key, step).columns
    entries = F.collect_list(F.struct(step, F.struct(*measures)))
    measure_maps = counts.groupBy(key).agg(F.map_from_entries(entries).alias("known"))
    series = F.transform(
        steps,
        lambda x: F.struct(x.alias(step), F.try_element_at("known", x).alias("found")),
    )
    return measure_maps.select(key, F.inline(series)).select(
        key,
        step,
        *(F.coalesce(f"found.{name}", F.lit(0)).alias(name) for name in measures),
    )

"""Single-pass rollups to multiple named aggregation levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id, lit, map_from_arrays


def roll_up(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` once per level, grouping by that level's columns and ``by``.

    The ``level`` column names each row's level, which distinguishes rolled-up nulls from nulls in the data.
    Grouping sets duplicate each row once per level, so pre-aggregate the input to the finest grain.
    """
    level_cols = list(
        dict.fromkeys(name for names in levels.values() for name in names)
    )
    grouping_ids = [
        int("".join("0" if name in names else "1" for name in level_cols), 2)
        for names in levels.values()
    ]
    level = map_from_arrays(lit(grouping_ids), lit(list(levels)))[
        grouping_id().cast("int")
    ]
    grouped = df.groupingSets(
        [[*by, *names] for names in levels.values()], *by, *level_cols
    )
    aggregated = grouped.agg(level.alias("level"), *measures)
    return aggregated.select(
        "level", *level_cols, *by, *aggregated.columns[-len(measures) :]
    )

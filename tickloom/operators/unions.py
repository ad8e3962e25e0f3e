"""Union DataFrames that share a schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack(dfs_by_name: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union the DataFrames, adding a leading ``name_col`` column with the name of each row's source."""
    tagged_dfs = (
        df.select(F.lit(name).alias(name_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)

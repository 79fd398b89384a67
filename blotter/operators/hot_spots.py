"""Hot-spot regions of the heat maps: dense grid cells that touch, joined into areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators import quantiles
from blotter.operators.components import components

CELL_DEGREES = 0.005
#: Half of the cells that touch a cell; the others see it as their own neighbour.
FORWARD = ((0, 1), (1, -1), (1, 0), (1, 1))


def on_globe(rows: DataFrame) -> DataFrame:
    """Rows whose position can lie on the globe."""
    return rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def grid_cell(cell: float = CELL_DEGREES) -> Column:
    """Struct of the numbers ``cell_lat`` and ``cell_lon`` of a row's grid cell."""
    return F.struct(F.floor(F.col("latitude") / cell).alias("cell_lat"), F.floor(F.col("longitude") / cell).alias("cell_lon"))


def cell_counts(clean: DataFrame, cell: float = CELL_DEGREES, flag: str = "domestic") -> DataFrame:
    """Rows per ``subset`` ('all' and ``flag``) and grid ``cell``; positions off the globe are left out."""
    return quantiles.subset_counts(on_globe(clean).select(grid_cell(cell).alias("cell"), flag), "cell", flag)


def hot_spot_regions(counts: DataFrame) -> DataFrame:
    """Regions of dense cells per subset, each named by its smallest cell, with its cells, rows and peak.

    A cell is dense if it has at least as many rows as the 75th percentile of
    the subset's cells.  Cells that share an edge or a corner are in one
    region; longitude does not wrap.
    """
    dense = quantiles.at_or_above_threshold(counts, quantiles.exact_quantile(counts), "cell").select(
        F.struct("subset", "cell.*").alias("node"), "n")
    beside = F.array(*[F.struct(F.col("node.subset").alias("subset"), (F.col("node.cell_lat") + lat).alias("cell_lat"),
                                (F.col("node.cell_lon") + lon).alias("cell_lon")) for lat, lon in FORWARD])
    links = dense.select("node", F.explode(beside).alias("next")).join(
        dense.select(F.col("node").alias("next")), "next", "left_semi").select("node", "next")
    regions = dense.join(components(links), "node", "left").groupBy(F.coalesce("root", "node").alias("root")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n"), F.max("n").alias("peak"))
    return regions.select("root.*", "n_cells", "n", "peak")

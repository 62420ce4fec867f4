"""Nearest sellers by place, through a grid around the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions import parse_double
from starlayer.functions.geo import EARTH_RADIUS_KM, haversine_km
from starlayer.plans.commerce import Commerce, over_sources
from starlayer.sources.workdir import shared_dir

#: Edges of the grid's cells in Earth radii, from about 13 km up. With the last one every cell is a neighbour.
CELL_EDGES = (0.002, 0.016, 0.128, 3.0)


def zip_places(m: Commerce) -> DataFrame:
    """``zip_code, lat, lng`` of the zip prefixes whose location is a point on the globe."""
    places = m.zip_locations().select("zip_code", parse_double("lat").alias("lat"), parse_double("lng").alias("lng"))
    return places.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))


def _cell(edge: float) -> dict[str, Column]:
    """The grid cell of a point, in three dimensions, where neither the poles nor the date line are special."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return {axis: F.floor(value / edge).cast("int") for axis, value in axes.items()}


def nearest(seekers: DataFrame, offers: DataFrame, offer: str, count: int) -> DataFrame:
    """The ``count`` nearest rows of ``offers`` for each ``zip_code`` of ``seekers``: ``zip_code, rank``, the column
    ``offer`` and ``distance_km``. Both have ``lat`` and ``lng``; equal distances are ordered by ``offer``.

    Each round looks into the cells around a seeker's own. What lies outside them is farther away than a cell's
    edge, so the answer is complete once the last of the nearest is no farther than that. Only seekers without
    a complete answer go on to the next round, with larger cells."""
    shared_dir(seekers.sparkSession)
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    order = Window.partitionBy("zip_code").orderBy("distance_km", offer)
    answers = None
    for edge in CELL_EDGES:
        cells = seekers.withColumns(_cell(edge))
        for axis in "xyz":
            cells = cells.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        there = offers.withColumns(_cell(edge)).select(offer, "x", "y", "z", F.col("lat").alias("o_lat"), F.col("lng").alias("o_lng"))
        distance = haversine_km(F.col("lat"), F.col("lng"), F.col("o_lat"), F.col("o_lng"))
        found = cells.join(there, ["x", "y", "z"]).select("zip_code", offer, distance.alias("distance_km"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        if edge != CELL_EDGES[-1]:
            complete = ranked.where((F.col("rank") == count) & (F.col("distance_km") <= edge * EARTH_RADIUS_KM)).select("zip_code")
            ranked = ranked.join(complete, "zip_code", "left_semi")
        ranked = ranked.select("zip_code", "rank", offer, "distance_km").checkpoint()
        answers = ranked if answers is None else answers.union(ranked)
        seekers = seekers.join(ranked.select("zip_code").distinct(), "zip_code", "left_anti")
    return answers


@over_sources
def nearest_sellers(m: Commerce) -> DataFrame:
    """The three nearest sellers of every zip prefix where customers live.

    Sellers at one place have the same distance to everywhere, so only the three with the smallest ids can be
    among the nearest; the search then has no more rows than there are zip prefixes, whatever the number of
    customers and sellers."""
    shared_dir(m.spark)
    places = zip_places(m).checkpoint()
    lived_in = m.silver("customers").select(F.col("customer_zip_code_prefix").alias("zip_code")).distinct()
    sellers = m.silver("sellers").select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code"))
    by_id = Window.partitionBy("zip_code").orderBy("seller_id")
    first = sellers.withColumn("number", F.row_number().over(by_id)).where("number <= 3").drop("number")
    return nearest(lived_in.join(places, "zip_code"), first.join(places, "zip_code"), "seller_id", 3)

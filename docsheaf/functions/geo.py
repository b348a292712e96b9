"""Parsers for geo points and geo shapes in JSON documents. Geometry is not validated."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsheaf.functions.columns import let
from docsheaf.functions.json_values import Json
from docsheaf.functions.text import JSON_NUMBER_PATTERN, is_full_match

POINT_FORMATS = ("object", "array", "text", "geohash")

# Nesting depth of the coordinate array for each shape type.
SHAPE_DEPTHS = {
    "point": 1,
    "circle": 1,
    "linestring": 2,
    "multipoint": 2,
    "envelope": 2,
    "polygon": 3,
    "multilinestring": 3,
    "multipolygon": 4,
}
_COORDINATE_TYPES = {
    depth: "array<" * depth + "double" + ">" * depth for depth in range(1, 5)
}
_LAT_LON_PATTERN = f" *{JSON_NUMBER_PATTERN} *, *{JSON_NUMBER_PATTERN} *"


def point_format(value: Json) -> Column:
    """Detect a point's format without validating its contents; null if unrecognized."""
    has_comma = value.string.contains(",")
    return (
        F.when(value.is_object, "object")
        .when(value.elements.isNotNull(), "array")
        .when(has_comma, "text")
        .when(~has_comma, "geohash")
    )


def read_point(value: Json) -> Column:
    """Parse a point into a struct of ``format``, ``lat``, ``lon`` and ``geohash``.

    The formats are ``object`` (``{"lat":..,"lon":..}``), ``array`` (longitude first), ``text``
    (``"lat,lon"``) and ``geohash`` (not decoded). Other values are ``missing`` or ``invalid``.
    """

    def build_point(
        format_name: str, lat: Column = None, lon: Column = None, geohash: Column = None
    ) -> Column:
        return F.struct(
            F.lit(format_name).alias("format"),
            F.lit(lat).cast("double").alias("lat"),
            F.lit(lon).cast("double").alias("lon"),
            F.lit(geohash).cast("string").alias("geohash"),
        )

    lat = value["lat"]
    lon = value["lon"]
    array_lon = value.item(0)
    array_lat = value.item(1)
    string = value.string
    lat_lon_parts = F.substring_index(string, ",", 1), F.substring_index(
        string, ",", -1
    )
    return (
        F.when(value.is_null | (string == ""), build_point("missing"))
        .when(
            lat.is_number & lon.is_number, build_point("object", lat.number, lon.number)
        )
        .when(
            array_lon.is_number & array_lat.is_number,
            build_point("array", array_lat.number, array_lon.number),
        )
        .when(
            is_full_match(string, _LAT_LON_PATTERN), build_point("text", *lat_lon_parts)
        )
        .when(~string.contains(","), build_point("geohash", geohash=string))
        .otherwise(build_point("invalid"))
    )


def read_shape(value: Json) -> Column:
    """Parse a shape into a struct, with coordinates in ``coords1`` to ``coords4`` by array depth.

    ``kind`` is the lowercased shape type. ``status`` is ``ok``, ``missing``, ``invalid`` or
    ``unsupported`` (for geometry collections, which have no top-level coordinates). Circles keep
    their ``radius`` and polygons keep their ``orientation``.
    """
    coordinates = value["coordinates"]

    def get_valid_depth(kind: Column) -> Column:
        depths = []
        for depth in _COORDINATE_TYPES:
            kinds = [name for name in SHAPE_DEPTHS if SHAPE_DEPTHS[name] == depth]
            matches_depth = coordinates.is_nested(
                depth, lambda element: element.is_number
            )
            depths.append(F.when(kind.isin(kinds) & matches_depth, depth))
        return F.coalesce(*depths)

    def build_shape(kind: Column, depth: Column) -> Column:
        is_valid = depth.isNotNull()
        status = (
            F.when(is_valid, "ok")
            .when(value.is_null, "missing")
            .when(kind == "geometrycollection", "unsupported")
            .otherwise("invalid")
        )
        return F.struct(
            kind.alias("kind"),
            status.alias("status"),
            *(
                F.when(depth == level, coordinates.cast(ddl_type)).alias(
                    f"coords{level}"
                )
                for level, ddl_type in _COORDINATE_TYPES.items()
            ),
            F.when(is_valid & (kind == "circle"), value["radius"].string).alias(
                "radius"
            ),
            F.when(is_valid & (kind == "polygon"), value["orientation"].string).alias(
                "orientation"
            ),
        )

    return let(
        F.lower(value["type"].string),
        lambda kind: let(get_valid_depth(kind), lambda depth: build_shape(kind, depth)),
    )


def _point_or_null(value: Json) -> Column:
    valid_point = let(
        read_point(value),
        lambda point: F.when(point.format.isin(*POINT_FORMATS), point),
    )
    return F.when(~value.is_null, valid_point)


def _shape_or_null(value: Json) -> Column:
    valid_shape = let(
        read_shape(value),
        lambda shape: F.when(shape.status == "ok", shape.dropFields("status")),
    )
    return F.when(~value.is_null, valid_shape)


class GeoReader(NamedTuple):
    """Schema and parser for a geo field in typed reads. Invalid values become null."""

    ddl_type: str
    read: Callable[[Json], Column]


_COORDINATE_FIELDS = ",".join(
    f"coords{depth}:{ddl}" for depth, ddl in _COORDINATE_TYPES.items()
)
GEO_READERS = {
    "point": GeoReader(
        "struct<format:string,lat:double,lon:double,geohash:string>", _point_or_null
    ),
    "shape": GeoReader(
        f"struct<kind:string,{_COORDINATE_FIELDS},radius:string,orientation:string>",
        _shape_or_null,
    ),
}

"""Writing typed values in the forms that JSON documents store."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

from docsheaf.errors import SettingsError, check_choice
from docsheaf.functions import dates
from docsheaf.functions.columns import column
from docsheaf.functions.nested import CONTAINER_TYPES, rewrite_values

# Options under which typed rows come back from JSON as they went in.
LOSSLESS_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}

_NATIVE_TYPES = (StringType, NumericType, BooleanType, NullType, VariantType)


@dataclass(frozen=True)
class Encoding:
    """How values without a JSON form of their own are written. Binaries always become Base64.

    Attributes:
        dates: ``epoch`` for milliseconds, rounded toward the past, or ``iso`` for UTC text.
        decimals: ``text`` for the exact digits as a string, or ``refuse``.
        tuples: How inner structs are written: as an ``object``, as a ``positional`` array of
            their values, or ``named``, which is an array of one object.
        padded: Paths of fixed-width text, which loses its padding.
        keep_nulls: Write null fields explicitly, so that an update can erase a value.
    """

    dates: str = "epoch"
    decimals: str = "text"
    tuples: str = "object"
    padded: tuple[str, ...] = ()
    keep_nulls: bool = True

    def __post_init__(self) -> None:
        check_choice("date style", self.dates, ("epoch", "iso"))
        check_choice("decimal style", self.decimals, ("text", "refuse"))
        check_choice("tuple style", self.tuples, ("object", "positional", "named"))

    def encode(self, field: StructField) -> Column:
        """A top-level column with everything in it converted to its stored form."""
        encoded = rewrite_values(
            column(field.name), field.dataType, field.name, self._rewrite
        )
        return encoded.alias(field.name)

    def to_json(self, fields: Iterable[StructField]) -> Column:
        """The given columns as one compact JSON object, with members in the same order."""
        options = {"ignoreNullFields": str(not self.keep_nulls).lower()}
        return F.to_json(F.struct(*map(self.encode, fields)), options)

    def _rewrite(self, value: Column, data_type: DataType, path: str) -> Column | None:
        if isinstance(data_type, dates.DATE_TYPES):
            return self._date(value, data_type)
        if isinstance(data_type, BinaryType):
            return F.replace(F.base64(value), F.lit("\r\n"), F.lit(""))
        if isinstance(data_type, DecimalType):
            if self.decimals == "refuse":
                raise SettingsError(
                    f"field {path!r} is a decimal, and decimals are refused"
                )
            return value.try_cast("string")
        is_padded_text = path in self.padded and isinstance(data_type, StringType)
        if is_padded_text or isinstance(data_type, CharType):
            return F.btrim(value, F.lit("".join(map(chr, range(0x21)))))
        if isinstance(data_type, MapType) and not isinstance(
            data_type.keyType, StringType
        ):
            return self._map_with_text_keys(value, data_type, path)
        if isinstance(data_type, StructType) and self.tuples != "object":
            return self._tuple(value, data_type, path)
        if isinstance(data_type, (*_NATIVE_TYPES, *CONTAINER_TYPES, VarcharType)):
            return None
        raise SettingsError(
            f"field {path!r} of type {data_type.simpleString()} has no JSON form"
        )

    def _date(self, value: Column, data_type: DataType) -> Column:
        instant = dates.to_instant(value, data_type)
        if self.dates == "epoch":
            return F.unix_millis(instant)
        return (
            value.cast("string")
            if isinstance(data_type, DateType)
            else dates.to_iso(instant)
        )

    def _map_with_text_keys(
        self, value: Column, data_type: MapType, path: str
    ) -> Column:
        def key_text(key: Column, _: Column) -> Column:
            return rewrite_values(key, data_type.keyType, path, self._rewrite).cast(
                "string"
            )

        text_keyed = MapType(StringType(), data_type.valueType)
        return rewrite_values(
            F.transform_keys(value, key_text), text_keyed, path, self._rewrite
        )

    def _tuple(self, value: Column, data_type: StructType, path: str) -> Column:
        members = {
            field.name: rewrite_values(
                value[field.name], field.dataType, f"{path}.{field.name}", self._rewrite
            )
            for field in data_type
        }
        if self.tuples == "named":
            items = [
                F.struct(*(member.alias(name) for name, member in members.items()))
            ]
        else:
            items = [member.cast("variant") for member in members.values()]
        return F.when(value.isNotNull(), F.array(*items))

"""Row-wise transformations that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, posexplode, struct
from pyspark.sql.types import DataType, StructType

from civic_metrics.functions import ColumnOrName, exact_column
from civic_metrics.functions.text import decode

Converter = Callable[[Column], Column]


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by duplicating the projected expression, which would parse
    every document twice. It never does so across a generator, and this one yields exactly one row.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def convert_columns(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Replace each named column with the output of its converter, preserving column order."""
    return df.withColumns(
        {name: convert(exact_column(name)) for name, convert in converters.items()}
    )


def decode_codes(
    df: DataFrame, code_lists: Mapping[str, Mapping], suffix: str = "_desc"
) -> DataFrame:
    """Add a label column for each coded column. Rows with unknown codes are kept with a null label."""
    return df.withColumns(
        {name + suffix: decode(name, labels) for name, labels in code_lists.items()}
    )


def explode_with_position(
    df: DataFrame, key_col: str, array_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode `array_col` into `output_col`, appending `_<1-based position>` to the value of `key_col`."""
    exploded = df.select("*", posexplode(array_col).alias("_position", output_col))
    suffixed_key = concat_ws("_", key_col, (col("_position") + 1).cast("string"))
    return exploded.withColumn(key_col, suffixed_key).drop("_position")


def flatten_struct(df: DataFrame, delimiter: str = "_") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path. Arrays and maps are left as is."""

    def iter_leaves(
        name: str, column: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, column
            return
        for field in data_type:
            yield from iter_leaves(
                name + delimiter + field.name,
                column.getField(field.name),
                field.dataType,
            )

    leaves = [
        leaf
        for field in df.schema
        for leaf in iter_leaves(field.name, exact_column(field.name), field.dataType)
    ]
    names = [name for name, _ in leaves]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"The delimiter {delimiter!r} gives several columns the same name: {duplicate_names}"
        )
    return df.select(*[column.alias(name) for name, column in leaves])

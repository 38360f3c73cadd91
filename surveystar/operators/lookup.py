"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from surveystar.operators.concurrency import map_concurrently
from surveystar.operators.skew import HotKeys, salt_column, shuffle_partitions

_SALT = "_salt"
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Size of a field slot in a Spark row, which holds a fixed-width value or a pointer to variable-length data.
_SLOT_BYTES = 8

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` with a left, inner, semi or anti join.

    The lookup table is broadcast if it passes :func:`fits_broadcast`. Otherwise both sides are shuffled,
    with hot keys salted across tasks and their lookup rows replicated for each salt value.

    Detecting hot keys requires a pass over ``keys_from``, which defaults to ``df``. If ``df`` is
    expensive to compute, pass the stored table it derives from.

    A shuffle join without ``nulls_match`` runs in at least ``tasks`` tasks. By default Spark chooses.
    """
    if fits_broadcast(lookup):
        return _join(df, F.broadcast(lookup), keys, how, nulls_match)
    if _estimate_fits_broadcast(lookup):
        # Force a sort-merge join, or Spark would auto-broadcast based on the compressed size.
        lookup = lookup.hint("merge")

    key_source = df if keys_from is None else keys_from
    hot_keys = (
        None if _estimate_fits_broadcast(key_source) else HotKeys.find(key_source, keys)
    )
    if not hot_keys:
        return _join(df, lookup, keys, how, nulls_match, tasks)

    num_salts = shuffle_partitions(df.sparkSession)
    is_hot = hot_keys.match(
        [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    salted = df.withColumn(
        _SALT,
        F.when(hot_keys.match(keys), F.pmod(salt_column(df), num_salts)).otherwise(0),
    )
    replicated = lookup.withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return _join(salted, replicated, [*keys, _SALT], how, nulls_match, tasks).drop(
        _SALT
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is no larger than the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Its files must be that small, and so must its texts and collections once unpacked, which one task measures.
    Write a table down before it is looked up in if its rows were multiplied or are costly to compute.
    """
    return _estimate_fits_broadcast(table) and _uncompressed_bytes(
        table
    ) <= _broadcast_threshold(table)


def precompute_sizes(*tables: DataFrame) -> None:
    """Measure and cache the sizes of several lookup tables concurrently, ahead of their joins."""
    if len(tables) > 1:
        map_concurrently(tables[0].sparkSession, tables, fits_broadcast)


def _uncompressed_bytes(table: DataFrame) -> int:
    fields = [
        field
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    if fields and table not in _size_cache:
        row_bytes = sum(
            _variable_length_bytes(table[field.name], field.dataType)
            for field in fields
        )
        ((total_bytes,),) = table.coalesce(1).agg(F.sum(row_bytes)).collect()
        _size_cache[table] = total_bytes or 0
    return _size_cache.get(table, 0)


def _variable_length_bytes(value: Column, dtype: DataType) -> Column:
    """Return the size of a value in bytes, including nested data but excluding its own fixed-width slot."""
    zero = F.lit(0).cast("long")
    match dtype:
        case StringType() | BinaryType():
            return F.coalesce(F.octet_length(value), zero)
        case ArrayType(elementType=element_type):
            size = F.aggregate(
                value,
                zero,
                lambda acc, x: acc
                + _SLOT_BYTES
                + _variable_length_bytes(x, element_type),
            )
            return F.coalesce(size, zero)
        case MapType(keyType=key_type, valueType=value_type):
            return _variable_length_bytes(
                F.map_entries(value),
                ArrayType(StructType().add("key", key_type).add("value", value_type)),
            )
        case StructType():
            return sum(
                (
                    _SLOT_BYTES
                    + _variable_length_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
                zero,
            )
    return zero


def _estimate_fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate, based on file size, is within the broadcast threshold."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(table)
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    tasks: int | None = None,
) -> DataFrame:
    if tasks and not nulls_match:
        df = df.repartition(tasks, *keys)
        lookup = lookup.repartition(tasks, *keys)
    aliases = {key: f"_member_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

"""DataFrame helpers for passing input columns through an operator and for joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_BYTES = 2**25

# One salt per bit of a long, so that a single bitmask can record which salts a key uses.
_NUM_SALTS = 64


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns``, nesting the input columns in the ``row`` struct to avoid name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_rows(wrapped: DataFrame, **added: Column) -> DataFrame:
    """Restore the input columns from the ``row`` struct, appending or overwriting the columns in ``added``."""
    restored = [
        added.pop(name.lower(), col("row")[name]).alias(name)
        for name in wrapped.schema["row"].dataType.names
    ]
    return wrapped.select(
        *restored, *(column.alias(name) for name, column in added.items())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, serialized as JSON, fits in ``MAX_BROADCAST_BYTES``. Triggers one full scan."""
    size = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def compute_salt(*columns: str | Column) -> Column:
    """Hash ``columns`` to a small integer salt that spreads a key's rows across partitions."""
    return pmod(xxhash64(*columns), lit(_NUM_SALTS)).cast("int")


def salt_bitmask(salt: str) -> Column:
    """Aggregate the salts in a group into a bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), col(salt)))


def explode_salts(bitmask: str) -> Column:
    """Emit one row per salt in use. Joining on key and salt splits large groups without replicating small ones."""
    return explode(
        F.filter(
            sequence(lit(0), lit(_NUM_SALTS - 1)),
            lambda salt: getbit(bitmask, salt) == 1,
        )
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, use_broadcast: bool
) -> DataFrame:
    """Use a broadcast join if ``use_broadcast``, otherwise a salted join using ``df.salt`` and ``lookup.salts``."""
    if use_broadcast:
        return df.join(broadcast(lookup), key)
    return df.join(lookup.withColumn("salt", explode_salts("salts")), [key, "salt"])


def with_group_total(
    df: DataFrame,
    key: str,
    salt: Column,
    name: str,
    agg_expr: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``agg_expr`` as column ``name``, using a salted join to spread large groups across tasks.

    Only groups that have a non-null ``key`` and satisfy ``having`` are kept. ``df`` is read twice.
    """
    salted = df.withColumn("salt", salt)
    groups = salted.groupBy(key).agg(
        agg_expr.alias(name), salt_bitmask("salt").alias("salts")
    )
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.select(key, name, explode_salts("salts").alias("salt")), [key, "salt"]
    ).drop("salt")
